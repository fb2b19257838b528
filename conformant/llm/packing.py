"""Pack documents into training sequences of bounded length, by rounds of best-fit.

Each partition packs its own pieces, some 20,000 at a time: largest first, each into the fullest sequence that still has room. Sequences that come
out nearly full are done. The others become items themselves: fewer and larger groups of them are packed again, until
one group is left. No task ever sees more than its own share.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import slices
from conformant.sources.sinks import stored
from conformant.llm.tokens import Encoder

GROUP = 10_000
NEARLY_FULL = 0.99

_PIECE = "doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint"
_PIECES = _PIECE.replace(":", "")
_BINS = f"sequence_id long, used long, done boolean, items array<struct<{_PIECE}, offset: bigint>>"
_ITEM_ARROW = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "offset"))])
_BIN_ARROW = pa.schema([("sequence_id", pa.int64()), ("used", pa.int64()), ("done", pa.bool_()), ("items", pa.list_(_ITEM_ARROW))])


def cut_lengths(n: int, most: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a first one that takes the rest."""
    return [n % most] * (n % most > 0) + [most] * (n // most)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int) -> DataFrame:
    """Tokenize whole texts, each followed by ``end_id``, and cut those longer than ``most`` ids.

    Returns:
        For each piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before it), ``length``, and the CRC-32
        of its ids as little-endian 32-bit numbers, ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(batches):
            ids, counts = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            rows, at, end = [], 0, np.array([end_id], "<u4").tobytes()
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                data, start = ids[at : at + n].astype("<u4").tobytes() + end, 0
                at += n
                for i, length in enumerate(cut_lengths(n + 1, most)):
                    rows.append((doc_id, i, start, length, zlib.crc32(data[4 * start : 4 * (start + length)])))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), list(_ITEM_ARROW)[:5], strict=True)], names=[f.name for f in list(_ITEM_ARROW)[:5]])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Places of the items that share a bin, longest items first, each put where the least room remains."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            rooms ^= (not by_room[room]) << room
            bins[own].append(i)
        else:
            room, own = most, len(bins)
            bins.append([i])
        left = room - lengths[i]
        by_room[left].append(own)
        rooms |= 1 << left
    return bins


def _pack(most: int, turn: int, last: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = (turn << 56) + (TaskContext.get().partitionId() << 32)

        def packed(rows: list[dict]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for own in best_fit([r["used"] for r in rows], most):
                used, items = 0, []
                for i in own:
                    items += [x | {"offset": x["offset"] + used} for x in rows[i]["items"]]
                    used += rows[i]["used"]
                out.append({"sequence_id": number, "used": used, "done": last or used >= NEARLY_FULL * most, "items": items})
                number += 1
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_BIN_ARROW)

        waiting: list[dict] = []
        for batch in batches:
            rows = batch.to_pylist()
            waiting += rows if turn else [{"used": r["length"], "items": [r | {"offset": 0}]} for r in rows]
            if len(waiting) >= 2 * GROUP:
                yield from packed(waiting)
                waiting = []
        yield from packed(waiting)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, most: int = 1024) -> DataFrame:
    """Pack all documents into few sequences of at most ``most`` token ids.

    Args:
        docs: ``doc_id`` and ``text``; further columns are ignored. A null or empty text is its end id alone. Rows with the same or a
            null ``doc_id`` are packed one by one.
        tokenizer: File of a byte-level BPE tokenizer, readable on every executor.

    Returns:
        The rows of ``token_pieces`` with their ``sequence_id`` and their ``offset`` in it. Offsets have no gaps.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, most), "pieces")
    bins = stored(pieces.mapInArrow(_pack(most, 0, False), _BINS), "bins")
    done, turn, before = [bins.filter("done")], 0, None
    while left := bins.filter("not done").count():
        turn += 1
        groups = -(-left // GROUP)
        last = groups == 1 or before is not None and left > 0.9 * before
        bins = stored(bins.filter("not done").repartition(groups).mapInArrow(_pack(most, turn, last), _BINS), "bins")
        done.append(bins.filter("done"))
        before = left
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed.select("sequence_id", F.inline("items")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """The token ids of each sequence, from documents with unique ids and what ``pack_documents`` returned for them."""
    where = placed.groupBy("doc_id").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("places"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(batches):
            ids, counts = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            rows, at = [], 0
            for places, n in zip(batch.column("places").to_pylist(), counts.tolist(), strict=True):
                own, at = [*ids[at : at + n].tolist(), end_id], at + n
                rows += [{"sequence_id": p["sequence_id"], "offset": p["offset"], "ids": own[p["start"] : p["start"] + p["length"]]} for p in places]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    pieces = docs.select("doc_id", "text").join(where, "doc_id").select("text", "places").mapInArrow(encode, "sequence_id long, offset long, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))
