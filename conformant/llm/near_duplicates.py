"""Near-duplicate documents by MinHash.

Each text becomes the set of its word shingles. Texts with equal sets are one node from the start. Many
universal hash functions give each node a signature of minima; nodes that agree on a whole band of minima are
candidates. A candidate pair whose signatures agree often enough is confirmed on the full sets.

Candidates that hang together form a neighbourhood, and each document is in one at most. A neighbourhood may hold very many near
copies, so its pairs are never listed: it is cut into blocks of bounded size, each pair of blocks is compared in
one task, and of the links found there only as many go on as it takes to hold their ends together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import mix, pack_sorted, slices, texts_of, unpack_sorted, word_hashes
from conformant.operators.components import connected_components
from conformant.sources.sinks import stored

BANDS, BAND_ROWS = 32, 6
BLOCK_NODES = 1000
COUNTED_SHINGLES = 8192
#: A true link's signatures agree on fewer minima than its similarity less this with a chance below one in a million.
SIGNATURE_SLACK = 0.14

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, (BANDS * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
_PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    n = max(len(words) - size + 1, 0)
    return mix(sum((words[i : i + n] * _PLACES[i] for i in range(size)), np.zeros(n, np.uint64)))


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as ascending hashes; a shorter text is one shingle, an empty one none."""
    words, counts = word_hashes(texts)
    rolled = _rolled(words, size)
    start = 0
    for n in counts.tolist():
        if n >= size:
            yield np.unique(rolled[start : start + n - size + 1])
        else:
            yield _rolled(words[start : start + n], n) if n else np.empty(0, np.uint64)
        start += n


def _minima(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(_FACTORS * x[i : i + 2048] + _SHIFTS).min(axis=1) for i in range(0, len(x), 2048)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _sign(size: int):
    places = _PLACES[:BAND_ROWS]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for shingles in shingle_sets(texts_of(batch.column("text")), size):
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                minima = _minima(shingles)
                bands = mix((minima.reshape(BANDS, BAND_ROWS).astype(np.uint64) * places).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                a, b = (int(mix(shingles + k).sum().view(np.int64)) for k in (_PLACES[8], _PLACES[9]))
                rows.append((len(shingles), a, b, bands.view(np.int64), minima.astype(np.uint16).tobytes()))
            n, a, b, bands, signature = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = [pack_sorted(x) for x in shingle_sets(texts_of(batch.column("text")), size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "shingles"])

    return sets


def _near(signatures: np.ndarray, blocks: np.ndarray, least: float) -> np.ndarray:
    """Which pairs agree on at least so large a part of their minima; in a pair of blocks, only pairs across."""
    near = np.array([(signatures == x).mean(axis=1) >= least for x in signatures])
    np.fill_diagonal(near, False)
    return near & (blocks[:, None] != blocks) if blocks.min() != blocks.max() else near


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    shingles, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column, row = (np.cumsum(shared) - 1)[places], np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(column[shared[places]], kind="stable")
    column, row = column[shared[places]][order], row[shared[places]][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COUNTED_SHINGLES):
        a, b = np.searchsorted(column, [start, start + COUNTED_SHINGLES])
        holds = np.zeros((len(sets), COUNTED_SHINGLES), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    return common


def _compare(share: int, of: int):
    none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    def compare(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(table.num_rows, -1)
        near = _near(signatures, table.column("block").to_numpy(), share / of - SIGNATURE_SLACK)
        some = np.flatnonzero(near.any(axis=1))
        if not len(some):
            return none
        near = near[np.ix_(some, some)]
        sets = [unpack_sorted(x.as_py()) for x in table.column("shingles").take(pa.array(some))]
        common, sizes = _common(sets).astype(np.int64), np.array([len(x) for x in sets])
        linked = near & (of * common >= share * (sizes[:, None] + sizes - common))
        np.fill_diagonal(linked, True)
        least = np.arange(len(some))
        while (lower := np.where(linked, least, len(some)).min(axis=1)).tolist() != least.tolist():
            least = lower
        nodes = table.column("node").to_numpy()[some]
        moved = least != np.arange(len(some))
        return pa.table({"a": nodes[moved], "b": nodes[least[moved]]})

    return compare


def near_duplicates(docs: DataFrame, share: int = 4, of: int = 5, shingle_words: int = 5) -> DataFrame:
    """Group the documents that near copies connect.

    Two documents are linked if ``of`` times the number of common shingles is at least ``share`` times the number
    of shingles in either. At a similarity of 0.8 banding misses a link with a chance of 6 in 100,000, and at 0.85 of less
    than 1 in a million; a longer chain or a copy usually makes up for it.

    Args:
        docs: ``doc_id`` and ``text``; further columns are ignored. A null or blank text is linked with nothing.
            A repeated ``doc_id`` belongs to the smallest of its texts' groups. A row without ``doc_id`` stands alone.

    Returns:
        For each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach) and
        ``kept`` (true for that document, and for rows without ``doc_id``).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.mapInArrow(_sign(shingle_words), _SIGNED), "signatures")
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    nodes = stored(classes.agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last")
    around = connected_components(banded.join(crowded, "band").select("node", "first")).withColumnRenamed("component", "around")
    blocks = around.groupBy("around").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    placed = stored(around.join(blocks, "around").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "neighbourhoods")
    own = docs.join(placed, F.col("doc_id") == F.col("node")).select("node", "text").mapInArrow(_sets(shingle_words), "node long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = placed.withColumn("other", other).select("node", "around", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    full = own.join(nodes.select("node", "signature"), "node").join(met, "node")
    links = full.groupBy("around", "low", "high").applyInArrow(_compare(share, of), "a long, b long")
    labels = connected_components(links)

    ids = signed.filter("doc_id is not null and set_a is not null").join(nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"])
    labelled = ids.join(labels, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles").join(labelled, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
