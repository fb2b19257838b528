"""Find and take out personal data, and terms that give away whom a text is about.

Four kinds of data are found by their form: emails, IP addresses, payment cards and phone numbers. Each value is a protected
entity. Words beside one may identify it just as well, such as a name that hardly occurs elsewhere. The corpus tells: a
term's disclosure of an entity is their pointwise mutual information as a share of all the information in the entity. 0 means that
the term says nothing, and 1 that it is never seen without the entity. Above one threshold a term is
generalised, above a higher one removed, wherever it stands in the corpus. A pair counts only if different documents show it; a document and its
near copies are one, so they prove nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import MARKS, slices, texts_of, word_hashes
from conformant.llm.near_duplicates import near_duplicates
from conformant.sources.sinks import stored

#: In the order in which spans that begin at one place are listed.
KINDS = ("email", "ip", "card", "phone", "term", "hint")
NEAR_CHARS, NEAR_WORDS = 120, 5
COUNTED_WORDS = 4_000_000
#: Words whose hashes share no slot with a disclosing term needn't be joined with these terms. A power of two.
SLOTS = 1 << 22

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_data(text: str) -> list[tuple[int, int, int, str]]:
    """Start, place of the kind in ``KINDS``, end and plain value of each email, IP address, card and phone number."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _MAILBOX:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, 0, end, text[start:end].lower()))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end(), ".".join(parts)))
    for m in _CARD.finditer(text):
        if len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), 2, m.end(), d))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(d := _digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end(), d))
    return sorted(found)


def _neighbours(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Whole words just before and after a span, also on other lines: a signature often puts the name above the address."""
    low = max(0, start - NEAR_CHARS)
    words = [m.span() for m in _WORD.finditer(text, low, start)]
    if words and low and words[0][0] == low:
        words = words[1:]  # it may begin further to the left
    yield from words[-NEAR_WORDS:]
    high = min(len(text), end + NEAR_CHARS)
    words = [m.span() for m in _WORD.finditer(text, end, high)]
    if words and words[-1][1] == high and high < len(text):
        words = words[:-1]
    yield from words[:NEAR_WORDS]


def _outside(places: Iterable[tuple[int, int]], found: list[tuple[int, int, int, str]]) -> list[tuple[int, int]]:
    """The places that overlap none of the found data."""
    starts, ends = [x[0] for x in found], list(accumulate((x[2] for x in found), max))
    return [(a, b) for a, b in places if not (i := bisect_left(starts, b)) or ends[i - 1] <= a]


_NEAR = pa.struct([("entity", pa.int64()), ("term", pa.int64())])
_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_PLACE = pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_HELD = "row long, copy long, text string, near array<struct<entity: bigint, term: bigint>>"
_FOUND = "row long, doc_id long, spans array<struct<start: bigint, kind: int, end: bigint>>, places array<struct<term: bigint, start: bigint, end: bigint>>"


def _hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with words beside an entity, and these pairs."""
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches):
        rows, copies, texts, near, words = [], [], [], [], []
        for text in batch.column("text").to_pylist():
            row += 1
            found, own = find_data(text or ""), []
            for s, k, e, value in found:
                entity = xxhash.xxh3_64_intdigest(f"{k}:{value}".encode()) - 2**63
                places = _outside(_neighbours(text, s, e), found)
                own += [{"entity": entity} for _ in places]
                words += [text[a:b].encode("utf-8", "replace") for a, b in places]
            if own:
                rows.append(row)
                copies.append(xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63)
                texts.append(text)
                near.append(own)
        hashes = iter(word_hashes(words, MARKS)[0].view(np.int64).tolist())
        for own in near:
            for x in own:
                x["term"] = next(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(copies, pa.int64()), pa.array(texts, pa.string()), pa.array(near, pa.list_(_NEAR))], names=["row", "copy", "text", "near"])


def _find(slots: np.ndarray):
    """Find each text's data, and its words whose hashes fall into one of the ``slots``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row, any_slot = TaskContext.get().partitionId() << 33, slots.any()
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            data = [find_data(text or "") for text in texts]
            spans = [[{"start": s, "kind": k, "end": e} for s, k, e, _ in found] for found in data]
            places: list[list[dict]] = [[] for _ in texts]
            if any_slot:
                hashes, counts = word_hashes(texts_of(batch.column("text")), MARKS)
                hits, ends = np.flatnonzero(slots[hashes & np.uint64(SLOTS - 1)]), np.cumsum(counts)
                owners = np.searchsorted(ends, hits, side="right")
                for i in np.unique(owners).tolist():
                    own, words = hits[owners == i], [m.span() for m in _WORD.finditer(texts[i])]
                    terms = {words[at]: term for at, term in zip((own - ends[i] + counts[i]).tolist(), hashes[own].view(np.int64).tolist(), strict=True)}
                    places[i] = [{"term": terms[x], "start": x[0], "end": x[1]} for x in _outside(terms, data[i])]
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(places, pa.list_(_PLACE))], names=["row", "doc_id", "spans", "places"])

    return find


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    for batch in slices(batches):
        waiting.append(word_hashes(texts_of(batch.column("text")), MARKS)[0])
        if sum(map(len, waiting)) >= COUNTED_WORDS:
            yield counted()
    if waiting:
        yield counted()


def disclosing_terms(near: DataFrame, words: DataFrame, least: float, passages: int) -> DataFrame:
    """Pairs of ``entity`` and ``term`` whose ``disclosure`` is at least ``least``.

    Args:
        near: A row for each term beside an entity: ``entity``, ``term`` and ``passage``, the document without regard to copies.
        words: ``term`` and ``n``, parts of the number of times that each term occurs in the corpus.
        passages: Pairs seen in fewer different passages are left out.
    """
    pairs = near.groupBy("entity", "term", "passage").agg(F.count("*").alias("n")).groupBy("entity", "term")
    pairs = stored(pairs.agg(F.sum("n").alias("both"), F.count("*").alias("passages")).filter(F.col("passages") >= passages), "term-pairs")
    entities = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    total = words.agg(F.sum("n")).first()[0] or 0
    terms = words.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))
    shared = F.log(F.col("both") * F.lit(float(total)) / (F.col("n_entity") * F.greatest("n_term", "both")))
    own = F.log(F.lit(float(total)) / F.col("n_entity"))
    measured = pairs.join(terms, "term").join(entities, "entity").withColumn("disclosure", F.when(own > 0, shared / own))
    return measured.filter(F.col("disclosure") >= least).select("entity", "term", "disclosure")


def _by_document(held: DataFrame, passages: int) -> DataFrame:
    """``entity``, ``term`` and ``passage`` of each pair in ``held``. Only texts that may decide about a pair are compared for near copies."""
    near = held.select("row", "copy", F.inline("near"))
    often = near.select("entity", "term", "copy").distinct().groupBy("entity", "term").count().filter(F.col("count") >= passages)
    deciding = stored(near.join(often, ["entity", "term"], "left_semi").select("row").distinct(), "deciding-texts")
    texts = held.join(deciding, "row", "left_semi").select(F.col("row").alias("doc_id"), "text")
    groups = near_duplicates(texts, share=1, of=2, shingle_words=2)  # also copies with many edits
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    return stored(near.join(groups, "row", "left").select("entity", "term", F.coalesce("component_id", "copy").alias("passage")), "pairs-by-document")


def find_personal_data(docs: DataFrame, generalise: float = 0.6, remove: float = 0.8, passages: int = 3) -> DataFrame:
    """Find all personal data in whole texts.

    Args:
        docs: ``doc_id`` and ``text``; further columns are ignored. A null text is empty. Each row is a text of its own.
        generalise: Terms that disclose at least this share of an entity are found as ``hint``, in all texts.
        remove: Terms that disclose at least this share are found as ``term``.
        passages: Different documents in which a term must stand within ``NEAR_WORDS`` words of an entity; near copies count once.

    Returns:
        For each row ``doc_id`` and ``spans``: ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in code points,
        by start and kind.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    held = stored(docs.mapInArrow(_hold, _HELD), "entity-texts")
    words = stored(docs.select("text").mapInArrow(_count_words, "term long, n long"), "word-counts")
    near = _by_document(held, passages)
    terms = disclosing_terms(near, words, generalise, passages).groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    terms = stored(terms, "disclosing-terms")
    slots = np.zeros(SLOTS, bool)
    slots[terms.select(F.col("term").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    found = stored(docs.mapInArrow(_find(slots), _FOUND), "personal-data")
    strongest = found.select("row", F.inline("places")).join(terms, "term")
    kind = F.when(F.col("disclosure") >= remove, KINDS.index("term")).otherwise(KINDS.index("hint"))
    more = strongest.groupBy("row").agg(F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))
    return found.join(more, "row", "left").select("doc_id", spans.alias("spans"))


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their texts' personal data replaced by ``[kind]``, hints by ``[term]``, and terms removed.

    ``docs`` has unique ids; ``found`` is what ``find_personal_data`` returned for it. Of overlapping spans the first one counts.
    """
    at, names = docs.columns.index("text"), docs.columns

    def replace(text: str, spans: list[dict]) -> str:
        out, upto = [], 0
        for s in spans:
            if s["start"] >= upto:
                kind = KINDS[s["kind"]]
                out += [text[upto : s["start"]], {"term": "", "hint": "[term]"}.get(kind, f"[{kind}]")]
                upto = s["end"]
        return "".join([*out, text[upto:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = batch.columns[:-1]
            pairs = zip(columns[at].to_pylist(), batch.column(len(names)).to_pylist(), strict=True)
            columns[at] = pa.array([replace(t, s) if t and s else t for t, s in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    spans = found.select(F.col("doc_id").alias("_doc_id"), F.col("spans").alias("_spans"))
    return docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").select(*names, "_spans").mapInArrow(clean, docs.schema)
