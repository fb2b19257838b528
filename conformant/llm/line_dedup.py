"""Line dedup that can take documents in and out again.

An index keeps, exactly, which documents hold which long lines, and for each line how many documents do and
which is the last. Lines that enough documents hold are *repeated*; they stay in the last document only. Cuckoo filters, one for each
shard of the lines' hashes, hold the repeated lines. When texts are cleaned, the filters rule out most lines at once
and only the rest look up the exact counts. Adding or removing documents changes the counts of their lines alone,
and adds or removes those lines in the filters that become or cease to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import slices, texts_of
from conformant.llm.cuckoo import CuckooFilter
from conformant.sources.sinks import stored

LEAST_SHARDS, SHARD_LINES = 64, 1 << 20
SPACES = b" \t\n\r\x0b\f"
KEY = ["key_a", "key_b"]
_REFERENCES = "doc_id long, key_a long, key_b long"


@dataclass
class LineIndex:
    """Repeated lines of a corpus.

    ``references`` has a row for each document and long line in it, ``counts`` each line's ``n_docs`` and ``last_doc``,
    and ``filters`` each shard's filter of repeated lines; a filter that overflowed is null and rules out nothing.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int


def _keys(text: bytes, min_chars: int) -> list[tuple[bytes, bytes | None]]:
    """The lines of a text, each with the 16-byte key of its stripped, lower-cased form if that is long enough."""
    out = []
    for line in text.split(b"\n"):
        form = line.strip(SPACES).lower()
        long = len(form) >= min_chars and (len(form) >= 4 * min_chars or len(form.decode("utf-8", "replace")) >= min_chars)
        out.append((line, xxhash.xxh3_128_digest(form) if long else None))
    return out


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                own = {k for _, k in _keys(text, min_chars) if k}
                keys.extend(own)
                ids.extend([doc_id] * len(own))
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["doc_id", *KEY])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(lines, _REFERENCES).distinct()


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int):
    return F.pmod("key_b", F.lit(shards)).cast("int").alias("shard")


def _changed_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after ``changes``: lines (``key_a``, ``shard``) with ``joins`` true for a newly repeated one and false for one that no longer is."""
    spark = changes.sparkSession
    if filters is None:
        filters = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("filter"), F.lit(True).alias("fresh"))
    else:
        filters = filters.withColumn("fresh", F.lit(False))

    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        row = old.to_pylist()[0]
        keys, joins = new.column("key_a").to_numpy(), new.column("joins").to_numpy()
        if row["filter"] is None and not row["fresh"]:
            data = None
        else:
            own = CuckooFilter(2 * len(keys) + 1000, row["filter"])
            own.remove(keys[~joins])
            data = own.to_bytes() if own.add(keys[joins]) else None
        return pa.table({"shard": pa.array([row["shard"]], pa.int32()), "filter": pa.array([data], pa.binary())})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, "shard int, filter binary")


def index_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, shard_lines: int = SHARD_LINES) -> LineIndex:
    """Index the lines of ``docs`` (``doc_id``, ``text``).

    Args:
        min_docs: Lines in at least so many documents are repeated.
        min_chars: Shorter lines (stripped, in code points) never count.
        shard_lines: About how many different lines share a filter; a task tests so many at once. There are ``LEAST_SHARDS`` filters at least.
    """
    references = stored(_references(docs, min_chars), "line-references")
    counts = stored(_counted(references), "line-counts")
    shards = max(LEAST_SHARDS, -(-counts.count() // shard_lines))
    repeated = counts.filter(F.col("n_docs") >= min_docs).select("key_a", F.lit(True).alias("joins"), _shard(shards))
    return LineIndex(references, counts, stored(_changed_filters(None, repeated, shards), "line-filters"), min_docs, min_chars, shards)


def _updated(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    references = stored(references, "line-references")
    fresh = stored(_counted(references.join(touched, KEY, "left_semi")), "line-counts")
    before = index.counts.join(touched, KEY, "left_semi").select(*KEY, F.col("n_docs").alias("n_before"))
    was, now = F.coalesce("n_before", F.lit(0)) >= index.min_docs, F.coalesce("n_docs", F.lit(0)) >= index.min_docs
    changes = before.join(fresh, KEY, "full").filter(was != now).select("key_a", now.alias("joins"), _shard(index.shards))
    counts = stored(index.counts.join(touched, KEY, "left_anti").unionByName(fresh), "line-counts")
    filters = stored(_changed_filters(index.filters, changes, index.shards), "line-filters")
    return LineIndex(references, counts, filters, index.min_docs, index.min_chars, index.shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents; those it already holds don't count twice."""
    new = stored(_references(docs, index.min_chars).join(index.references, ["doc_id", *KEY], "left_anti"), "new-references")
    return _updated(index, index.references.unionByName(new), new.select(*KEY).distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` (column ``doc_id``) had never been added."""
    gone = doc_ids.select("doc_id").distinct()
    touched = stored(index.references.join(gone, "doc_id", "left_semi").select(*KEY).distinct(), "old-references")
    return _updated(index, index.references.join(gone, "doc_id", "left_anti"), touched)


def _may_be_repeated(keys: DataFrame, index: LineIndex) -> DataFrame:
    def test(filters: pa.Table, own: pa.Table) -> pa.Table:
        data = filters.column("filter").to_pylist()
        if data and data[0] is not None and own.num_rows:
            own = own.filter(pa.array(CuckooFilter(data=data[0]).contains(own.column("key_a").to_numpy())))
        return own.select(KEY)

    return index.filters.groupBy("shard").cogroup(keys.withColumn("shard", _shard(index.shards)).groupBy("shard")).applyInArrow(test, "key_a long, key_b long")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Take every repeated line out of every document but the last that holds it.

    Args:
        docs: ``doc_id``, ``text`` and any others; indexed before. Columns named as the new ones are replaced.

    Returns:
        The rows with their columns, ``text`` without the dropped lines, and ``n_lines`` (before) and ``n_dropped``. A null or empty
        text has one empty line and becomes an empty text. Rows without ``doc_id`` lose no line. Rows that share a ``doc_id`` count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    references = _references(docs, index.min_chars)
    candidates = _may_be_repeated(references.select(*KEY).distinct(), index)
    repeated = candidates.join(index.counts.filter(F.col("n_docs") >= index.min_docs), KEY).select(*KEY, "last_doc")
    dropped = references.join(repeated, KEY).filter("doc_id != last_doc").groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("_keys"))
    names = docs.columns
    joined = docs.join(dropped.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left").select(*names, "_keys")
    min_chars, at = index.min_chars, names.index("text")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, before, after = [], [], []
            for text, gone in zip(texts_of(batch.column(at)), batch.column(len(names)), strict=True):
                if not gone.is_valid:
                    n = text.count(b"\n") + 1
                    texts.append(text)
                    before.append(n)
                    after.append(n)
                    continue
                keys = {np.array([k["key_a"], k["key_b"]]).tobytes() for k in gone.as_py()}
                lines = _keys(text, min_chars)
                kept = [line for line, key in lines if key not in keys]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                after.append(len(kept))
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            n = pa.array(before, pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, n, pa.array(np.array(before, np.int64) - np.array(after, np.int64))], names=[*names, "n_lines", "n_dropped"])

    schema = docs.select(*names).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(drop, schema)
