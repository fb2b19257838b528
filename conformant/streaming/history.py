"""Customer history: every version of each customer with its validity interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from conformant.operators.sequencing import DEFAULT_HOT_ROWS, number_hot_groups, split_hot
from conformant.streaming.buckets import (
    BUCKET,
    DEFAULT_BUCKETS,
    append_log,
    bucket_of,
    log_schema,
    overwrite_partitions,
    read_buckets,
    read_table,
    touched_buckets,
)


def _epoch_micros(col: str):
    """Zone-free microseconds since 1970-01-01 of a ``timestamp_ntz`` (an ordering key)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def _starts_by_window(at_instant: DataFrame, key: str, order_col: str) -> DataFrame:
    """Version starts with their end, using windows partitioned by the key."""
    w = Window.partitionBy(key).orderBy(order_col)
    starts = at_instant.withColumn("_prev", F.lag("_state").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_state"))
    )
    return starts.withColumn("valid_to", F.lead(order_col).over(w)).drop("_prev")


def _starts_by_rank(at_instant: DataFrame, key: str, order_col: str) -> DataFrame:
    """Version starts with their end for hot keys, without gathering a key in one task.

    Instants are ranked per key by the skew-safe numbering; the previous
    instant and the next version start are then found by equi-joins on
    (key, rank +- 1), whose keys are unique, so a hot key spreads over tasks.
    """
    ranked, _ = number_hot_groups(at_instant.withColumn("_pos", _epoch_micros(order_col)), key, "_pos", "_rank")
    prev = ranked.select(F.col(key).alias("_k"), (F.col("_rank") + 1).alias("_r"), F.col("_state").alias("_prev"))
    with_prev = ranked.join(prev, (F.col(key) == F.col("_k")) & (F.col("_rank") == F.col("_r")), "left")
    starts = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_state"))).select(
        key, order_col, "_state", "_pos"
    )
    numbered, _ = number_hot_groups(starts, key, "_pos", "_srank")
    nxt = numbered.select(F.col(key).alias("_k"), (F.col("_srank") - 1).alias("_r"), F.col(order_col).alias("valid_to"))
    return numbered.join(nxt, (F.col(key) == F.col("_k")) & (F.col("_srank") == F.col("_r")), "left").select(
        key, order_col, "_state", "valid_to"
    )


def versions(
    df: DataFrame, key: str, order_col: str, attrs: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Collapse runs of equal rows per key into versions with valid_from / valid_to / is_current.

    Rows are ordered per key by ``order_col``. A row whose attributes equal
    the previous row's extends the current version; a changed row starts a
    new one, which closes the previous version at its own ``order_col``.
    Differing rows that share one ``order_col`` value are resolved to a single
    state for that instant (the largest attribute tuple), so every version has
    a distinct ``valid_from`` and a non-empty interval.

    Keys with more than ``hot_rows`` instants (found by a partially
    aggregated count) are handled without per-key windows.
    """
    others = [a for a in attrs if a != key]
    at_instant = df.where(F.col(key).isNotNull()).groupBy(key, order_col).agg(
        F.max(F.struct(*others)).alias("_state")
    )
    ordinary, heavy = split_hot(at_instant, key, hot_rows)
    starts = _starts_by_window(ordinary, key, order_col).unionByName(_starts_by_rank(heavy, key, order_col))
    return starts.select(
        key, *[F.col(f"_state.{a}").alias(a) for a in others],
        F.col(order_col).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


class HistoryMaintainer:
    """``foreachBatch`` handler keeping a bucketed version history up to date.

    Each batch is appended to a landing log; the histories of the buckets it
    touches are rebuilt from the log, so rows landing out of order still
    split or close versions correctly, and a replayed batch rebuilds the same
    versions (no duplicates).
    """

    def __init__(self, table: str, log: str, key: str, order_col: str, attrs: Sequence[str],
                 n_buckets: int = DEFAULT_BUCKETS):
        self.table, self.log = table.rstrip("/"), log.rstrip("/")
        self.key, self.order_col, self.attrs = key, order_col, list(attrs)
        self.n_buckets = n_buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, self.landed = batch.sparkSession, batch.schema
        rows = batch.where(F.col(self.key).isNotNull()).select(
            self.key, *[a for a in self.attrs if a != self.key], self.order_col
        ).withColumn(BUCKET, bucket_of(self.key, self.n_buckets)).persist()
        try:
            buckets = touched_buckets(rows)
            if not buckets:
                return
            append_log(rows, self.log, batch_id)
        finally:
            rows.unpersist()
        logged = read_buckets(spark, self.log, buckets, log_schema(rows))
        rebuilt = versions(logged, self.key, self.order_col, self.attrs).withColumn(
            BUCKET, bucket_of(self.key, self.n_buckets)
        )
        overwrite_partitions(rebuilt, self.table)

    @property
    def schema(self) -> StructType:
        kinds = {f.name: f for f in self.landed}
        ends = [StructField("valid_from", kinds[self.order_col].dataType), StructField("valid_to", kinds[self.order_col].dataType)]
        others = [kinds[a] for a in self.attrs if a != self.key]
        return StructType([kinds[self.key], *others, *ends, StructField("is_current", BooleanType())])

    def read(self, spark) -> DataFrame:
        return read_table(spark, self.table, self.schema)
