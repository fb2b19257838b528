"""Continuous ingestion of order lines with file-order line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from conformant.operators.sequencing import number_within_group
from conformant.streaming.buckets import (
    BATCH,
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


class LineIngest:
    """``foreachBatch`` handler maintaining a numbered lines table.

    Lines are logged by order bucket; the buckets a batch touches are
    renumbered from the log, so a line that lands late (or before its order)
    still gets its file-order number and later numbers shift. Exact repeats
    stay as many times as they landed.
    """

    def __init__(self, table: str, log: str, columns: Sequence[str], group: str = "order_id",
                 order_by: Sequence[str] = ("record_no",), n_buckets: int = DEFAULT_BUCKETS):
        self.table, self.log = table.rstrip("/"), log.rstrip("/")
        self.columns, self.group, self.order_by = list(columns), group, list(order_by)
        self.n_buckets = n_buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, self.landed = batch.sparkSession, batch.schema
        unnumbered = [c for c in self.columns if c != "line_number"]
        rows = batch.select(unnumbered).withColumn(BUCKET, bucket_of(self.group, self.n_buckets)).persist()
        try:
            buckets = touched_buckets(rows)
            if not buckets:
                return
            append_log(rows, self.log, batch_id)
        finally:
            rows.unpersist()
        logged = read_buckets(spark, self.log, buckets, log_schema(rows)).drop(BATCH)
        numbered, ungrouped = number_within_group(logged, self.group, self.order_by)
        rebuilt = numbered.unionByName(ungrouped).select(*self.columns, BUCKET)
        overwrite_partitions(rebuilt, self.table)

    def read(self, spark) -> DataFrame:
        kinds = {f.name: f for f in self.landed} | {"line_number": StructField("line_number", IntegerType())}
        return read_table(spark, self.table, StructType([kinds[c] for c in self.columns]))
