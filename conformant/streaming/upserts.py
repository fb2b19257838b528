"""Latest-state tables: merge each landed batch, newest landing winning per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conformant.operators.dimensions import latest_rows
from conformant.streaming.buckets import (
    BUCKET,
    DEFAULT_BUCKETS,
    bucket_of,
    overwrite_partitions,
    read_buckets,
    read_table,
    remove_path,
    stage_once,
    touched_buckets,
)


class LatestUpsert:
    """``foreachBatch`` handler merging batches into a bucketed latest-state table.

    Per batch: keep the newest row per key, read only the buckets the batch
    touches, merge (newest ``order_col`` wins, so an older landing never
    replaces a newer one), stage the merged buckets, then replace those
    buckets in the table. Replaying a batch reuses its staged copy.
    """

    def __init__(self, table: str, staging: str, key: str, order_col: str, columns: Sequence[str],
                 n_buckets: int = DEFAULT_BUCKETS):
        self.table, self.staging = table.rstrip("/"), staging.rstrip("/")
        self.key, self.order_col, self.columns = key, order_col, list(columns)
        self.n_buckets = n_buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, self.landed = batch.sparkSession, batch.schema
        staged_path = f"{self.staging}/batch={batch_id}"
        incoming = latest_rows(batch.select(self.columns), self.key, self.order_col).withColumn(
            BUCKET, bucket_of(self.key, self.n_buckets)
        ).persist()
        try:
            buckets = touched_buckets(incoming)
            if not buckets:
                return

            def merged() -> DataFrame:
                current = read_buckets(spark, self.table, buckets, incoming.schema)
                both = incoming.unionByName(current.select(incoming.columns))
                return latest_rows(both, self.key, self.order_col, incoming.columns)

            staged, created = stage_once(spark, staged_path, merged)
            overwrite_partitions(staged, self.table)
            if created:
                remove_path(spark, staged_path)
        finally:
            incoming.unpersist()

    def read(self, spark) -> DataFrame:
        kinds = {f.name: f for f in self.landed}
        return read_table(spark, self.table, StructType([kinds[c] for c in self.columns]))
