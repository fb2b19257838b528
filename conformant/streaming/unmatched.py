"""Watching for order lines whose order doesn't land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.operators.aggregates import stack_rows
from conformant.sources.releases import Releases
from conformant.streaming.buckets import BATCH, overwrite_partitions
from conformant.streaming.sales import KIND, LINE_KIND, order_key_of

LINE_COLUMNS = ["source_system", "record_no", "order_id", "product_code", "loaded_at"]
TABLE = "unmatched_lines"


class UnmatchedLines:
    """``foreachBatch`` handler that logs orders and lines, and reports lines whose order is overdue.

    A batch only logs what landed, in a partition of its own, so a replayed batch changes nothing. ``report`` then looks at
    everything that has been read, so neither the cut of batches nor the order of the streams matters. Each report is published as
    a whole and holds only lines that no earlier one names, so a line is reported once, also after a stop.
    """

    def __init__(self, spark: SparkSession, state: str, allowed_days: int = 7):
        self.log = f"{state.rstrip('/')}/landed"
        self.reports = Releases(spark, f"{state.rstrip('/')}/reports")
        self.allowed_days = allowed_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(KIND, order_key_of().alias("order_id"), "source_system", "record_no", "product_code", "loaded_at")
        overwrite_partitions(slim.withColumn(BATCH, F.lit(batch_id)), self.log, (BATCH, KIND))

    def _overdue(self, spark: SparkSession) -> DataFrame:
        """Lines whose time is over, without an order that landed in time."""
        landed = spark.read.parquet(self.log)
        clock = landed.agg(F.max("loaded_at")).first()[0]
        first = landed.where((F.col(KIND) != LINE_KIND) & F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_order")).agg(F.min("loaded_at").alias("_landed"))
        lines = landed.where(F.col(KIND) == LINE_KIND).groupBy("source_system", "record_no").agg(F.min(F.struct("order_id", "product_code", "loaded_at")).alias("_line"))
        due = F.col("loaded_at") + F.make_dt_interval(F.lit(self.allowed_days))
        lines = lines.select("source_system", "record_no", "_line.*").withColumn("due_at", due).where(F.col("due_at") <= F.lit(clock))
        named = lines.where(F.col("order_id").isNotNull())  # the others have no order, and would meet in one task
        in_time = (F.col("order_id") == F.col("_order")) & (F.col("_landed") <= F.col("due_at"))
        return named.join(first, in_time, "left_anti").unionByName(lines.where(F.col("order_id").isNull()))

    def report(self, spark: SparkSession) -> DataFrame:
        """Publish the lines that have become overdue since the last report, and return all reported lines."""
        known = self.read(spark)

        def write(folder: str) -> None:
            found = self._overdue(spark)
            if known is not None:
                found = found.join(known.select("source_system", "record_no"), ["source_system", "record_no"], "left_anti")
            found.select(*LINE_COLUMNS, "due_at").write.mode("overwrite").parquet(f"{folder}/{TABLE}")

        self.reports.publish((self.reports.current() or 0) + 1, write)
        return self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All reported lines; null before the first report."""
        published = [self.reports.tables(n)[TABLE] for n in self.reports.published()]
        return stack_rows(published) if published else None
