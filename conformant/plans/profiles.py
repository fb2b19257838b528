"""Profiles of the feeds from small summaries, one for each column and landing month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.operators.aggregates import stack_rows
from conformant.plans.feeds import RetailFeeds
from conformant.sources.sinks import path_exists

DATED_ENTITIES = ("customers", "orders", "order_items")
#: Sizes of the sketches: distinct counts have a standard error of 0.8%, medians a rank error of about 0.5%.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800
WHOLE = ("tinyint", "smallint", "int", "bigint")
SUMMARY = "column_name string, n_rows long, n_null long, distinct_sketch binary, value_sketch binary, table_name string, landing_month string"


def month_of(landed: str) -> Column:
    return F.date_format(landed, "yyyy-MM")


def _summaries(raw: DataFrame, table: str) -> DataFrame:
    """One row per column and landing month, all found in one pass over the feed."""
    columns = [(name, kind) for name, kind in raw.dtypes if name != "loaded_at"]
    parts = []
    for i, (name, kind) in enumerate(columns):
        value = F.col(f"`{name}`")
        marked = F.concat(F.lit("="), value.cast("string"))  # sketches skip empty text
        parts += [F.count(value).alias(f"n{i}"), F.hll_sketch_agg(marked, F.lit(DISTINCT_SIZE)).alias(f"d{i}")]
        if kind in WHOLE:
            parts.append(F.kll_sketch_agg_bigint(value.cast("long"), F.lit(QUANTILE_SIZE)).alias(f"v{i}"))
    monthly = raw.groupBy(month_of("loaded_at").alias("landing_month")).agg(F.count("*").alias("n_rows"), *parts)
    none = F.lit(None).cast("binary")
    rows = [
        F.struct(
            F.lit(name).alias("column_name"), "n_rows", (F.col("n_rows") - F.col(f"n{i}")).alias("n_null"),
            F.col(f"d{i}").alias("distinct_sketch"), (F.when(F.col(f"n{i}") > 0, F.col(f"v{i}")) if kind in WHOLE else none).alias("value_sketch"),
        )
        for i, (name, kind) in enumerate(columns)
    ]
    return monthly.select(F.inline(F.array(*rows)), F.lit(table).alias("table_name"), "landing_month")


class LandingSummaries:
    """A stored summary per feed, column and landing month, and profiles of any range of months from them alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.path)

    def add(self, feeds: RetailFeeds, since: str | None = None) -> None:
        """Summarise the months from ``since`` (``yyyy-MM``; all by default), replacing their summaries. Earlier rows are not read."""
        parts = []
        for entity in DATED_ENTITIES:
            for shop, raw in feeds.each(entity):
                landed = raw if since is None else raw.where(F.col("loaded_at") >= F.lit(f"{since}-01").cast("timestamp_ntz"))
                parts.append(_summaries(landed.where(F.col("loaded_at").isNotNull()), shop.feed_name(entity)))
        writer = stack_rows(parts).repartition("landing_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("table_name", "landing_month").parquet(self.path)

    def profile(self, ranges: DataFrame) -> DataFrame:
        """Profile every column over ranges of months.

        Args:
            ranges: ``table_name``, ``first_month``, ``last_month`` (``yyyy-MM``, both included).

        Returns:
            Per range and column: ``n_rows`` and ``n_null`` exactly, ``approx_distinct`` (non-null values, text compared exactly) and ``approx_median`` (a value that
            occurs; null except for whole numbers).
        """
        inside = F.col("landing_month").between(F.col("first_month"), F.col("last_month"))
        met = self.read().join(F.broadcast(ranges.distinct()), "table_name").where(inside)  # months, not rows
        merged = met.groupBy("table_name", "column_name", "first_month", "last_month").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("approx_distinct"), F.kll_merge_agg_bigint("value_sketch").alias("_values"),
            F.count("value_sketch").alias("_valued"),
        )
        median = F.when(F.col("_valued") > 0, F.kll_sketch_get_quantile_bigint("_values", F.lit(0.5))).cast("double")
        return merged.select("table_name", "column_name", "first_month", "last_month", "n_rows", "n_null", "approx_distinct", median.alias("approx_median"))

    def profile_to_each_month(self) -> DataFrame:
        """Profile all months up to each that a feed has."""
        months = self.read().select("table_name", "landing_month").distinct()
        ranges = months.select("table_name", F.lit("0000-01").alias("first_month"), F.col("landing_month").alias("last_month"))
        found = self.profile(ranges).withColumnRenamed("last_month", "landing_month")
        return found.select("table_name", "column_name", "landing_month", "n_rows", "n_null", "approx_distinct", "approx_median")
