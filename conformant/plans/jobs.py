"""The two batch jobs: raw feeds to Silver, and Silver to Gold."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from conformant.operators.harmonize import MissingColumnsError, missing_columns
from conformant.operators.quality import RULE_REPORT_SCHEMA, RuleViolationError, failed_errors, rule_report
from conformant.plans.audits import rule_checks, ship_delay_warnings
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GOLD_TABLES, GoldLayer
from conformant.plans.retail import ENTITIES
from conformant.plans.silver import CatalogSilver, SilverLayer, StoredSilver
from conformant.sources.releases import Releases
from conformant.sources.sinks import write_bucketed, write_table

SILVER_TABLES = ("categories", "products", "customers", "orders", "order_items")
WARNINGS_TABLE = "ship_delay_warnings"


@dataclass
class BuildResult:
    """Outcome of a build: the rule report, failures, and what was written."""

    report: DataFrame
    failures: list = field(default_factory=list)
    written: list = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not self.failures


def run_silver_build(
    feeds: RetailFeeds, out_dir: str, raise_on_failure: bool = True, sample_size: int = 3
) -> BuildResult:
    """Check every rule, then write the five Silver tables only if no error rule fails.

    All rules are counted before any write, in one report. The ship-delay
    warnings table is written on every run. On failure no Silver table is
    written and a ``RuleViolationError`` lists every failed rule with its
    count and a few offending rows. Tables are overwritten whole, so a rerun
    after a stop leaves the same tables.
    """
    spark = feeds.spark
    out = out_dir.rstrip("/")
    silver = SilverLayer(feeds)
    checks = rule_checks(feeds, silver)
    rows = rule_report(spark, checks).collect()
    report = spark.createDataFrame(rows, RULE_REPORT_SCHEMA)
    written = [write_table(ship_delay_warnings(SilverLayer(feeds.completed())), f"{out}/{WARNINGS_TABLE}")]
    failures = failed_errors(rows, checks, sample_size if raise_on_failure else 0)
    if failures:
        if raise_on_failure:
            raise RuleViolationError(failures)
        return BuildResult(report, failures, written)
    for name, df in silver.tables().items():
        written.append(write_table(df, f"{out}/{name}"))
    return BuildResult(report, failures, written)


def write_silver_tables(silver: SilverLayer, out_dir: str) -> list[dict]:
    """Write the five Silver tables as they are, without enforcing rules."""
    out = out_dir.rstrip("/")
    return [write_table(df, f"{out}/{name}") for name, df in silver.tables().items()]


def register_silver_tables(silver: SilverLayer, out_dir: str, prefix: str, buckets: int) -> CatalogSilver:
    """Write the Silver tables into the catalog, orders and lines bucketed by order.

    The fact and all else that joins or groups lines by order then shuffles no lines. Choose ``buckets`` so that one holds about
    128 MB of lines. ``prefix`` starts the names of the tables and may name a database.
    """
    out, keys = out_dir.rstrip("/"), {"orders": "global_order_id", "order_items": "order_id"}
    for name, df in silver.tables().items():
        if name in keys:
            write_bucketed(df, f"{prefix}{name}", f"{out}/{name}", keys[name], ["line_number"] if name == "order_items" else [], buckets)
        else:
            df.write.mode("overwrite").format("parquet").option("path", f"{out}/{name}").saveAsTable(f"{prefix}{name}")
    return CatalogSilver(silver.spark, prefix)


def run_gold_build(spark: SparkSession, silver_dir: str, out_dir: str) -> DataFrame:
    """Read the Silver tables, write the eight dimensions then the fact, and report sizes.

    Each table is overwritten whole; the fact is written last. Returns one
    row per table: table_name, row_count, column_count.
    """
    gold = GoldLayer(StoredSilver(spark, silver_dir))
    out = out_dir.rstrip("/")
    summary = []
    for name in GOLD_TABLES:
        info = write_table(getattr(gold, name), f"{out}/{name}")
        summary.append((name, info["rows"], info["cols"]))
    return spark.createDataFrame(summary, "table_name string, row_count long, column_count long")


def run_warehouse_build(feeds: RetailFeeds, out_dir: str) -> DataFrame:
    """Build the whole warehouse from raw feeds: five Silver tables under ``silver``, nine Gold tables under ``gold``.

    Feeds need only their required columns; if any lack some, nothing is written and the error names them all. Other broken rules
    don't stop the build. Returns the fact.
    """
    absent = {}
    for entity in ENTITIES:
        for shop, raw in feeds.each(entity):
            if missing := missing_columns(raw, shop.required(entity)):
                absent[shop.feed_name(entity)] = missing
    if absent:
        raise MissingColumnsError("; ".join(f"{feed}: missing required columns {names}" for feed, names in absent.items()))
    out = out_dir.rstrip("/")
    write_silver_tables(SilverLayer(feeds), f"{out}/silver")
    run_gold_build(feeds.spark, f"{out}/silver", f"{out}/gold")
    return feeds.spark.read.parquet(f"{out}/gold/fact_order_item")


def publish_warehouse(releases: Releases, release: int, feeds: RetailFeeds) -> None:
    """Publish the five Silver tables (as ``silver_<name>``) and the nine Gold tables of the feeds as one release.

    Broken rules don't stop it. A release that is already published stays as it is.
    """

    def write(folder: str) -> None:
        for name, df in SilverLayer(feeds).tables().items():
            write_table(df, f"{folder}/silver_{name}")
        gold = GoldLayer(StoredSilver(releases.spark, folder, "silver_"))
        for name in GOLD_TABLES:
            write_table(getattr(gold, name), f"{folder}/{name}")

    releases.publish(release, write)
