"""Incremental warehouse queries, each a function of (spark, landing folder).

Each call streams the feeds that have landed in the folder (available-now
trigger) into a fresh state folder under the session's checkpoint root, then
returns the maintained table. Scheduled deployments call the ``start_*``
functions with a fixed state folder instead, so every run resumes where the
last one stopped. ``n_buckets`` sets how finely the maintained tables are
split by key: a micro-batch rewrites only the buckets it touches, so it
should be well above the number of keys in a typical batch.
``max_files_per_trigger`` bounds the files of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from conformant.plans.feeds import RetailFeeds
from conformant.plans.silver import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_ITEM_COLUMNS,
    SilverLayer,
    customers_frame,
    order_items_frame,
    orders_frame,
)
from conformant.session import work_dir
from conformant.streaming.buckets import DEFAULT_BUCKETS
from conformant.streaming.history import HistoryMaintainer
from conformant.streaming.ingest import LineIngest
from conformant.streaming.runner import run_to_end, start_batches
from conformant.streaming.sales import CurrentFactMaintainer, MonthlySalesMaintainer, envelope
from conformant.streaming.sources import shop_streams
from conformant.streaming.unmatched import UnmatchedLines
from conformant.streaming.upserts import LatestUpsert

CUSTOMER_ATTRS = [c for c in CUSTOMER_COLUMNS if c != "loaded_at"]


def start_orders_latest(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, LatestUpsert]:
    handler = LatestUpsert(
        f"{state}/table", f"{state}/staging", "global_order_id", "loaded_at", ORDER_COLUMNS, n_buckets
    )
    stream = shop_streams(spark, folder, "orders", orders_frame, max_files_per_trigger)
    return start_batches(stream, handler, f"{state}/checkpoint", **kw), handler


def start_customers_latest(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, LatestUpsert]:
    handler = LatestUpsert(
        f"{state}/table", f"{state}/staging", "global_customer_id", "loaded_at", CUSTOMER_COLUMNS, n_buckets
    )
    stream = shop_streams(spark, folder, "customers", customers_frame, max_files_per_trigger)
    return start_batches(stream, handler, f"{state}/checkpoint", **kw), handler


def start_customer_history(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, HistoryMaintainer]:
    handler = HistoryMaintainer(
        f"{state}/table", f"{state}/log", "global_customer_id", "loaded_at", CUSTOMER_ATTRS, n_buckets
    )
    stream = shop_streams(spark, folder, "customers", customers_frame, max_files_per_trigger)
    return start_batches(stream, handler, f"{state}/checkpoint", **kw), handler


def start_line_ingest(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, LineIngest]:
    handler = LineIngest(f"{state}/table", f"{state}/log", ORDER_ITEM_COLUMNS, n_buckets=n_buckets)
    stream = shop_streams(spark, folder, "order_items", order_items_frame, max_files_per_trigger)
    return start_batches(stream, handler, f"{state}/checkpoint", **kw), handler


def _orders_and_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return envelope(
        shop_streams(spark, folder, "orders", orders_frame, max_files_per_trigger),
        shop_streams(spark, folder, "order_items", order_items_frame, max_files_per_trigger),
    )


def start_monthly_sales(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, MonthlySalesMaintainer]:
    handler = MonthlySalesMaintainer(state, n_buckets)
    return start_batches(_orders_and_lines(spark, folder, max_files_per_trigger), handler, f"{state}/checkpoint", **kw), handler


def start_current_fact(
    spark: SparkSession, folder: str, state: str, n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, CurrentFactMaintainer]:
    silver = SilverLayer(RetailFeeds(spark, folder))
    handler = CurrentFactMaintainer(state, silver.customers, silver.products, n_buckets)
    return start_batches(_orders_and_lines(spark, folder, max_files_per_trigger), handler, f"{state}/checkpoint", **kw), handler


def start_unmatched_lines(
    spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None = None, **kw
) -> tuple[StreamingQuery, UnmatchedLines]:
    """Log orders and lines as they land; call the handler's ``report`` after each run."""
    handler = UnmatchedLines(spark, state)
    return start_batches(_orders_and_lines(spark, folder, max_files_per_trigger), handler, f"{state}/checkpoint", **kw), handler


def _run(spark: SparkSession, folder: str, name: str, starter) -> DataFrame:
    query, handler = starter(spark, folder, work_dir(spark, name))
    run_to_end(query)
    return handler.read(spark)


def orders_latest_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current state of every order: newest landing per global order id."""
    return _run(spark, feed_dir, "orders-latest", start_orders_latest)


def customers_latest_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current state of every customer: newest landing per global customer id."""
    return _run(spark, feed_dir, "customers-latest", start_customers_latest)


def customer_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every customer version with its validity interval."""
    return _run(spark, feed_dir, "customer-history", start_customer_history)


def order_items_stream_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver lines ingested continuously, numbered in file order."""
    return _run(spark, feed_dir, "line-ingest", start_line_ingest)


def monthly_sales_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Euro sales per shop and order month, maintained from the order and line streams."""
    return _run(spark, feed_dir, "monthly-sales", start_monthly_sales)


def fact_order_item_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order-line fact joined to each order's latest version, kept by order month."""
    return _run(spark, feed_dir, "current-fact", start_current_fact)


def unmatched_lines_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines whose order has not landed within seven days, each reported once."""
    query, handler = start_unmatched_lines(spark, feed_dir, work_dir(spark, "unmatched-lines"))
    run_to_end(query)
    return handler.report(spark)
