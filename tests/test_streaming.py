"""Incremental queries against their batch definitions, over several landings and a restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conformant.functions.money import exact_sum
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer, fact_lines, order_keys
from conformant.plans.retail import SHOPS
from conformant.plans.silver import SilverLayer
from conformant.streaming import queries as inc
from conformant.streaming.history import versions
from conformant.streaming.runner import run_to_end
from conformant.streaming.upserts import latest_rows
from conformant.operators.sequencing import number_within_group

ENTITIES = ("categories", "products", "customers", "orders", "order_items")


def sortable(rows):
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def rows_of(df):
    return sortable(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The sf0.001 feeds split into three landings per feed; returns (all-in folder, split source)."""
    src = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="conformant-landing-")
    parts = {}
    for entity in ENTITIES:
        for shop in SHOPS:
            name = shop.feed_name(entity)
            table = pq.read_table(os.path.join(src, f"{name}.parquet"))
            if "loaded_at" in table.column_names:
                pdf = table.to_pandas()
                cut1, cut2 = pdf["loaded_at"].quantile([0.4, 0.8])
                chunks = [pdf[pdf.loaded_at <= cut1], pdf[(pdf.loaded_at > cut1) & (pdf.loaded_at <= cut2)],
                          pdf[pdf.loaded_at > cut2]]
                parts[name] = [pa.Table.from_pandas(c, schema=table.schema, preserve_index=False) for c in chunks]
            else:
                pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder, parts


def land(folder, parts, which):
    """Write the chosen chunk of every split feed as one landed file."""
    for name, chunks in parts.items():
        pq.write_table(chunks[which], os.path.join(folder, f"{name}-{which}.parquet"))


def test_incremental_queries_match_batch(spark, landing):
    folder, parts = landing
    state = tempfile.mkdtemp(prefix="conformant-state-")
    starters = {
        "orders": inc.start_orders_latest,
        "customers": inc.start_customers_latest,
        "history": inc.start_customer_history,
        "lines": inc.start_line_ingest,
        "sales": inc.start_monthly_sales,
        "fact": inc.start_current_fact,
    }
    handlers = {}
    # Newest landing first, then the older ones: late files must not undo newer state.
    for step, which in enumerate((2, 0, 1)):
        land(folder, parts, which)
        for key, start in starters.items():
            query, handler = start(spark, folder, f"{state}/{key}", available_now=True)
            run_to_end(query)
            handlers[key] = handler

    # Batch definitions over everything that landed.
    silver = SilverLayer(RetailFeeds(spark, folder))
    assert silver.order_items.count() == sum(c.num_rows for n, cs in parts.items() if "order_items" in n for c in cs)
    gold = GoldLayer(silver)

    expect_orders = latest_rows(silver.orders, "global_order_id", "loaded_at")
    assert rows_of(handlers["orders"].read(spark)) == rows_of(expect_orders)

    expect_customers = latest_rows(silver.customers, "global_customer_id", "loaded_at")
    assert rows_of(handlers["customers"].read(spark)) == rows_of(expect_customers)

    attrs = [c for c in silver.customers.columns if c != "loaded_at"]
    expect_history = versions(silver.customers, "global_customer_id", "loaded_at", attrs)
    got_history = handlers["history"].read(spark).select(expect_history.columns)
    assert sortable(rows_of(got_history)) == sortable(rows_of(expect_history))
    history = got_history.collect()
    assert len({(r["global_customer_id"], r["valid_from"]) for r in history}) == len(history)
    by_id = {}
    for r in history:
        by_id.setdefault(r["global_customer_id"], []).append((r["valid_from"], r["valid_to"], r["is_current"]))
    for spans in by_id.values():
        spans.sort()
        assert [s[2] for s in spans] == [False] * (len(spans) - 1) + [True]
        assert all(a[1] == b[0] and a[0] < a[1] for a, b in zip(spans, spans[1:]))

    got_lines = handlers["lines"].read(spark)
    assert sortable(rows_of(got_lines)) == sortable(rows_of(silver.order_items.select(got_lines.columns)))

    fact = gold.fact_with("order_date")
    expect_sales = fact.groupBy(
        "source_system",
        F.floor(F.col("date_sk_order") / 10000).cast("int").alias("order_year"),
        (F.floor(F.col("date_sk_order") / 100) % 100).cast("int").alias("order_month"),
    ).agg(F.count(F.lit(1)).alias("n_lines"), exact_sum("amount_eur").alias("gross_amount_eur"))
    got_sales = handlers["sales"].read(spark).select(expect_sales.columns)
    assert sortable(rows_of(got_sales)) == sortable(rows_of(expect_sales))

    latest = latest_rows(silver.orders, "global_order_id", "loaded_at")
    keyed = order_keys(latest, silver.customers, gold.calendar_start, gold.calendar_end)
    numbered, _ = number_within_group(
        silver.order_items_with_order_id.drop("line_number"), "order_id", ["record_no"]
    )
    expect_fact = fact_lines(numbered, keyed, silver.products)
    got_fact = handlers["fact"].read(spark).select(expect_fact.columns)
    assert sortable(rows_of(got_fact)) == sortable(rows_of(expect_fact))
