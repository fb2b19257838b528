"""Quality and KPI reports over the Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformant.functions.dates import calendar_days_between
from conformant.functions.money import cents
from conformant.functions.text import NOT_DEFINED
from conformant.operators.aggregates import count_repeated_keys, stack_rows
from conformant.operators.lookups import find_orphans
from conformant.plans.retail import MAX_LINE_QUANTITY
from conformant.plans.silver import SilverLayer

# Primary key of each Silver table.
SILVER_KEYS = {
    "orders": ["global_order_id"],
    "order_items": ["order_id", "line_number"],
    "products": ["product_code"],
    "categories": ["category_code"],
    "customers": ["global_customer_id"],
}


def row_counts(silver: SilverLayer) -> DataFrame:
    """Rows in each Silver table."""
    tables = {**silver.tables(), "order_items": silver.lines}
    return stack_rows([
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SILVER_KEYS
    ])


def duplicate_keys(silver: SilverLayer) -> DataFrame:
    """Number of key values that occur more than once, per Silver table."""
    tables = silver.tables()
    return stack_rows([
        count_repeated_keys(tables[name], keys).select(
            F.lit(name).alias("table_name"), F.col("n").alias("duplicate_count")
        )
        for name, keys in SILVER_KEYS.items()
    ])


def orphan_order_lines(silver: SilverLayer) -> DataFrame:
    """Silver lines whose order id is null or names no Silver order."""
    return find_orphans(silver.order_items, silver.orders, "order_id", "global_order_id")


def orders_without_customer(silver: SilverLayer) -> DataFrame:
    """Silver orders whose customer id is null or names no Silver customer."""
    return find_orphans(silver.orders, silver.customers, "global_customer_id", "global_customer_id")


def products_without_category(silver: SilverLayer) -> DataFrame:
    """Silver products naming (in either shop) a category code that does not exist.

    ``not_defined`` (a shop that does not list the product) is not an orphan.
    """
    codes = (
        silver.categories.select(F.col("category_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    )
    p = silver.products
    es = codes.select(F.col("_code").alias("_es_code"), F.lit(True).alias("_es_known"))
    uk = codes.select(F.col("_code").alias("_uk_code"), F.lit(True).alias("_uk_known"))
    flagged = (
        p.join(es, p["category_code_es"] == es["_es_code"], "left")
        .join(uk, p["category_code_uk"] == uk["_uk_code"], "left")
    )

    def orphan(code: str, known: str):
        defined = F.col(code).isNull() | (F.col(code) != F.lit(NOT_DEFINED))
        return defined & F.col(known).isNull()

    return flagged.where(orphan("category_code_es", "_es_known") | orphan("category_code_uk", "_uk_known")).select(
        p.columns
    )


def orphans(silver: SilverLayer) -> DataFrame:
    """Foreign-key audit: orphan counts for the three Silver relations."""
    parts = {
        "order_items_to_orders": find_orphans(silver.lines, silver.orders, "order_id", "global_order_id"),
        "orders_to_customers": orders_without_customer(silver),
        "products_to_categories": products_without_category(silver),
    }
    return stack_rows([
        df.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit(rel).alias("relation"), "orphan_count")
        for rel, df in parts.items()
    ])


def date_violations(silver: SilverLayer) -> DataFrame:
    """Orders shipped before they were placed (full timestamps)."""
    return silver.orders.agg(F.count_if(F.col("ship_date") < F.col("order_date")).alias("violations"))


def bad_prices(silver: SilverLayer) -> DataFrame:
    """Products with a missing or non-positive price in either shop."""
    def bad(c: str):
        return F.col(c).isNull() | (F.col(c) <= 0)

    return silver.products.agg(F.count_if(bad("unit_price_es") | bad("unit_price_uk")).alias("bad_prices"))


def bad_lines(silver: SilverLayer) -> DataFrame:
    """Lines with an invalid euro price or a quantity outside 1..15."""
    p, q = F.col("unit_price_eur"), F.col("quantity")
    bad = p.isNull() | (p <= 0) | q.isNull() | (q <= 0) | (q > MAX_LINE_QUANTITY)
    return silver.lines.agg(F.count_if(bad).alias("bad_lines"))


def order_totals(silver: SilverLayer) -> DataFrame:
    """Exact euro total per global order id (quantity x euro price), as decimal."""
    lines = silver.lines.where(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * cents("unit_price_eur")).alias("order_total")
    )


def monthly_sales(silver: SilverLayer) -> DataFrame:
    """Gross euro sales by shop and month of year (years merged)."""
    totals = order_totals(silver)
    orders = silver.orders.select("global_order_id", "source_system", "order_date")
    joined = orders.join(totals, orders["global_order_id"] == totals["order_id"], "inner")
    grouped = joined.groupBy("source_system", F.month("order_date").cast("int").alias("month")).agg(
        F.sum("order_total").cast("double").alias("gross_amount_eur")
    )
    return grouped.orderBy(F.col("month").asc_nulls_last(), F.col("source_system").asc_nulls_last())


def lead_days(silver: SilverLayer) -> DataFrame:
    """Silver orders with both dates, with calendar lead days."""
    o = silver.orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    return o.withColumn("lead_days", calendar_days_between("order_date", "ship_date"))


def lead_time(silver: SilverLayer) -> DataFrame:
    """Mean (2 decimals), minimum and maximum calendar days from order to shipment."""
    return lead_days(silver).agg(
        F.round(F.avg("lead_days"), 2).alias("avg_lead_time_days"),
        F.min("lead_days").alias("min_days"),
        F.max("lead_days").alias("max_days"),
    )


def price_rank(silver: SilverLayer) -> DataFrame:
    """Dense rank of the Spanish price within the category, highest first."""
    p = silver.products.where(F.col("unit_price_es").isNotNull())
    group = F.coalesce(F.col("category_code_es"), F.col("category_code_uk"))
    # Only the distinct prices of a category are ranked, however many products share them.
    w = Window.partitionBy("_group").orderBy(F.col("_price").desc())
    prices = p.select(group.alias("_group"), F.col("unit_price_es").alias("_price")).distinct().withColumn(
        "price_rank", F.row_number().over(w).cast("long")
    )
    ranked = p.join(prices, group.eqNullSafe(F.col("_group")) & (F.col("unit_price_es") == F.col("_price"))).select(
        "product_code",
        F.col("category_code_es").alias("category"),
        F.col("unit_price_es").alias("unit_price_local"),
        "price_rank",
    )
    return ranked.orderBy("category", "price_rank", "product_code")
