"""Business analytics over the Gold fact and the Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformant.functions.dates import whole_days_elapsed
from conformant.functions.money import cents, exact_sum, line_amount
from conformant.functions.text import NOT_DEFINED
from conformant.operators.lookups import flag_known
from conformant.plans.gold import GoldLayer
from conformant.operators.dimensions import alias_member
from conformant.functions.text import normalize_text
from conformant.plans.reports import lead_days, order_totals
from conformant.plans.retail import ORDER_STATUSES, SHIPPING_METHODS
from conformant.plans.silver import SilverLayer
from conformant.operators.dimensions import latest_rows

# Lag, in whole days, above which a landing counts as late.
LATE_LANDING_DAYS = 30
# Quantiles reported for order-to-ship lead days.
LEAD_TIME_QUANTILES = (0.5, 0.9, 0.99)


def _year_month_of_key(key: str):
    k = F.col(key)
    return (F.floor(k / 10000).cast("int").alias("order_year"), (F.floor(k / 100) % 100).cast("int").alias("order_month"))


def top_products_by_revenue(gold: GoldLayer, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products per shop by euro revenue in the fact."""
    per_product = gold.sales_lines().where(F.col("product_sk").isNotNull()).groupBy(
        "source_system", "product_sk"
    ).agg(exact_sum("amount_eur").alias("revenue_eur"), F.count(F.lit(1)).alias("n_lines"))
    products = gold.dim_product.select("product_sk", "product_code")
    named = per_product.join(products, "product_sk", "inner")
    w = Window.partitionBy("source_system").orderBy(
        F.col("revenue_eur").desc_nulls_last(), F.col("product_code").asc()
    )
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("source_system", "rank", "product_code", "revenue_eur", "n_lines")


def customer_order_summary(silver: SilverLayer) -> DataFrame:
    """Orders, lines, spend and first/last order date per customer id seen in orders."""
    orders = silver.orders.where(F.col("global_customer_id").isNotNull())
    per_pair = orders.groupBy("global_customer_id", "global_order_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    lines = silver.lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(cents(line_amount("quantity", "unit_price_eur"))).alias("_amount"),
    )
    joined = per_pair.join(lines, per_pair["global_order_id"] == lines["order_id"], "left")
    summary = joined.groupBy("global_customer_id").agg(
        F.count("global_order_id").alias("n_orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.sum("_amount").cast("double").alias("gross_amount_eur"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    known = flag_known(summary, silver.customers.select("global_customer_id"), "global_customer_id", "known_customer")
    return known.select(
        "global_customer_id", "n_orders", "n_lines", "gross_amount_eur",
        "first_order_date", "last_order_date", "known_customer",
    )


def sla_breaches_by_method(silver: SilverLayer) -> DataFrame:
    """Shipped orders per shop and method that missed the method's maximum delivery days."""
    sla = F.broadcast(SHIPPING_METHODS.table(silver.spark).select(
        F.col("code").alias("shipping_method_id"), "sla_max_days"
    ))
    o = lead_days(silver).join(sla, "shipping_method_id", "left")
    grouped = o.groupBy("source_system", "shipping_method_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.max("sla_max_days").alias("sla_max_days"),
        F.count_if(F.col("lead_days") > F.col("sla_max_days")).alias("_late"),
        F.avg("lead_days").alias("avg_lead_days"),
    )
    n_late = F.when(F.col("sla_max_days").isNotNull(), F.col("_late"))
    return grouped.select(
        "source_system", "shipping_method_id", "n_orders", "sla_max_days",
        n_late.cast("long").alias("n_late"),
        (n_late / F.col("n_orders")).alias("late_share"),
        "avg_lead_days",
    )


def return_rate_by_source_month(gold: GoldLayer) -> DataFrame:
    """Share of lines returned and returned euro value per shop and order month."""
    fact = gold.sales_lines("returned", "order_date")
    grouped = fact.groupBy(
        "source_system",
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    ).agg(
        F.count("returned").alias("n_lines"),
        F.count_if(F.col("returned")).alias("n_returned"),
        F.coalesce(F.sum(F.when(F.col("returned"), cents("amount_eur"))), F.lit(0)).cast("double").alias(
            "returned_amount_eur"
        ),
    )
    return grouped.select(
        "source_system", "order_year", "order_month", "n_lines", "n_returned",
        F.when(F.col("n_lines") > 0, F.col("n_returned") / F.col("n_lines")).alias("return_rate"),
        "returned_amount_eur",
    )


def sales_by_category_month(gold: GoldLayer) -> DataFrame:
    """Euro sales and line counts per product category and calendar month of order."""
    products = (gold.dim_product.select(
        "product_sk",
        F.when(F.col("category_code_es") != NOT_DEFINED, F.col("category_code_es"))
        .otherwise(F.col("category_code_uk")).alias("_code"),
    ))
    fact = gold.sales_lines().join(products, "product_sk", "left")
    fact = fact.withColumn(
        "category_code", F.when(F.col("_code") != NOT_DEFINED, F.col("_code"))
    )
    grouped = fact.groupBy(*_year_month_of_key("date_sk_order"), "category_code").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum("amount_eur").alias("gross_amount_eur")
    )
    names = gold.dim_category.select("category_code", "category_name_es")
    return grouped.join(names, "category_code", "left").select(
        "order_year", "order_month", "category_code", "category_name_es", "n_lines", "gross_amount_eur"
    )


def daily_sales_by_source(gold: GoldLayer) -> DataFrame:
    """Daily orders, lines and euro sales per shop, with calendar attributes."""
    grouped = gold.sales_lines().groupBy("source_system", "date_sk_order").agg(
        F.count_distinct("global_order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum("amount_eur").alias("gross_amount_eur"),
    )
    calendar = F.broadcast(gold.dim_date.select(F.col("date_sk").alias("date_sk_order"), "date", "is_weekend"))
    return grouped.join(calendar, "date_sk_order", "left").select(
        "source_system", "date_sk_order", "date", "is_weekend", "n_orders", "n_lines", "gross_amount_eur"
    )


def payment_mix_by_source(gold: GoldLayer) -> DataFrame:
    """Orders and euro sales per shop and payment type; unmapped labels form one group."""
    per_order = gold.sales_lines().groupBy("source_system", "payment_type_sk", "global_order_id").agg(
        F.sum(cents("amount_eur")).alias("_amount")
    )
    by_payment, by_shop = ["source_system", "payment_type_sk"], ["source_system"]
    grouped = per_order.groupingSets([by_payment, by_shop], *by_payment).agg(
        F.grouping("payment_type_sk").alias("_whole_shop"),
        F.count_distinct("global_order_id").alias("n_orders"),
        F.sum("_amount").cast("double").alias("gross_amount_eur"),
    )
    shop_orders = F.max(F.when(F.col("_whole_shop") == 1, F.col("n_orders"))).over(Window.partitionBy("source_system"))
    shares = grouped.withColumn("order_share", F.col("n_orders") / shop_orders).where(F.col("_whole_shop") == 0)
    names = F.broadcast(gold.dim_payment_type.where(F.col("payment_type_code").isNotNull()).select(
        "payment_type_sk", "payment_type_name"
    ))
    return shares.join(names, "payment_type_sk", "left").select(
        "source_system", "payment_type_name", "n_orders", "gross_amount_eur", "order_share"
    )


def late_arrivals(silver: SilverLayer, late_days: int = LATE_LANDING_DAYS) -> DataFrame:
    """How late orders land after being placed, per shop and landing month."""
    o = silver.orders.where(F.col("order_date").isNotNull()).withColumn(
        "lag_days", whole_days_elapsed("order_date", "loaded_at")
    )
    return o.groupBy(
        "source_system", F.date_format("loaded_at", "yyyy-MM").alias("landing_month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") > late_days).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
    )


def approx_distinct_customers_monthly(
    silver: SilverLayer, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Approximate distinct ordering customers per shop and order month.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) counts every
    group in one partially aggregated pass. Groups whose estimate is below
    ``exact_below`` are recounted exactly, from their own rows only, so small
    groups are never off by one; large groups keep the sketch's estimate.
    """
    keys = ["source_system", "order_year", "order_month"]
    o = silver.orders.where(F.col("global_customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "source_system",
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        "global_customer_id",
    )
    approx = o.groupBy(*keys).agg(F.approx_count_distinct("global_customer_id", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select(*keys)
    exact = (
        o.join(small, keys, "left_semi")
        .select(*keys, "global_customer_id").distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias("approx_customers")
    )


def approx_lead_time_quantiles(silver: SilverLayer, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead days per shop.

    ``percentile_approx`` returns a value present in the data, with rank error
    about 1/accuracy.
    """
    qs = list(LEAD_TIME_QUANTILES)
    per_shop = lead_days(silver).groupBy("source_system").agg(
        F.percentile_approx("lead_days", qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_values").alias("lead_days"))
    return per_shop.select("source_system", F.explode(pairs).alias("p")).select(
        "source_system", F.col("p.quantile").alias("quantile"), F.col("p.lead_days").cast("long").alias("lead_days")
    )


def order_status_transitions(silver: SilverLayer) -> DataFrame:
    """How orders move between statuses across their landed versions, per shop.

    Statuses are catalog names where a label maps to one, else the
    normalised label. The landed versions of each global order id form a
    status history (as customer history does; same-instant landings resolve
    to one status), and each version is paired with the one it replaced by
    an equi-join on (order, start = previous end), so no order is gathered in
    one task. Each change counts once as (from_status, to_status).
    """
    from conformant.streaming.history import versions

    _, name = alias_member(F.col("status"), ORDER_STATUSES)
    o = silver.orders.select(
        "global_order_id", "source_system", "loaded_at", F.coalesce(name, normalize_text("status")).alias("status")
    )
    spans = versions(o, "global_order_id", "loaded_at", ["global_order_id", "source_system", "status"])
    prev = spans.select(
        F.col("global_order_id").alias("_order"), F.col("valid_to").alias("_end"), F.col("status").alias("from_status")
    )
    changes = spans.join(
        prev, (F.col("global_order_id") == F.col("_order")) & (F.col("valid_from") == F.col("_end")), "inner"
    )
    return changes.groupBy("source_system", "from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("global_order_id").alias("n_orders")
    )


def customer_cohort_revenue(silver: SilverLayer) -> DataFrame:
    """Euro revenue by first-order month (cohort) and months since that first order.

    An order that landed more than once counts once, by its latest version. A
    customer's cohort is the month of their earliest order date. Each order
    contributes its exact line total to the month offset between its order
    date and the cohort month; active_customers counts distinct customers
    ordering at that offset.
    """
    latest = latest_rows(silver.orders, "global_order_id", "loaded_at")
    orders = latest.where(F.col("global_customer_id").isNotNull() & F.col("order_date").isNotNull())
    month = F.trunc(F.to_date("order_date"), "month")
    firsts = orders.groupBy("global_customer_id").agg(F.min(month).alias("cohort_month"))
    totals = order_totals(silver)
    per_order = orders.select("global_customer_id", "global_order_id", month.alias("order_month")).join(
        totals, F.col("global_order_id") == totals["order_id"], "inner"
    )
    joined = per_order.join(firsts, "global_customer_id", "inner")
    offset = F.months_between("order_month", "cohort_month").cast("int")
    return joined.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), offset.alias("months_since_first")).agg(
        F.count_distinct("global_customer_id").alias("active_customers"),
        F.sum("order_total").cast("double").alias("revenue_eur"),
    )


def product_price_drift(silver: SilverLayer) -> DataFrame:
    """Charged euro prices against the shop's list price, per shop, product and order month.

    The list price is the shop's own price in the product list (ES in euros;
    UK in pounds converted and rounded to cents as lines are). Lines join
    their orders' latest versions for the order month; products keep one list
    row per code (as the product dimension does).
    drift_ratio is the mean charged price over the list price, minus one.
    """
    from conformant.functions.money import convert_currency, round_cents
    from conformant.operators.dimensions import one_row_per_key
    from conformant.plans.gold import DIM_PRODUCT_COLUMNS

    products = one_row_per_key(
        silver.products.where(F.col("product_code").isNotNull()), "product_code",
        [c for c in DIM_PRODUCT_COLUMNS if c != "product_code"],
    ).select(
        "product_code",
        F.col("unit_price_es").alias("_list_es"),
        round_cents(convert_currency("unit_price_uk", "GBP")).alias("_list_uk"),
    )
    orders = latest_rows(silver.orders, "global_order_id", "loaded_at").select(
        "global_order_id", F.date_format("order_date", "yyyy-MM").alias("order_month")
    )
    lines = silver.lines.select("order_id", "source_system", "product_code", "unit_price_eur")
    joined = lines.join(orders, lines["order_id"] == orders["global_order_id"], "inner").join(
        products, "product_code", "inner"
    )
    list_price = F.when(F.col("source_system") == "ES", F.col("_list_es")).otherwise(F.col("_list_uk"))
    grouped = joined.groupBy("source_system", "product_code", "order_month").agg(
        F.first(list_price, ignorenulls=True).alias("list_price_eur"),
        F.count("unit_price_eur").alias("n_lines"),
        (F.sum(cents("unit_price_eur")) / F.count("unit_price_eur")).cast("double").alias("avg_charged_eur"),
        F.min("unit_price_eur").alias("min_charged_eur"),
        F.max("unit_price_eur").alias("max_charged_eur"),
    )
    return grouped.withColumn(
        "drift_ratio",
        F.when(F.col("list_price_eur") > 0, F.col("avg_charged_eur") / F.col("list_price_eur") - 1),
    )
