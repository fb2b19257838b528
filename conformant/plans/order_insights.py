"""Reports that set orders beside what else is known: their customers, their delivery targets, and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformant.functions.dates import calendar_days_between
from conformant.operators.dimensions import latest_rows
from conformant.operators.working_days import with_working_days
from conformant.plans.retail import SHIPPING_METHODS, YEARLY_HOLIDAYS
from conformant.plans.silver import SilverLayer

CUSTOMER_DETAILS = ("country", "region", "city", "postal_code", "address", "email")

# Of rows that landed together, that with the greatest values in this order is the order's latest version.
ORDER_VERSION = ["global_order_id", "loaded_at", "ship_date", "order_date", "shipping_method_id", "global_customer_id", "source_system"]


def delivery_performance_by_region(silver: SilverLayer) -> DataFrame:
    """Shipped orders, mean lead days and missed delivery targets per shop, customer region and shipping method.

    Each order counts once, as it landed last. Orders are summed per customer
    before they meet the customers, so a customer with very many orders costs one row.
    """
    orders = latest_rows(silver.orders, "global_order_id", "loaded_at", ORDER_VERSION)
    targets = SHIPPING_METHODS.table(silver.spark).select(F.col("code").alias("shipping_method_id"), "sla_max_days")
    shipped = (
        orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .withColumn("lead_days", calendar_days_between("order_date", "ship_date").cast("long"))
        .join(F.broadcast(targets), "shipping_method_id", "left")  # three fixed rows
    )
    per_customer = shipped.groupBy("source_system", "global_customer_id", "shipping_method_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lead_days").alias("days"),
        F.sum((F.col("lead_days") > F.col("sla_max_days")).cast("long")).alias("late"),
    )
    regions = latest_rows(silver.customers, "global_customer_id", "loaded_at", ["global_customer_id", "loaded_at", "region"])
    placed = per_customer.join(regions, "global_customer_id", "left")
    return placed.groupBy("source_system", "region", "shipping_method_id").agg(
        F.sum("n").alias("n_orders"), (F.sum("days") / F.sum("n")).alias("avg_lead_days"), F.sum("late").alias("n_late")
    )


def orders_customer_as_of(silver: SilverLayer) -> DataFrame:
    """Every order with its customer's details as they were known when it was placed.

    Only the distinct moments at which a customer ordered are looked up: first among the
    customer's versions of the same day, then among those that earlier days closed with.
    So no task holds more of one customer than a day's moments, or one row per day.
    """
    customer = "global_customer_id"
    orders = latest_rows(silver.orders, "global_order_id", "loaded_at", ["global_order_id", "loaded_at", "order_date", customer])
    moments = orders.where(F.col(customer).isNotNull() & F.col("order_date").isNotNull()).select(
        customer, F.col("order_date").alias("at"), F.lit(True).alias("asked")
    ).distinct()
    version = F.struct(F.col("loaded_at").alias("details_loaded_at"), *CUSTOMER_DETAILS)
    versions = silver.customers.where(F.col(customer).isNotNull() & F.col("loaded_at").isNotNull()).groupBy(
        customer, F.col("loaded_at").alias("at")
    ).agg(F.max(version).alias("version"))

    so_far = Window.partitionBy(customer, "day").orderBy("at")  # rows of the same moment included
    events = versions.unionByName(moments, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    events = events.withColumn("version", F.max("version").over(so_far))
    earlier = Window.partitionBy(customer).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(customer, "day").agg(F.max("version").alias("closing"))
    days = days.select(customer, "day", F.max("closing").over(earlier).alias("carried"))
    known = events.where("asked").join(days, [customer, "day"]).select(
        customer, F.col("at").alias("order_date"), F.coalesce("version", "carried").alias("known")
    )
    return orders.join(known, [customer, "order_date"], "left").select(
        "global_order_id", "order_date", customer, "known.details_loaded_at", *[f"known.{c}" for c in CUSTOMER_DETAILS]
    )


def products_bought_together(silver: SilverLayer) -> DataFrame:
    """Pairs of products that share an order, and how much more often they do than chance would have it.

    An order is the set of its products, so repeated lines change nothing and an
    order yields no more pairs than there are pairs of products.
    """
    bought = silver.lines.where(F.col("order_id").isNotNull() & F.col("product_code").isNotNull())
    baskets = bought.select("order_id", "product_code").distinct()
    n_baskets = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    first, second = (baskets.withColumnRenamed("product_code", f"product_{x}") for x in "ab")
    pairs = first.join(second, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    sold = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    for x in "ab":
        pairs = pairs.join(sold.toDF(f"product_{x}", f"n_orders_{x}"), f"product_{x}")
    by_chance = F.col("n_orders_a").cast("double") * F.col("n_orders_b")
    return pairs.select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", (F.col("n_orders") * n_baskets / by_chance).alias("lift")
    )


def order_working_days(silver: SilverLayer) -> DataFrame:
    """Each shipped order's time to shipment in working days, and whether it missed the method's target.

    Each order counts once, as it landed last.
    """
    orders = latest_rows(silver.orders, "global_order_id", "loaded_at", ORDER_VERSION)
    shipped = orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    targets = SHIPPING_METHODS.table(silver.spark).select(F.col("code").alias("shipping_method_id"), "sla_max_days")
    timed = with_working_days(shipped, "order_date", "ship_date", YEARLY_HOLIDAYS).join(F.broadcast(targets), "shipping_method_id", "left")  # three fixed rows
    late = (F.col("working_days") > F.col("sla_max_days")).alias("is_late")
    return timed.select("global_order_id", "source_system", "order_date", "ship_date", "shipping_method_id", "working_days", late)


def suspect_line_prices(silver: SilverLayer, factor: int = 10, least_lines: int = 5) -> DataFrame:
    """Lines priced at least ``factor`` times above or below what their product usually costs, and the revenue that this distorts.

    The median is exact. It is found among a product's distinct prices and their counts, so a best seller's lines never meet in one task.
    Lines that landed again count once.
    """
    lines = silver.lines.dropDuplicates(["source_system", "record_no"])
    priced = lines.where(F.col("product_code").isNotNull() & (F.col("unit_price_eur") > 0)).withColumn("_cents", F.rint(F.col("unit_price_eur") * 100).cast("long"))
    counts = priced.groupBy("product_code", "_cents").agg(F.count("*").alias("_n"))
    product = Window.partitionBy("product_code")
    placed = counts.withColumn("_upto", F.sum("_n").over(product.orderBy("_cents"))).withColumn("_all", F.sum("_n").over(product))
    # the prices in the two middle places, which are one if the number of lines is odd
    middle = lambda place: F.min(F.when(F.col("_upto") >= F.floor(place), F.col("_cents")))
    medians = placed.where(F.col("_all") >= least_lines).groupBy("product_code").agg((middle((F.col("_all") + 1) / 2) + middle((F.col("_all") + 2) / 2)).alias("_twice"))
    found = priced.join(medians, "product_code").where((2 * F.col("_cents") >= factor * F.col("_twice")) | (2 * factor * F.col("_cents") <= F.col("_twice")))
    excess = (F.col("quantity") * (2 * F.col("_cents") - F.col("_twice")) / 200).cast("double").alias("excess_amount_eur")
    return found.select(
        "source_system", "record_no", "order_id", "product_code", "quantity", "unit_price_eur", (F.col("_twice") / 200).cast("double").alias("median_price_eur"), excess
    )
