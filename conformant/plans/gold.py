"""Silver tables to the Gold star schema: eight dimensions and the order-line fact.

Lookups that are pure functions of a value are computed as expressions
instead of joins: calendar keys from the date itself, catalog members from a
literal alias map, and shipping keys from the code (every code in the fact
is in the shipping dimension by construction). Only customer and product
keys need a join, because membership in those dimensions depends on data.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.functions.calendar import CALENDAR_END, CALENDAR_START, calendar_key
from conformant.functions.keys import composite_key, surrogate_key
from conformant.functions.money import line_amount
from conformant.operators.dimensions import (
    alias_dimension,
    alias_member,
    coded_dimension,
    date_dimension,
    keyed_dimension,
    one_row_per_key,
)
from conformant.operators.lookups import flag_known, key_if_known
from conformant.plans.retail import ORDER_STATUSES, PAYMENT_TYPES, SHIPPING_METHODS
from conformant.plans.silver import SilverLayer

DIM_CUSTOMER_COLUMNS = [
    "global_customer_id", "customer_id", "gov_id", "customer_name", "email", "country", "region",
    "city", "postal_code", "address", "registration_date", "activation_date", "deactivation_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_code", "category_code_es", "product_name_es", "supplier_es", "unit_price_es",
    "category_code_uk", "product_name_uk", "supplier_uk", "unit_price_uk",
]
FACT_COLUMNS = [
    "global_order_id", "line_number", "source_system", "date_sk_order", "date_sk_ship",
    "customer_sk", "product_sk", "shipping_method_sk", "payment_type_sk", "order_status_sk",
    "quantity", "unit_price_eur", "amount_eur",
]
GOLD_TABLES = (
    "dim_customer", "dim_category", "dim_product", "dim_date", "dim_geo",
    "dim_shipping_method", "dim_payment_type", "dim_order_status", "fact_order_item",
)


def order_keys(orders: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Order-level dimension keys, resolved once per order row before lines are joined."""
    pay_code, pay_name = alias_member(F.col("payment_type"), PAYMENT_TYPES)
    st_code, st_name = alias_member(F.col("status"), ORDER_STATUSES)
    known = flag_known(
        orders.select(
            "global_order_id", "global_customer_id", "order_date", "ship_date",
            "payment_type", "status", "shipping_method_id",
        ),
        customers.select("global_customer_id"),
        "global_customer_id",
        flag="_customer_known",
    )
    return known.select(
        "global_order_id",
        "order_date",
        calendar_key("order_date", start, end).alias("date_sk_order"),
        calendar_key("ship_date", start, end).alias("date_sk_ship"),
        key_if_known(
            F.col("global_customer_id"), F.col("_customer_known"), surrogate_key("global_customer_id")
        ).alias("customer_sk"),
        F.when(F.col("shipping_method_id").isNotNull(), surrogate_key("shipping_method_id")).alias(
            "shipping_method_sk"
        ),
        F.when(pay_name.isNotNull(), surrogate_key(pay_name)).alias("payment_type_sk"),
        F.when(st_name.isNotNull(), surrogate_key(st_name)).alias("order_status_sk"),
    )


def fact_lines(
    lines: DataFrame,
    keyed_orders: DataFrame,
    products: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Join lines to their keyed orders and resolve product keys and amounts.

    ``lines`` should only hold rows with an order id; the inner join drops
    lines without an order, and lines that have no numbers stay without. ``extra`` names additional columns to carry.
    """
    product_codes = (
        products.select("product_code").where(F.col("product_code").isNotNull()).distinct()
        .withColumn("_product_known", F.lit(True))
    )
    joined = lines.join(keyed_orders, lines["order_id"] == keyed_orders["global_order_id"], "inner")
    with_product = joined.join(product_codes, "product_code", "left")
    return with_product.select(
        "global_order_id",
        *[c for c in ("line_number",) if c in lines.columns],
        lines["source_system"].alias("source_system"),
        "date_sk_order",
        "date_sk_ship",
        "customer_sk",
        F.when(F.col("_product_known"), surrogate_key("product_code")).alias("product_sk"),
        "shipping_method_sk",
        "payment_type_sk",
        "order_status_sk",
        "quantity",
        "unit_price_eur",
        line_amount("quantity", "unit_price_eur").alias("amount_eur"),
        *extra,
    )


class GoldLayer:
    """The Gold tables of a Silver layer, as lazy DataFrames."""

    def __init__(
        self,
        silver: SilverLayer,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
    ):
        self.silver = silver
        self.spark = silver.spark
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @cached_property
    def dim_customer(self) -> DataFrame:
        return keyed_dimension(self.silver.customers, "global_customer_id", "customer_sk", DIM_CUSTOMER_COLUMNS)

    @cached_property
    def dim_category(self) -> DataFrame:
        return keyed_dimension(
            self.silver.categories, "category_code", "category_sk",
            ["category_code", "category_name_es", "category_name_uk"],
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return keyed_dimension(self.silver.products, "product_code", "product_sk", DIM_PRODUCT_COLUMNS)

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_geo(self) -> DataFrame:
        rows = one_row_per_key(
            self.silver.customers, composite_key("country", "city"), ["country", "region", "city"], "_geo_key"
        )
        return rows.select(surrogate_key("_geo_key").alias("geo_sk"), "country", "region", "city")

    @cached_property
    def dim_shipping_method(self) -> DataFrame:
        return coded_dimension(
            self.silver.orders, "shipping_method_id", SHIPPING_METHODS.table(self.spark), "code",
            "shipping_method_sk", "shipping_method_code",
        )

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return alias_dimension(
            self.silver.orders, "payment_type", PAYMENT_TYPES,
            "payment_type_sk", "payment_type_code", "payment_type_name",
        )

    @cached_property
    def dim_order_status(self) -> DataFrame:
        return alias_dimension(
            self.silver.orders, "status", ORDER_STATUSES,
            "order_status_sk", "order_status_code", "order_status_name",
        )

    @cached_property
    def keyed_orders(self) -> DataFrame:
        return order_keys(self.silver.orders, self.silver.customers, self.calendar_start, self.calendar_end)

    def fact_with(self, *extra: str) -> DataFrame:
        """The fact, carrying extra Silver line or order columns (e.g. ``returned``, ``order_date``)."""
        return fact_lines(
            self.silver.order_items_with_order_id, self.keyed_orders, self.silver.products,
            extra,
        )

    def sales_lines(self, *extra: str) -> DataFrame:
        """The fact without line numbers, for sums and counts: its lines are read once and never numbered."""
        lines = self.silver.lines.where(F.col("order_id").isNotNull())
        return fact_lines(lines, self.keyed_orders, self.silver.products, extra)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return self.fact_with()

    @cached_property
    def customer_enriched(self) -> DataFrame:
        """Customer dimension rows with calendar keys of their dates and the geography key."""
        start, end = self.calendar_start, self.calendar_end
        geo = self.dim_geo.select("geo_sk", "country", "region", "city")
        c = self.dim_customer
        joined = c.join(
            geo,
            (c["country"] == geo["country"]) & (c["region"] == geo["region"]) & (c["city"] == geo["city"]),
            "left",
        )
        return joined.select(
            "customer_sk", "global_customer_id", "registration_date", "activation_date",
            "deactivation_date", c["country"], c["region"], c["city"],
            calendar_key("registration_date", start, end).alias("date_sk_registration"),
            calendar_key("activation_date", start, end).alias("date_sk_activation"),
            calendar_key("deactivation_date", start, end).alias("date_sk_deactivation"),
            "geo_sk",
        )

    @cached_property
    def product_category_bridge(self) -> DataFrame:
        """Each product linked to every category its ES or UK code names."""
        products = self.dim_product.select(
            "product_sk", "product_code",
            F.explode(F.array_distinct(F.array("category_code_es", "category_code_uk"))).alias("_code"),
        )
        categories = self.dim_category.select("category_code", "category_sk")
        matched = products.join(categories, products["_code"] == categories["category_code"], "inner").select(
            "product_sk", "product_code", "category_code", "category_sk"
        )
        unmatched = self.dim_product.select("product_sk", "product_code").join(
            matched.select("product_code"), "product_code", "left_anti"
        ).select(
            "product_sk", "product_code",
            F.lit(None).cast("string").alias("category_code"), F.lit(None).cast("long").alias("category_sk"),
        )
        return matched.unionByName(unmatched)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}
