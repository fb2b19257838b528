"""Raw feeds to the five Silver tables.

Each Silver table is one lazy plan over both shops' feeds. Nothing is
dropped or deduplicated here: the data-quality rules and audits report
problems, and the build job decides whether to write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.functions.dates import fill_missing_date, parse_locale_date
from conformant.functions.keys import global_id
from conformant.functions.money import convert_currency, parse_locale_price, round_cents
from conformant.functions.text import NOT_DEFINED, normalize_country, normalize_text, strip_text
from conformant.operators.harmonize import bind_columns, merge_side_by_side, union_sources
from conformant.operators.sequencing import number_all_within_group, number_within_group
from conformant.plans.feeds import RetailFeeds
from conformant.plans.retail import ES, LANDING_COLUMNS, UK, ShopSpec
from conformant.sources.catalogs import literal_map

CATEGORY_COLUMNS = ["category_code", "category_name_es", "category_name_uk"]
PRODUCT_COLUMNS = [
    "product_code",
    "category_code_es", "product_name_es", "supplier_es", "unit_price_es",
    "category_code_uk", "product_name_uk", "supplier_uk", "unit_price_uk",
]
CUSTOMER_COLUMNS = [
    "global_customer_id", "customer_id", "gov_id", "customer_name", "email", "country",
    "region", "city", "postal_code", "address", "registration_date", "deactivation_date",
    "activation_date", "loaded_at",
]
#: What tells who a customer is; region and city stay for reports when these are erased.
PERSONAL_DETAILS = ("gov_id", "customer_name", "email", "postal_code", "address")
ORDER_COLUMNS = [
    "global_order_id", "global_customer_id", "order_id_source", "customer_id_source",
    "order_date", "ship_date", "payment_type", "status", "delivery_method",
    "source_system", "shipping_method_id", "loaded_at",
]
ORDER_ITEM_COLUMNS = [
    "line_number", "order_id", "product_code", "quantity", "original_unit_price",
    "returned", "source_system", "unit_price_eur", "record_no", "loaded_at",
]


def bind_feed(raw: DataFrame, shop: ShopSpec, entity: str) -> DataFrame:
    """Required columns renamed to common names, plus landing columns, which are null where the feed has none."""
    bound = bind_columns(raw, shop.columns[entity], keep=LANDING_COLUMNS, feed=shop.feed_name(entity))
    return bound.withColumns({c: F.lit(None) for c in LANDING_COLUMNS if c not in bound.columns})


def shipping_label(raw_label: Column, shop: ShopSpec) -> tuple[Column, Column]:
    """(normalised label, shipping-method code) from the shop's vocabulary; misses give not_defined."""
    label = normalize_text(raw_label)
    code = F.coalesce(F.try_element_at(literal_map(shop.shipping_vocabulary), label), F.lit(NOT_DEFINED))
    return label, code


def price_columns(raw_price: Column, shop: ShopSpec) -> tuple[Column, Column]:
    """(local value, euro value rounded to cents) of a price text."""
    local = parse_locale_price(raw_price, shop.decimal_comma)
    return local, round_cents(convert_currency(local, shop.currency))


def _text_or_marker(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(NOT_DEFINED))


def categories_table(es: DataFrame, uk: DataFrame) -> DataFrame:
    """Both category lists side by side, matched on raw code text."""
    merged = merge_side_by_side(
        bind_feed(es, ES, "categories"), bind_feed(uk, UK, "categories"), "category_code", ("_es", "_uk")
    )
    return merged.select(
        strip_text(F.col("category_code")).alias("category_code"),
        strip_text(_text_or_marker("category_name_es")).alias("category_name_es"),
        strip_text(_text_or_marker("category_name_uk")).alias("category_name_uk"),
    )


def products_table(es: DataFrame, uk: DataFrame) -> DataFrame:
    """Both product lists side by side with parsed local prices (no conversion)."""
    merged = merge_side_by_side(
        bind_feed(es, ES, "products"), bind_feed(uk, UK, "products"), "product_code", ("_es", "_uk")
    )
    cols = [F.col("product_code")]
    for shop in (ES, UK):
        sfx = "_" + shop.suffix
        cols += [
            _text_or_marker("category_code" + sfx).alias("category_code" + sfx),
            strip_text(_text_or_marker("product_name" + sfx)).alias("product_name" + sfx),
            strip_text(_text_or_marker("supplier" + sfx)).alias("supplier" + sfx),
            parse_locale_price(F.col("unit_price" + sfx), shop.decimal_comma).alias("unit_price" + sfx),
        ]
    return merged.select(cols)


def customers_frame(raw: DataFrame, shop: ShopSpec) -> DataFrame:
    """One shop's customers in Silver shape."""
    df = bind_feed(raw, shop, "customers")
    country = (
        normalize_country("country", shop.country_aliases)
        if shop.country_aliases is not None
        else F.col("country")
    )

    def parse(name: str) -> Column:
        return parse_locale_date(name, shop.day_first)

    return df.select(
        global_id("customer_id", shop.source).alias("global_customer_id"),
        F.col("customer_id").try_cast("long").alias("customer_id"),
        "gov_id", "customer_name",
        normalize_text("email").alias("email"),
        country.alias("country"),
        "region", "city",
        F.col("postal_code").try_cast("string").alias("postal_code"),
        "address",
        parse("registration_date").alias("registration_date"),
        fill_missing_date(parse("deactivation_date")).alias("deactivation_date"),
        fill_missing_date(parse("activation_date")).alias("activation_date"),
        F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
    )


def mark_erased(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Silver customers with ``erased``: whether their row landed before their details were erased.

    ``erased`` has one row for each such ``global_customer_id``, with ``through``, its last landing then.
    """
    marked = customers.join(erased, "global_customer_id", "left")
    covered = F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.col("through"))
    return marked.select(*customers.columns, F.coalesce(F.col("through").isNotNull() & covered, F.lit(False)).alias("erased"))


def orders_frame(raw: DataFrame, shop: ShopSpec) -> DataFrame:
    """One shop's orders in Silver shape."""
    df = bind_feed(raw, shop, "orders")
    label, code = shipping_label(F.col("delivery_method"), shop)
    return df.select(
        global_id("order_id_source", shop.source).alias("global_order_id"),
        global_id("customer_id_source", shop.source).alias("global_customer_id"),
        F.col("order_id_source").try_cast("long").alias("order_id_source"),
        F.col("customer_id_source").try_cast("long").alias("customer_id_source"),
        parse_locale_date("order_date", shop.day_first).alias("order_date"),
        parse_locale_date("ship_date", shop.day_first).alias("ship_date"),
        "payment_type", "status",
        label.alias("delivery_method"),
        F.lit(shop.source).alias("source_system"),
        code.alias("shipping_method_id"),
        F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
    )


def order_items_frame(raw: DataFrame, shop: ShopSpec) -> DataFrame:
    """One shop's order lines in Silver shape, before line numbering."""
    df = bind_feed(raw, shop, "order_items")
    local, eur = price_columns(F.col("unit_price"), shop)
    return df.select(
        global_id("order_id", shop.source).alias("order_id"),
        "product_code",
        F.col("quantity").try_cast("int").alias("quantity"),
        local.alias("original_unit_price"),
        F.col("returned").try_cast("boolean").alias("returned"),
        F.lit(shop.source).alias("source_system"),
        eur.alias("unit_price_eur"),
        F.col("record_no").try_cast("long").alias("record_no"),
        F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
    )


class SilverLayer:
    """The five Silver tables of a set of feeds, as lazy DataFrames."""

    def __init__(self, feeds: RetailFeeds):
        self.feeds = feeds
        self.spark = feeds.spark

    @cached_property
    def categories(self) -> DataFrame:
        return categories_table(self.feeds.raw("categories", ES), self.feeds.raw("categories", UK))

    @cached_property
    def products(self) -> DataFrame:
        return products_table(self.feeds.raw("products", ES), self.feeds.raw("products", UK))

    @cached_property
    def customers(self) -> DataFrame:
        rows = union_sources([customers_frame(raw, shop) for shop, raw in self.feeds.each("customers")])
        if self.feeds.erased is None:
            return rows
        details = {c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL_DETAILS}
        return mark_erased(rows, self.feeds.erased).withColumns(details).drop("erased")

    @cached_property
    def orders(self) -> DataFrame:
        return union_sources([orders_frame(raw, shop) for shop, raw in self.feeds.each("orders")])

    @cached_property
    def lines(self) -> DataFrame:
        """All Silver lines without their numbers, for counts, sums and lookups."""
        return union_sources([order_items_frame(raw, shop) for shop, raw in self.feeds.each("order_items")])

    @cached_property
    def order_items_with_order_id(self) -> DataFrame:
        """Silver lines whose order id is present."""
        numbered, _ = number_within_group(self.lines, "order_id", "record_no")
        return numbered.select(ORDER_ITEM_COLUMNS)

    @cached_property
    def order_items(self) -> DataFrame:
        """All Silver lines; lines without an order id have no number."""
        return number_all_within_group(
            self.lines, "order_id", "record_no"
        ).select(ORDER_ITEM_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "categories": self.categories,
            "products": self.products,
            "customers": self.customers,
            "orders": self.orders,
            "order_items": self.order_items,
        }


class StoredSilver(SilverLayer):
    """Silver tables read back from ``<base>/<prefix><table>`` Parquet directories."""

    def __init__(self, spark, base: str, prefix: str = ""):
        self.spark = spark
        self.base = base.rstrip("/")
        self.prefix = prefix
        self.feeds = None

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{self.prefix}{name}")

    @cached_property
    def categories(self) -> DataFrame:
        return self._read("categories")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._read("order_items")

    @cached_property
    def lines(self) -> DataFrame:
        return self.order_items.drop("line_number")

    @cached_property
    def order_items_with_order_id(self) -> DataFrame:
        return self.order_items.filter(F.col("order_id").isNotNull())


class CatalogSilver(StoredSilver):
    """Silver tables named ``<prefix><table>`` in the session's catalog, as ``register_silver_tables`` writes them."""

    def __init__(self, spark, prefix: str):
        super().__init__(spark, "", prefix)

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}{name}")
