"""Audits of the raw feeds and the Silver tables, and the id and label mappings.

These list offending rows or values so that data owners can fix them; the
rule report (``feed_rule_violations``) is what the Silver build enforces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.functions.dates import calendar_days_between, parse_locale_date, whole_days_elapsed
from conformant.functions.keys import GLOBAL_ID_WIDTH, global_id
from conformant.functions.text import NOT_DEFINED, matches_exactly, normalize_text
from conformant.operators.aggregates import stack_rows
from conformant.operators.dimensions import alias_member
from conformant.operators.harmonize import missing_columns
from conformant.operators.lookups import flag_known
from conformant.operators.quality import (
    ERROR,
    WARNING,
    RuleCheck,
    date_order_violations,
    format_violations,
    rule_report,
)
from conformant.plans.feeds import RetailFeeds
from conformant.plans.retail import (
    CATEGORY_CODE_PATTERN,
    ENTITIES,
    GOV_ID_PATTERN,
    MAX_SHIP_DELAY_DAYS,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    PRODUCT_CODE_PATTERN,
    SHOPS,
)
from conformant.plans.silver import SilverLayer, bind_feed, price_columns, shipping_label


def required_columns(feeds: RetailFeeds) -> DataFrame:
    """One row per (feed, missing required column), from each feed's schema."""
    rows = []
    for entity in ENTITIES:
        for shop, raw in feeds.each(entity):
            rows += [(shop.feed_name(entity), c) for c in missing_columns(raw, shop.required(entity))]
    return feeds.spark.createDataFrame(rows, "feed string, missing_column string")


def raw_column(shop, entity: str, common: str) -> str:
    """Raw name of a common column in a shop's feed."""
    return next(raw for raw, name in shop.columns[entity].items() if name == common)


def invalid_codes(feeds: RetailFeeds) -> DataFrame:
    """Raw category and product codes that break their format, with row counts."""
    parts = []
    for entity, kind, pattern in (
        ("categories", "category", CATEGORY_CODE_PATTERN),
        ("products", "product", PRODUCT_CODE_PATTERN),
    ):
        for shop, raw in feeds.each(entity):
            code = raw_column(shop, entity, f"{kind}_code")
            bad = format_violations(raw.select(F.col(code).alias("raw_code")), "raw_code", pattern)
            parts.append(
                bad.groupBy("raw_code").agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(shop.source).alias("source_system"), F.lit(kind).alias("entity"), "raw_code", "n_rows"
                )
            )
    return stack_rows(parts)


def invalid_gov_ids(feeds: RetailFeeds) -> DataFrame:
    """Customers whose official id matches neither accepted format."""
    parts = []
    for shop, raw in feeds.each("customers"):
        df = raw.select(
            F.col(raw_column(shop, "customers", "customer_id")).try_cast("long").alias("customer_id"),
            F.col(raw_column(shop, "customers", "gov_id")).alias("gov_id"),
        )
        bad = format_violations(df, "gov_id", GOV_ID_PATTERN)
        parts.append(
            bad.groupBy("customer_id", "gov_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(shop.source).alias("source_system"), "customer_id", "gov_id", "n_rows"
            )
        )
    return stack_rows(parts)


# Keys checked for repeats in each shop's raw feeds: (entity, key name, common column).
SOURCE_KEYS = (
    ("categories", "category_code", "category_code"),
    ("products", "product_code", "product_code"),
    ("customers", "customer_id", "customer_id"),
    ("customers", "gov_id", "gov_id"),
    ("orders", "order_id", "order_id_source"),
)


def duplicate_source_keys(feeds: RetailFeeds) -> DataFrame:
    """Raw key values repeated within a shop's feed: exact repeats versus conflicting versions.

    Whole rows are first counted per distinct row, then rolled up per key, so
    both steps aggregate partially before shuffling and a hot key stays cheap.
    """
    parts = []
    for entity, key_name, common in SOURCE_KEYS:
        for shop, raw in feeds.each(entity):
            key = F.col(f"`{raw_column(shop, entity, common)}`").cast("string")
            per_row = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
            per_key = per_row.groupBy(key.alias("key_value")).agg(
                F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
            )
            parts.append(
                per_key.where(F.col("n_rows") >= 2).select(
                    F.lit(shop.source).alias("source_system"), F.lit(key_name).alias("key_name"),
                    "key_value", F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"),
                )
            )
    return stack_rows(parts)


def ship_delay_warnings(silver: SilverLayer, max_days: int = MAX_SHIP_DELAY_DAYS) -> DataFrame:
    """Orders shipped more than ``max_days`` whole days after they were placed."""
    o = silver.orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    o = o.withColumn("delay_days", whole_days_elapsed("order_date", "ship_date"))
    return o.where(F.col("delay_days") > max_days).select(
        "source_system", "order_id_source", "order_date", "ship_date", "delay_days"
    )


def order_after_ship(silver: SilverLayer) -> DataFrame:
    """Orders whose order date is later than their ship date (blocking rule)."""
    return date_order_violations(silver.orders, "order_date", "ship_date").select(
        "source_system", "order_id_source", "order_date", "ship_date"
    )


def orphan_order_lines(silver: SilverLayer) -> DataFrame:
    """Silver lines without an order, null order ids included."""
    from conformant.plans.reports import orphan_order_lines as lines

    return lines(silver).select("source_system", "order_id", "line_number", "product_code", "record_no")


def lines_unknown_product(silver: SilverLayer) -> DataFrame:
    """Product codes sold in lines that no product list contains."""
    sold = silver.lines.groupBy("source_system", "product_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("total_quantity"),
    )
    flagged = flag_known(sold, silver.products.select("product_code"), "product_code").where(~F.col("_known"))
    return flagged.select("source_system", "product_code", "n_lines", "total_quantity")


def geo_region_conflicts(silver: SilverLayer) -> DataFrame:
    """Country-and-city pairs placed in more than one region."""
    per_region = silver.customers.groupBy("country", "city", "region").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_region.groupBy("country", "city").agg(
        F.sort_array(F.collect_list("region")).alias("regions"), F.sum("_n").cast("long").alias("n_rows")
    )
    return grouped.where(F.size("regions") >= 2)


def products_with_two_categories(silver: SilverLayer) -> DataFrame:
    """Products that the two shops file under different valid categories."""
    codes = (
        silver.categories.select(F.col("category_code").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    )
    p = silver.products.where(
        (F.col("category_code_es") != NOT_DEFINED)
        & (F.col("category_code_uk") != NOT_DEFINED)
        & (F.col("category_code_es") != F.col("category_code_uk"))
    )
    es_ok = p.join(codes, p["category_code_es"] == codes["_c"], "left_semi")
    both_ok = es_ok.join(codes, es_ok["category_code_uk"] == codes["_c"], "left_semi")
    return both_ok.select("product_code", "category_code_es", "category_code_uk")


def unmapped_labels(silver: SilverLayer) -> DataFrame:
    """Payment, status and delivery labels that map to no catalog entry."""
    o = silver.orders
    pay_code, _ = alias_member(F.col("payment_type"), PAYMENT_TYPES)
    st_code, _ = alias_member(F.col("status"), ORDER_STATUSES)
    kinds = F.array(
        F.struct(F.lit("payment").alias("kind"), normalize_text("payment_type").alias("label"),
                 pay_code.isNull().alias("unmapped")),
        F.struct(F.lit("status").alias("kind"), normalize_text("status").alias("label"),
                 st_code.isNull().alias("unmapped")),
        F.struct(F.lit("delivery").alias("kind"), F.col("delivery_method").alias("label"),
                 (F.col("shipping_method_id") == NOT_DEFINED).alias("unmapped")),
    )
    exploded = o.select("source_system", F.explode(kinds).alias("k")).where(F.col("k.unmapped"))
    return exploded.groupBy("source_system", F.col("k.kind").alias("kind"), F.col("k.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_orders")
    )


def global_id_map(feeds: RetailFeeds, width: int = GLOBAL_ID_WIDTH) -> DataFrame:
    """Every shop customer and order id with its global id (one shared id space per shop)."""
    parts = []
    for shop in SHOPS:
        ids = [
            ("customers", "customer_id"), ("orders", "customer_id_source"),
            ("orders", "order_id_source"), ("order_items", "order_id"),
        ]
        for entity, common in ids:
            raw = feeds.raw(entity, shop)
            parts.append(raw.select(
                F.lit(shop.source).alias("source_system"),
                F.col(raw_column(shop, entity, common)).try_cast("long").alias("source_id"),
            ))
    pairs = stack_rows(parts).where(F.col("source_id").isNotNull()).distinct()
    return pairs.withColumn("global_id", global_id(F.col("source_id"), F.col("source_system"), width))


def global_id_collisions(feeds: RetailFeeds, width: int = GLOBAL_ID_WIDTH) -> DataFrame:
    """Global ids shared by two or more distinct (shop, id) pairs.

    Ids are counted first (a plain hash aggregate); the pairs are gathered
    only for the few ids that collide.
    """
    m = global_id_map(feeds, width)
    shared = m.groupBy("global_id").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") >= 2)
    grouped = m.join(shared, "global_id", "inner").groupBy("global_id", "n_keys").agg(
        F.sort_array(F.collect_list(F.struct("source_system", "source_id"))).alias("_pairs")
    )
    return grouped.select(
        "global_id", "n_keys",
        F.transform("_pairs", lambda p: F.concat(p["source_system"], F.lit(":"), p["source_id"].cast("string"))).alias("keys"),
    )


# Date columns parsed from each feed, by common name.
DATE_COLUMNS = {
    "customers": ("registration_date", "deactivation_date", "activation_date"),
    "orders": ("order_date", "ship_date"),
}


def parse_feed_dates(feeds: RetailFeeds) -> DataFrame:
    """Every distinct date text of the customer and order feeds, parsed by shop."""
    parts = []
    for shop in SHOPS:
        texts = []
        for entity, cols in DATE_COLUMNS.items():
            raw = feeds.raw(entity, shop)
            texts += [raw.select(F.col(raw_column(shop, entity, c)).alias("raw_text")) for c in cols]
        distinct = stack_rows(texts).where(F.col("raw_text").isNotNull()).distinct()
        parts.append(distinct.select(
            F.lit(shop.source).alias("source_system"), "raw_text",
            parse_locale_date("raw_text", shop.day_first).alias("parsed"),
        ))
    return stack_rows(parts)


def parse_feed_prices(feeds: RetailFeeds) -> DataFrame:
    """Every distinct price text of the product and line feeds, parsed and converted to euros."""
    parts = []
    for shop in SHOPS:
        texts = [
            feeds.raw(entity, shop).select(F.col(raw_column(shop, entity, "unit_price")).alias("raw_text"))
            for entity in ("products", "order_items")
        ]
        distinct = stack_rows(texts).where(F.col("raw_text").isNotNull()).distinct()
        local, eur = price_columns(F.col("raw_text"), shop)
        parts.append(distinct.select(
            F.lit(shop.source).alias("source_system"), "raw_text",
            local.alias("local_value"), eur.alias("eur_value"),
        ))
    return stack_rows(parts)


def shipping_label_codes(feeds: RetailFeeds) -> DataFrame:
    """Every distinct delivery label with its normalised form and shipping-method code."""
    parts = []
    for shop, raw in feeds.each("orders"):
        labels = raw.select(F.col(raw_column(shop, "orders", "delivery_method")).alias("raw_label")).distinct()
        label, code = shipping_label(F.col("raw_label"), shop)
        parts.append(labels.select(
            F.lit(shop.source).alias("source_system"), "raw_label",
            label.alias("label"), code.alias("shipping_method_id"),
        ))
    return stack_rows(parts)


def rule_checks(feeds: RetailFeeds, silver: SilverLayer) -> list[RuleCheck]:
    """Every data-quality rule of the raw-to-Silver job, per shop and globally.

    Absent required columns are counted and then read as null, so that all other
    rules are reported too. All rules over one table share a single counting pass.
    """
    checks: list[RuleCheck] = []
    absent = 0
    for shop in SHOPS:
        missing = sum(len(missing_columns(feeds.raw(e, shop), shop.required(e))) for e in ENTITIES)
        absent += missing
        checks.append(RuleCheck("required_columns", shop.source, ERROR, fixed_count=missing))
    if absent:
        feeds = feeds.completed()
        silver = SilverLayer(feeds)
    orders = silver.orders.withColumn("delay_days", whole_days_elapsed("order_date", "ship_date"))
    for shop in SHOPS:
        cats, prods = feeds.raw("categories", shop), feeds.raw("products", shop)
        custs, raw_orders = feeds.raw("customers", shop), feeds.raw("orders", shop)
        cat_code = F.col(raw_column(shop, "categories", "category_code"))
        prod_code = F.col(raw_column(shop, "products", "product_code"))
        cust_id = F.col(raw_column(shop, "customers", "customer_id"))
        gov = F.col(raw_column(shop, "customers", "gov_id"))
        order_id = F.col(raw_column(shop, "orders", "order_id_source"))
        s = shop.source
        in_shop = F.col("source_system") == s
        checks += [
            RuleCheck("category_code_format", s, ERROR, base=cats,
                      condition=~matches_exactly(cat_code, CATEGORY_CODE_PATTERN)),
            RuleCheck("product_code_format", s, ERROR, base=prods,
                      condition=~matches_exactly(prod_code, PRODUCT_CODE_PATTERN)),
            RuleCheck("gov_id_format", s, ERROR, base=custs, condition=~matches_exactly(gov, GOV_ID_PATTERN)),
            RuleCheck("category_code_unique", s, ERROR, base=cats, keys=(cat_code,)),
            RuleCheck("product_code_unique", s, ERROR, base=prods, keys=(prod_code,)),
            RuleCheck("customer_id_unique", s, ERROR, base=custs, keys=(cust_id,)),
            RuleCheck("gov_id_unique", s, ERROR, base=custs, keys=(gov,)),
            RuleCheck("order_id_unique", s, ERROR, base=raw_orders, keys=(order_id,)),
            RuleCheck("order_before_ship", s, ERROR, base=orders,
                      condition=in_shop & (F.col("order_date") > F.col("ship_date"))),
            RuleCheck("ship_delay", s, WARNING, base=orders,
                      condition=in_shop & (F.col("delay_days") > MAX_SHIP_DELAY_DAYS)),
        ]
    checks += [
        RuleCheck("category_code_unique", "ALL", ERROR, base=silver.categories, keys=("category_code",)),
        RuleCheck("product_code_unique", "ALL", ERROR, base=silver.products, keys=("product_code",)),
        RuleCheck("global_customer_id_unique", "ALL", ERROR, base=silver.customers, keys=("global_customer_id",)),
        RuleCheck("global_order_id_unique", "ALL", ERROR, base=orders, keys=("global_order_id",)),
        RuleCheck("line_key_unique", "ALL", ERROR, base=silver.order_items, keys=("order_id", "line_number")),
        RuleCheck("quantity_present", "ALL", ERROR, base=silver.order_items, condition=F.col("quantity").isNull()),
    ]
    return checks


def feed_rule_violations(feeds: RetailFeeds, silver: SilverLayer) -> DataFrame:
    """Violation counts of every rule, zero counts included."""
    return rule_report(feeds.spark, rule_checks(feeds, silver))


def _audit_rows(metrics: DataFrame, entries) -> DataFrame:
    """Unpivot a one-row metrics frame into (check, subject, value, passed) rows."""
    rows = []
    for check, subject, col, expect_zero in entries:
        value = F.col(col).cast("double")
        passed = (value == 0) if expect_zero else F.lit(None).cast("boolean")
        rows.append(F.struct(
            F.lit(check).alias("check"), F.lit(subject).alias("subject"), value.alias("value"), passed.alias("passed")
        ))
    return metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def silver_audit(silver: SilverLayer) -> DataFrame:
    """The whole Silver audit set as (check, subject, value, passed) rows.

    Row-level checks of each table are computed in one aggregate pass over
    it; key and foreign-key checks are one aggregation or anti-join each.
    Checks that expect zero pass exactly when their value is 0.
    """
    from conformant.plans import reports
    from conformant.plans.retail import MAX_LINE_QUANTITY

    lead = calendar_days_between("order_date", "ship_date")
    orders = silver.orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("date_violations"),
        F.round(F.avg(lead), 2).alias("lead_avg"),
        F.min(lead).alias("lead_min"),
        F.max(lead).alias("lead_max"),
    )
    p, q = F.col("unit_price_eur"), F.col("quantity")
    items = silver.lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull() | (p <= 0) | q.isNull() | (q <= 0) | (q > MAX_LINE_QUANTITY)).alias("bad_lines"),
    )

    def bad(c: str):
        return F.col(c).isNull() | (F.col(c) <= 0)

    products = silver.products.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad("unit_price_es") | bad("unit_price_uk")).alias("bad_prices")
    )
    categories = silver.categories.agg(F.count(F.lit(1)).alias("rows"))
    customers = silver.customers.agg(F.count(F.lit(1)).alias("rows"))

    def keyed(df: DataFrame, check: str, subject_col: str, value_col: str) -> DataFrame:
        v = F.col(value_col).cast("double")
        return df.select(F.lit(check).alias("check"), F.col(subject_col).alias("subject"), v.alias("value"),
                         (v == 0).alias("passed"))

    return stack_rows([
        _audit_rows(orders, [
            ("row_count", "orders", "rows", False),
            ("date_violations", "orders", "date_violations", True),
            ("lead_time_avg", "orders", "lead_avg", False),
            ("lead_time_min", "orders", "lead_min", False),
            ("lead_time_max", "orders", "lead_max", False),
        ]),
        _audit_rows(items, [("row_count", "order_items", "rows", False), ("bad_lines", "order_items", "bad_lines", True)]),
        _audit_rows(products, [("row_count", "products", "rows", False), ("bad_prices", "products", "bad_prices", True)]),
        _audit_rows(categories, [("row_count", "categories", "rows", False)]),
        _audit_rows(customers, [("row_count", "customers", "rows", False)]),
        keyed(reports.duplicate_keys(silver), "duplicate_keys", "table_name", "duplicate_count"),
        keyed(reports.orphans(silver), "orphans", "relation", "orphan_count"),
    ])
