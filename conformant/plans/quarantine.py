"""Building Silver from feeds that break rules: good rows are loaded, the others set aside with the rules they break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.functions.dates import parse_locale_date
from conformant.functions.text import matches_exactly
from conformant.operators.aggregates import stack_rows
from conformant.operators.harmonize import bind_columns
from conformant.plans.audits import raw_column, ship_delay_warnings
from conformant.plans.feeds import RetailFeeds
from conformant.plans.jobs import WARNINGS_TABLE, write_silver_tables
from conformant.plans.retail import CATEGORY_CODE_PATTERN, GOV_ID_PATTERN, PRODUCT_CODE_PATTERN, SHOPS, ShopSpec
from conformant.plans.silver import SilverLayer
from conformant.sources.sinks import stored, write_table

# Per entity: its name in reports, the column that identifies a row there, and the columns whose values must not repeat, with their rules.
_NAMES = {
    "categories": ("category", "category_code", {"category_code": "category_code_unique"}),
    "products": ("product", "product_code", {"product_code": "product_code_unique"}),
    "customers": ("customer", "customer_id", {"customer_id": "customer_id_unique", "gov_id": "gov_id_unique"}),
    "orders": ("order", "order_id_source", {"order_id_source": "order_id_unique"}),
    "order_items": ("order_item", "record_no", {}),
}
# Entities that land again when they change, with the id whose latest landing counts.
_VERSIONED = {"customers": "customer_id", "orders": "order_id_source"}


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Rows with the greatest ``loaded_at`` of their key, and all without a key."""
    if "loaded_at" not in rows.columns:
        return rows
    newest = rows.where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("_key")).agg(F.max("loaded_at").alias("_newest"))
    joined = rows.join(newest, F.col(f"`{key}`") == F.col("_key"), "left")
    return joined.where(F.col("_key").isNull() | F.col("loaded_at").eqNullSafe(F.col("_newest"))).drop("_key", "_newest")


def _row_rules(entity: str, shop: ShopSpec) -> dict[str, Column]:
    """Conditions under which a single row breaks a rule, on raw columns."""
    raw = lambda common: F.col(f"`{raw_column(shop, entity, common)}`")
    if entity == "categories":
        return {"category_code_format": ~matches_exactly(raw("category_code"), CATEGORY_CODE_PATTERN)}
    if entity == "products":
        return {"product_code_format": ~matches_exactly(raw("product_code"), PRODUCT_CODE_PATTERN)}
    if entity == "customers":
        return {"gov_id_format": ~matches_exactly(raw("gov_id"), GOV_ID_PATTERN), "id_present": raw("customer_id").try_cast("long").isNull()}
    if entity == "orders":
        placed, shipped = (parse_locale_date(raw(c), shop.day_first) for c in ("order_date", "ship_date"))
        return {"order_before_ship": placed > shipped, "id_present": raw("order_id_source").try_cast("long").isNull()}
    return {"quantity_present": raw("quantity").try_cast("int").isNull(), "id_present": raw("order_id").try_cast("long").isNull()}


def checked_rows(raw: DataFrame, entity: str, shop: ShopSpec) -> DataFrame:
    """The rows of a feed that count, each with the ``broken_rules`` of its own.

    Exact repeats are one row. Only the latest landing of a customer or an order counts. Every row of a repeated key breaks the
    key's rule; repeated values are found by partial counts, so a value that many rows share fills no task.
    """
    bind_columns(raw, shop.columns[entity], feed=shop.feed_name(entity))  # fails if required columns are absent
    rows = raw.distinct()
    if entity in _VERSIONED:
        rows = _latest(rows, raw_column(shop, entity, _VERSIONED[entity]))
    rules = _row_rules(entity, shop)
    unique = _NAMES[entity][2]
    rows = stored(rows, "tested-rows") if unique else rows
    checked = rows
    for common, rule in unique.items():
        value = F.col(f"`{raw_column(shop, entity, common)}`")
        repeated = rows.where(value.isNotNull()).groupBy(value.alias(f"_{rule}")).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
        checked = checked.join(repeated, value == F.col(f"_{rule}"), "left")
        rules[rule] = F.col(f"_{rule}").isNotNull()
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in sorted(rules.items())]))
    return checked.select(*[F.col(f"`{c}`") for c in raw.columns], broken.alias("broken_rules"))


def run_quarantine_build(feeds: RetailFeeds, out_dir: str) -> DataFrame:
    """Write the rows that break no blocking rule to the five Silver tables, and all others to ``rejected/<feed>``.

    Rejected rows are written whole, with every rule they break in ``broken_rules``. Lines of rejected orders are loaded. The warnings of long delays
    are written too. Each table is overwritten whole, so a rerun after a stop leaves the same tables.

    Returns:
        ``source_system``, ``entity``, ``rule``, ``key_value`` and ``n_rows``, the number of rejected rows with that key.
    """
    out, accepted, rejected = out_dir.rstrip("/"), {}, []
    for entity, (name, key, _) in _NAMES.items():
        for shop in SHOPS:
            rows = stored(checked_rows(feeds.raw(entity, shop), entity, shop), "checked-rows")
            accepted[entity, shop.source] = rows.where(F.size("broken_rules") == 0).drop("broken_rules")
            path = f"{out}/rejected/{shop.feed_name(entity)}"
            write_table(rows.where(F.size("broken_rules") > 0), path)
            shown = F.col(f"`{key if key == 'record_no' else raw_column(shop, entity, key)}`").cast("string")
            broken = feeds.spark.read.schema(rows.schema).parquet(path).select(shown.alias("key_value"), F.explode("broken_rules").alias("rule"))
            rejected.append(broken.select(F.lit(shop.source).alias("source_system"), F.lit(name).alias("entity"), "rule", "key_value"))
    silver = SilverLayer(RetailFeeds.from_frames(feeds.spark, accepted))
    write_silver_tables(silver, out)
    write_table(ship_delay_warnings(silver), f"{out}/{WARNINGS_TABLE}")
    return stack_rows(rejected).groupBy("source_system", "entity", "rule", "key_value").agg(F.count("*").alias("n_rows"))
