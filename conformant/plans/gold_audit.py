"""Audit of the Gold tables as a build wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.functions.money import cents, line_amount
from conformant.operators.aggregates import count_repeated_keys, repeated_keys, stack_rows
from conformant.plans.gold import GOLD_TABLES
from conformant.plans.silver import StoredSilver

FACT = "fact_order_item"
DIMENSION_KEYS = {
    "dim_customer": "customer_sk", "dim_category": "category_sk", "dim_product": "product_sk", "dim_date": "date_sk",
    "dim_geo": "geo_sk", "dim_shipping_method": "shipping_method_sk", "dim_payment_type": "payment_type_sk",
    "dim_order_status": "order_status_sk",
}
# The fact's columns that name a dimension row.
REFERENCES = {
    "date_sk_order": "dim_date", "date_sk_ship": "dim_date", "customer_sk": "dim_customer", "product_sk": "dim_product",
    "shipping_method_sk": "dim_shipping_method", "payment_type_sk": "dim_payment_type", "order_status_sk": "dim_order_status",
}


def audit_gold_tables(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Repeated keys, unresolved and dangling references, and revenue counted more than once.

    The fact's references are counted per distinct key in one pass, and only
    those keys are looked up. Every check has a row, zero values included;
    ``passed`` is null for unresolved references, which are allowed.
    """
    tables = {name: spark.read.parquet(f"{gold_dir.rstrip('/')}/{name}") for name in GOLD_TABLES}
    fact, silver = tables[FACT], StoredSilver(spark, silver_dir)

    keys = stack_rows([
        tables[name].select(F.lit(name).alias("dimension"), F.col(key).cast("long").alias("key")) for name, key in DIMENSION_KEYS.items()
    ])
    repeated = repeated_keys(keys, ["dimension", "key"]).groupBy(F.col("dimension").alias("subject")).agg(F.count(F.lit(1)).alias("value"))
    repeated_lines = count_repeated_keys(fact, ["global_order_id", "line_number"]).select(F.lit(FACT).alias("subject"), F.col("n").alias("value"))

    references = F.array(*[
        F.struct(F.lit(column).alias("subject"), F.lit(name).alias("dimension"), F.col(column).cast("long").alias("key"))
        for column, name in REFERENCES.items()
    ])
    used = fact.select(F.inline(references)).groupBy("subject", "dimension", "key").agg(F.count(F.lit(1)).alias("value"))
    unresolved = used.where("key is null").select("subject", "value")
    dangling = used.where("key is not null").join(keys, ["dimension", "key"], "left_anti").groupBy("subject").agg(F.sum("value").alias("value"))

    sold = silver.lines.join(silver.orders, F.col("order_id") == F.col("global_order_id"), "left_semi")
    once = sold.select((-cents(line_amount("quantity", "unit_price_eur"))).alias("amount"))
    excess = fact.select(cents("amount_eur").alias("amount")).union(once).agg(F.sum("amount").alias("value")).select(F.lit(FACT).alias("subject"), "value")

    found = {
        "duplicate_keys": ([*DIMENSION_KEYS, FACT], repeated.union(repeated_lines)),
        "unresolved_keys": (REFERENCES, unresolved),
        "dangling_keys": (REFERENCES, dangling),
        "excess_amount_eur": ([FACT], excess),
    }
    expected = spark.createDataFrame([(check, s) for check, (subjects, _) in found.items() for s in subjects], "check string, subject string")
    values = stack_rows([df.select(F.lit(check).alias("check"), "subject", F.col("value").cast("double")) for check, (_, df) in found.items()])
    value = F.coalesce("value", F.lit(0.0))
    return expected.join(values, ["check", "subject"], "left").select(
        "check", "subject", value.alias("value"), F.when(F.col("check") != "unresolved_keys", value == 0).alias("passed")
    )
