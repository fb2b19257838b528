"""One person behind several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.functions.text import matches_exactly
from conformant.operators.components import connected_components
from conformant.plans.retail import GOV_ID_PATTERN
from conformant.plans.silver import SilverLayer


def customer_identity_groups(silver: SilverLayer) -> DataFrame:
    """Group the customers that a valid official id or an email address connects, through others too.

    All customers with one id or address are linked to the smallest of them, not
    to each other, so a value that very many share adds one link for each.
    """
    customer = F.col("global_customer_id")
    customers = silver.customers.where(customer.isNotNull())
    marks = F.array(
        F.struct(F.lit("gov_id").alias("kind"), F.when(matches_exactly("gov_id", GOV_ID_PATTERN), F.col("gov_id")).alias("value")),
        F.struct(F.lit("email").alias("kind"), F.when(F.contains("email", F.lit("@")), F.col("email")).alias("value")),
    )
    marked = customers.select("global_customer_id", F.inline(marks)).where("value is not null").distinct()
    shared = marked.groupBy("kind", "value").agg(F.min("global_customer_id").alias("first"), F.max("global_customer_id").alias("last"))
    links = marked.join(shared.where("first != last"), ["kind", "value"]).select("global_customer_id", "first")
    groups = connected_components(links).toDF("global_customer_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = groups.join(sizes, "group_id")
    return customers.select("global_customer_id").distinct().join(grouped, "global_customer_id", "left").select(
        "global_customer_id", F.coalesce("group_id", customer).alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )
