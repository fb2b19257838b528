"""Erasing the personal details of customers who left, while their sales stay.

A register says whose details are erased. Every build of the Silver customers from feeds that carry the register leaves these details
out, so a rebuild doesn't bring them back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.functions.dates import MISSING_DATE
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer
from conformant.plans.silver import CUSTOMER_COLUMNS, SilverLayer, StoredSilver, mark_erased
from conformant.sources.sinks import path_exists, write_table
from conformant.streaming.history import versions

CUSTOMER = "global_customer_id"
REGISTER = "global_customer_id string, through timestamp_ntz"


def departed_customers(customers: DataFrame, before: dt.date) -> DataFrame:
    """Customers whose last deactivation was before a day, and who weren't activated after it.

    Returns their ``global_customer_id`` and ``through``, when the last of their rows landed.
    """
    left = F.max(F.when(F.col("deactivation_date") != F.lit(MISSING_DATE).cast("timestamp_ntz"), F.col("deactivation_date")))
    each = customers.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(left.alias("left"), F.max("activation_date").alias("joined"), F.max("loaded_at").alias("through"))
    gone = (F.col("left") < F.lit(before).cast("timestamp_ntz")) & ~F.coalesce(F.col("joined") > F.col("left"), F.lit(False))
    return each.where(gone).select(CUSTOMER, "through")


class CustomerTables:
    """The stored customer tables under ``base`` (``silver/customers``, ``gold/dim_customer``, ``history/customers``) and the register of erasures.

    All tables are written from the feeds, each whole. So a run that stopped is finished by running it again, and no older copy of a
    table stays behind.
    """

    def __init__(self, feeds: RetailFeeds, base: str):
        self.feeds, self.spark, self.base = feeds, feeds.spark, base.rstrip("/")

    def register(self) -> DataFrame:
        """``global_customer_id`` of everyone erased, and ``through``, up to which landing."""
        path = f"{self.base}/erased_customers"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], REGISTER)
        return self.spark.read.schema(REGISTER).parquet(path).groupBy(CUSTOMER).agg(F.max("through").alias("through"))

    def build(self) -> None:
        """Write all three tables from the feeds, without the details of registered customers."""
        silver = SilverLayer(replace(self.feeds, erased=self.register()))
        write_table(silver.customers, f"{self.base}/silver/customers")
        stored = StoredSilver(self.spark, f"{self.base}/silver")
        write_table(GoldLayer(stored).dim_customer, f"{self.base}/gold/dim_customer")
        history = versions(stored.customers, CUSTOMER, "loaded_at", [c for c in CUSTOMER_COLUMNS if c != "loaded_at"])
        write_table(history, f"{self.base}/history/customers")

    def erase_departed(self, before: dt.date) -> None:
        """Erase the details of customers who left before a day and didn't come back.

        They are registered first. If the run stops after that, any later build erases them too. What lands of a customer after
        the erasure keeps its details, until the customer is due again.
        """
        due, known = departed_customers(SilverLayer(self.feeds).customers, before), self.register().withColumnRenamed("through", "known")
        new = due.join(known, CUSTOMER, "left").where(F.col("known").isNull() | (F.col("known") < F.col("through"))).select(CUSTOMER, "through")
        write_table(new, f"{self.base}/erased_customers", mode="append")
        self.build()

    def customers(self) -> DataFrame:
        """The stored Silver customers, with ``erased`` true where details were erased."""
        return mark_erased(StoredSilver(self.spark, f"{self.base}/silver").customers, self.register())
