"""Aliases that labels outside the catalogs may have meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.operators.aggregates import stack_rows
from conformant.plans.audits import unmapped_labels
from conformant.plans.retail import ORDER_STATUSES, PAYMENT_TYPES, SHOPS
from conformant.plans.silver import SilverLayer

LEAST_SIMILARITY = 0.3
RUN = 3


def known_aliases(spark: SparkSession) -> DataFrame:
    """Every alias that a shop's labels can have: ``source_system``, ``kind``, ``alias`` and ``code``."""
    shops = F.explode(F.array(*[F.lit(shop.source) for shop in SHOPS])).alias("source_system")
    parts = []
    for kind, catalog in (("payment", PAYMENT_TYPES), ("status", ORDER_STATUSES)):
        parts.append(catalog.alias_table(spark).select(shops, F.lit(kind).alias("kind"), "alias", F.col("code").cast("string").alias("code")))
    words = [(shop.source, "delivery", word, code) for shop in SHOPS for word, code in shop.shipping_vocabulary.items()]
    return stack_rows([*parts, spark.createDataFrame(words, "source_system string, kind string, alias string, code string")])


def _runs(text: Column) -> Column:
    """The distinct runs of three characters in a text with a space at both ends."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    last = F.char_length(padded) - RUN + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(padded, i, F.lit(RUN)))))


def unmapped_label_suggestions(silver: SilverLayer) -> DataFrame:
    """Every label that maps to nothing, with the nearest alias of its catalog if one is near enough.

    Labels meet aliases through an index of runs of three characters, so a label is only compared with aliases that share one. The
    similarity is the number of runs that both have, divided by the number that either has. Of equally near aliases the first in
    byte order is proposed.
    """
    labels = unmapped_labels(silver)
    index = known_aliases(silver.spark).withColumn("_runs", _runs(F.col("alias"))).select("*", F.size("_runs").alias("_alias_runs"), F.explode("_runs").alias("_run")).drop("_runs")
    own = ["source_system", "kind", "label"]
    split = labels.select(*own, _runs(F.col("label")).alias("_runs"))
    runs = split.select(*own, F.size("_runs").alias("_label_runs"), F.explode("_runs").alias("_run"))
    common = runs.join(F.broadcast(index), ["source_system", "kind", "_run"])  # the catalogs are fixed lists of a few dozen aliases
    pairs = common.groupBy(*own, "alias", "code", "_alias_runs", "_label_runs").agg(F.count("*").alias("_common"))
    near = pairs.withColumn("similarity", F.col("_common") / (F.col("_alias_runs") + F.col("_label_runs") - F.col("_common")))
    best = near.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy(*own).agg(F.min(F.struct((-F.col("similarity")).alias("far"), "alias", "code")).alias("_best"))
    found = labels.join(best.withColumnsRenamed({c: f"_{c}" for c in own}), (F.col("source_system") == F.col("_source_system")) & (F.col("kind") == F.col("_kind")) & (F.col("label") == F.col("_label")), "left")
    return found.select(*own, "n_orders", F.col("_best.alias").alias("suggested_alias"), F.col("_best.code").alias("suggested_code"), (-F.col("_best.far")).alias("similarity"))
