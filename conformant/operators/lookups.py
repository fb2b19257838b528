"""Key lookups and referential checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_known(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], flag: str = "_known"
) -> DataFrame:
    """Left lookup adding a boolean ``flag``: true when ``on`` appears in ``keys``.

    ``keys`` is reduced to distinct non-null key values first, so the lookup
    never multiplies rows; a null key is never known.
    """
    cols = [on] if isinstance(on, str) else list(on)
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    distinct = keys.select(cols).where(cond).distinct().withColumn(flag, F.lit(True))
    joined = df.join(distinct, cols, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_if_known(key: Column, known: Column, surrogate: Column) -> Column:
    """``surrogate`` where the key was found, null otherwise."""
    return F.when(known & key.isNotNull(), surrogate)


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key.

    Rows without a key need no lookup; keeping them out of the join keeps them out of one task.
    """
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    keyed = child.where(F.col(child_key).isNotNull())
    unmatched = keyed.join(parents.distinct(), F.col(child_key) == F.col("_parent_key"), "left_anti")
    return unmatched.unionByName(child.where(F.col(child_key).isNull()))
