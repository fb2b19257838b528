"""Grouping helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Key values occurring more than once (nulls group together), with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def count_repeated_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row, one column ``n``: how many key values occur more than once."""
    return repeated_keys(df, keys).agg(F.count(F.lit(1)).alias("n"))


def stack_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack same-shaped report frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
