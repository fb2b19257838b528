"""Bringing several source feeds to one shape."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A feed lacks required columns."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required column names absent from ``df`` (case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def bind_columns(
    df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = (), feed: str = "feed"
) -> DataFrame:
    """Select required columns by name and rename them (raw -> common).

    Column order and extra columns of the feed do not matter; columns named in
    ``keep`` are carried through under their own names when present.
    """
    missing = missing_columns(df, mapping)
    if missing:
        raise MissingColumnsError(f"{feed}: missing required columns {missing}")
    cols = [F.col(f"`{raw}`").alias(common) for raw, common in mapping.items()]
    cols += [F.col(f"`{k}`") for k in keep if k in df.columns]
    return df.select(cols)


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_side_by_side(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str] = ("_l", "_r")
) -> DataFrame:
    """Full outer equi-join on exact key text, putting two sources side by side.

    Every column of each side gets that side's suffix. One row per matching
    pair plus one row per unmatched row of either side; null keys never
    match. ``key`` holds the key of whichever side is present.
    """
    ls, rs = suffixes
    l = left.select([F.col(f"`{c}`").alias(c + ls) for c in left.columns])
    r = right.select([F.col(f"`{c}`").alias(c + rs) for c in right.columns])
    joined = l.join(r, F.col(key + ls) == F.col(key + rs), "full")
    return joined.withColumn(key, F.coalesce(F.col(key + ls), F.col(key + rs)))
