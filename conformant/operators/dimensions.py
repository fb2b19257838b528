"""Dimension builders: keyed, alias-matched, coded and calendar dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformant.functions.calendar import CALENDAR_END, CALENDAR_START, calendar_attributes
from conformant.functions.keys import surrogate_key
from conformant.functions.text import normalize_text
from conformant.sources.catalogs import AliasCatalog, literal_map


def one_row_per_key(df: DataFrame, key: str | Column, attrs: Sequence[str], key_name: str | None = None) -> DataFrame:
    """Keep one whole row per key: the smallest attribute tuple (nulls first).

    A grouped ``min`` of a struct takes every attribute from the same input
    row, is repeatable across runs and aggregates partially before the shuffle,
    so a hot key never gathers its rows in one task.
    """
    kcol = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "_key")
    picked = df.groupBy(kcol.alias(name)).agg(F.min(F.struct(*attrs)).alias("_row"))
    return picked.select(name, *[F.col(f"_row.{a}").alias(a) for a in attrs])


def keyed_dimension(df: DataFrame, key: str, sk: str, attrs: Sequence[str]) -> DataFrame:
    """Drop null keys, keep one row per key and prepend the key's hash."""
    rows = one_row_per_key(df.where(F.col(key).isNotNull()), key, [a for a in attrs if a != key])
    return rows.select(surrogate_key(key).alias(sk), key, *[a for a in attrs if a != key])


def alias_member(label: Column, catalog: AliasCatalog) -> tuple[Column, Column]:
    """(code, name) of the member whose alias equals the normalised label; misses give nulls."""
    norm = normalize_text(label)
    members = catalog.alias_map()
    code_map = literal_map({a: m.code for a, m in members.items()})
    name_map = literal_map({a: m.name for a, m in members.items()})
    code = F.try_element_at(code_map, norm)
    if catalog.code_type != "string":
        code = code.cast(catalog.code_type)
    return code, F.try_element_at(name_map, norm)


def alias_dimension(df: DataFrame, label: str, catalog: AliasCatalog, sk: str, code: str, name: str) -> DataFrame:
    """Catalog members reached by the labels seen in ``df``.

    One row per member reached, plus one row with null code and name when a
    label (null included) matches no alias. The key hashes the member name;
    for the unmatched row it is the hash of null (42).
    """
    labels = df.select(label).distinct()
    code_col, name_col = alias_member(F.col(label), catalog)
    members = labels.select(code_col.alias(code), name_col.alias(name)).distinct()
    return members.select(surrogate_key(name).alias(sk), code, name)


def coded_dimension(
    df: DataFrame, code: str, catalog: DataFrame, catalog_code: str, sk: str, out_code: str
) -> DataFrame:
    """Distinct non-null codes seen in ``df`` with catalog attributes.

    Unknown codes stay, with null attributes. The catalog is a fixed small
    table, so it is broadcast.
    """
    codes = df.select(F.col(code).alias(out_code)).where(F.col(out_code).isNotNull()).distinct()
    attrs = [c for c in catalog.columns if c != catalog_code]
    cat = F.broadcast(catalog.withColumnRenamed(catalog_code, out_code))
    joined = codes.join(cat, out_code, "left")
    return joined.select(surrogate_key(out_code).alias(sk), out_code, *attrs)


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    Days are generated from a distributed range, not collected on the driver.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after end {end}")
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    attrs = calendar_attributes("date")
    return days.select([c.alias(n) for n, c in attrs.items()])


def latest_rows(df: DataFrame, key: str, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order_col``, taken whole.

    Ties on ``order_col`` keep the largest remaining tuple, so identical rows
    collapse and the choice is repeatable. The grouped ``max`` aggregates
    partially before the shuffle, so a hot key never gathers in one task.
    """
    cols = list(columns or df.columns)
    others = [c for c in cols if c not in (key, order_col)]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(order_col, *others)).alias("_row")
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])
