"""Numbering rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per block in the two-level prefix sums of ``number_hot_groups``.
DEFAULT_BLOCK = 65_536
# Groups with more rows than this are numbered by the two-level method.
DEFAULT_HOT_ROWS = 1_000_000


def hot_groups(df: DataFrame, group: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Non-null group values with more than ``hot_rows`` rows, as one column ``_hot``.

    The count aggregates partially before its shuffle, so it stays cheap even when one group holds most rows.
    """
    counts = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_hot")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > hot_rows).select("_hot")


def split_hot(df: DataFrame, group: str, hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary groups, and rows of hot ones. Rows without a group are in neither."""
    keyed = df.where(F.col(group).isNotNull())
    hot = hot_groups(df, group, hot_rows)
    same = F.col(group) == F.col("_hot")
    return keyed.join(hot, same, "left_anti"), keyed.join(hot, same, "left_semi")


def number_within_group(
    df: DataFrame, group: str, position: str | Sequence[str], out: str = "line_number",
    hot_rows: int = DEFAULT_HOT_ROWS, block: int = DEFAULT_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each non-null ``group`` 1..n by ``position``.

    Returns ``(numbered, ungrouped)``: rows with a group and their number, and
    rows whose group is null with a null number. Rows sharing a group and a
    position take consecutive numbers (identical copies are interchangeable;
    differing rows are ordered by their content).

    Ordinary groups are numbered by one window partitioned by the group.
    Groups of more than ``hot_rows`` rows go through ``number_hot_groups``, so
    that no task ever holds a whole one. Nothing runs before the result is used.
    """
    pos = position if isinstance(position, str) else position[0]
    others = [c for c in df.columns if c not in (group, pos)]
    w = Window.partitionBy(group).orderBy(F.col(pos).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others])
    ordinary, heavy = split_hot(df, group, hot_rows)
    numbered, _ = number_hot_groups(heavy, group, pos, out, block)
    ungrouped = df.where(F.col(group).isNull()).withColumn(out, F.lit(None).cast("int"))
    return ordinary.withColumn(out, F.row_number().over(w).cast("int")).unionByName(numbered), ungrouped


def number_hot_groups(
    df: DataFrame, group: str, position: str | Sequence[str], out: str = "line_number", block: int = DEFAULT_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Number rows within groups by an integer ``position`` without gathering any group in one task.

    Same result as ``number_within_group``; meant for groups too large for
    one task:

    1. identical rows are collapsed to one row with a count (map-side);
    2. a row's number is the count of rows before its position in the group,
       found by prefix sums in two levels: over blocks of ``block`` positions
       within the group, then over positions within a block, so no window
       partition holds more than one block of positions;
    3. collapsed rows are expanded back, each copy taking the next number.
    """
    pos = position if isinstance(position, str) else position[0]
    cols = list(df.columns)
    others = [c for c in cols if c not in (group, pos)]
    counted = df.where(F.col(group).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))

    preceding = (Window.unboundedPreceding, -1)
    per_pos = counted.groupBy(group, pos).agg(F.sum("_n").alias("_c")).withColumn(
        "_block", F.floor(F.col(pos) / F.lit(block))
    )
    blocks = per_pos.groupBy(group, "_block").agg(F.sum("_c").alias("_bc"))
    block_off = blocks.withColumn(
        "_boff",
        F.coalesce(F.sum("_bc").over(Window.partitionBy(group).orderBy("_block").rowsBetween(*preceding)), F.lit(0)),
    ).select(group, "_block", "_boff")
    pos_off = per_pos.withColumn(
        "_poff",
        F.coalesce(
            F.sum("_c").over(Window.partitionBy(group, "_block").orderBy(pos).rowsBetween(*preceding)), F.lit(0)
        ),
    )
    b = block_off.withColumnRenamed(group, "_g").withColumnRenamed("_block", "_b")
    offsets = pos_off.join(b, (F.col(group) == F.col("_g")) & F.col("_block").eqNullSafe(F.col("_b"))).select(
        F.col(group).alias("_g"), F.col(pos).alias("_p"), (F.col("_boff") + F.col("_poff")).alias("_off")
    )
    within_pos = Window.partitionBy(group, pos).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    rows = counted.withColumn("_roff", F.coalesce(F.sum("_n").over(within_pos.rowsBetween(*preceding)), F.lit(0)))
    numbered = (
        rows.join(offsets, (F.col(group) == F.col("_g")) & F.col(pos).eqNullSafe(F.col("_p")))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
        .withColumn(out, (F.col("_off") + F.col("_roff") + F.col("_i")).cast("int"))
        .select(*cols, out)
    )
    ungrouped = df.where(F.col(group).isNull()).withColumn(out, F.lit(None).cast("int"))
    return numbered, ungrouped


def number_all_within_group(
    df: DataFrame, group: str, position: str | Sequence[str], out: str = "line_number",
    hot_rows: int = DEFAULT_HOT_ROWS, block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """``number_within_group`` as one frame: numbered rows plus null-group rows with a null number."""
    numbered, ungrouped = number_within_group(df, group, position, out, hot_rows, block)
    return numbered.unionByName(ungrouped)
