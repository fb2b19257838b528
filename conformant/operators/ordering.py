"""Numbering the rows of a table in order, without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformant.sources.sinks import stored


def file_number(name: Column) -> Column:
    """The number of a file within a written table: Spark names its files ``part-<number>-...`` in the order of partitions."""
    return F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")


def placed_in_order(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 within its group by ``order`` (nulls first), and ``size``, the group's number of rows.

    Rows are sorted into files by range, so a group of any size is spread over as many files as it fills. A row's place is
    its position in its file, less where its group begins there, plus the group's rows in earlier files. Rows with no group
    form a group of their own. Rows that are equal in ``order`` follow each other in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys), "ordered")
    at = ranged.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    parts = at.groupBy(F.col(group).alias("_group"), F.col("_file").alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    own = Window.partitionBy("_group")  # a row for each file that the group fills
    before = F.sum("_rows").over(own.orderBy(file_number(F.col("_part"))).rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("_group", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_start"), F.sum("_rows").over(own).alias("size"))
    found = at.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_file") == F.col("_part")))
    return found.select(*df.columns, (F.col("_row") + F.col("_start")).alias("place"), "size")
