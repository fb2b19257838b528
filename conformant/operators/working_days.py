"""Counting working days between dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS = "date_add(date '1970-01-01', cast(id as int))"


def working_day_index(dates: DataFrame, holidays: Sequence[str]) -> DataFrame:
    """For every day from the first to the last of ``dates`` (one date column), the number of working days up to it.

    Working days are Monday to Friday except ``holidays``, given as month and day (``12-25``) of every year. The
    difference between two days' numbers is the number of working days between them. Numbers are added up within years,
    then over years, and the whole calendar of 10,000 years has under four million rows.
    """
    (column,) = dates.columns
    first, last = dates.agg(F.min(F.unix_date(column)), F.max(F.unix_date(column))).first()
    days = dates.sparkSession.range(first or 0, (first or 0) if last is None else last + 1).select(F.expr(DAYS).alias("day"))
    works = F.weekday("day").between(0, 4) & ~F.date_format("day", "MM-dd").isin(*holidays)
    marked = days.select("day", F.year("day").alias("year"), works.cast("long").alias("works"))
    earlier = F.sum("n").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))  # a row for each year
    years = marked.groupBy("year").agg(F.sum("works").alias("n")).select("year", F.coalesce(earlier, F.lit(0)).alias("before"))
    so_far = F.sum("works").over(Window.partitionBy("year").orderBy("day"))
    return marked.withColumn("so_far", so_far).join(years, "year").select("day", (F.col("before") + F.col("so_far")).alias("working_day"))


def with_working_days(df: DataFrame, start: str, end: str, holidays: Sequence[str], out: str = "working_days") -> DataFrame:
    """Add the number of working days after the day of ``start`` up to and including that of ``end``; negative if ``end`` is earlier.

    Times of day are ignored. A missing date gives null.
    """
    both = df.select(F.explode(F.array(F.to_date(start), F.to_date(end))).alias("day"))
    index = working_day_index(both, holidays)
    at = lambda name: index.select(F.col("day").alias(f"_{name}_day"), F.col("working_day").alias(f"_{name}"))
    found = df.join(at("from"), F.to_date(start) == F.col("_from_day"), "left").join(at("to"), F.to_date(end) == F.col("_to_day"), "left")
    return found.select(*df.columns, (F.col("_to") - F.col("_from")).alias(out))
