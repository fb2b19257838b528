"""Calendar keys and attributes, computed from the date itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar range of the date dimension.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_key(col: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Date key of a timestamp's calendar day, or null outside [start, end].

    Equivalent to a left lookup in the date dimension, without the join.
    """
    d = F.to_date(F.col(col) if isinstance(col, str) else col)
    inside = d.between(F.lit(start), F.lit(end))
    return F.when(inside, date_key(d))


def calendar_attributes(col: Column | str) -> dict[str, Column]:
    """Columns of the date dimension for a date column, in output order."""
    d = F.col(col) if isinstance(col, str) else col
    weekday = F.date_format(d, "EEEE")
    return {
        "date_sk": date_key(d),
        "date": d,
        "year": F.year(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "day_of_week": weekday,
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }
