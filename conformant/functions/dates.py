"""Locale-aware date parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conformant.functions.text import strip_text

# Accepted date texts, after surrounding white space is removed:
#   ISO year-month-day, optionally followed by a space or T and H:m or H:m:s
#     groups: 1 year, 2 month, 3 day, 4 time
#   two 1-2 digit fields and a 4-digit year, separated by / or -, optionally
#   followed by a space and H:m or H:m:s (day or month first by source)
#     groups: 5 first field, 6 second field, 7 year, 8 time
# Year 0000 is rejected.
DATE_PATTERN = (
    r"^(?:((?!0000)[0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?"
    r"|([0-9]{1,2})[/-]([0-9]{1,2})[/-]((?!0000)[0-9]{4})(?: ([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?)$"
)
# Rewrites of an accepted text to ``year-month-day time``.
DAY_FIRST_REWRITE = "$1$7-$2$6-$3$5 $4$8"
MONTH_FIRST_REWRITE = "$1$7-$2$5-$3$6 $4$8"

# Value used where a missing date must still be stored as a timestamp.
MISSING_DATE = "1700-01-01 00:00:00"


def parse_locale_date(col: Column | str, day_first: bool) -> Column:
    """Parse feed date text into ``timestamp_ntz``.

    Accepts ISO dates (optionally with time) and local ``d/M/yyyy`` (day first)
    or ``M/d/yyyy`` (month first) dates with ``/`` or ``-`` separators and an
    optional time. Anything else, including impossible dates such as
    31/02/2023 or times such as 24:00, gives null.

    One pattern validates the text and one rewrite puts the fields in
    ``year-month-day time`` order; the zone-free cast to ``timestamp_ntz``
    then checks the calendar. Two regular-expression passes per value keep
    the parse cheap wherever Spark places it (projections or pushed filters).
    """
    text = strip_text(col)
    rewrite = DAY_FIRST_REWRITE if day_first else MONTH_FIRST_REWRITE
    canonical = F.regexp_replace(text, DATE_PATTERN, rewrite)
    return F.when(text.rlike(DATE_PATTERN), canonical.try_cast("timestamp_ntz"))


def fill_missing_date(col: Column | str, sentinel: str = MISSING_DATE) -> Column:
    """Replace a null timestamp with the sentinel date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(sentinel).cast("timestamp_ntz"))


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (times ignored)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long")


def whole_days_elapsed(start: Column | str, end: Column | str) -> Column:
    """Elapsed time divided by 24 hours, rounded toward zero (zone-free on timestamp_ntz)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.extract(F.lit("DAY"), e - s).cast("long")
