"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: every code point for which
# Python's str.isspace() is true (ASCII controls, separators and the Unicode
# space characters).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Marker used for missing text once two sources are merged side by side.
NOT_DEFINED = "not_defined"


def strip_text(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def normalize_text(col: Column | str) -> Column:
    """Strip and lower-case (emails, lookup labels)."""
    return F.lower(strip_text(col))


def normalize_country(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """Strip and upper-case a country, then replace whole values found in ``aliases``."""
    upper = F.upper(strip_text(col))
    if not aliases:
        return upper
    pairs = []
    for key, value in aliases.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), upper), upper)


def matches_exactly(col: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; null text gives False.

    ``pattern`` is anchored with ``^`` and ``\\z`` so a trailing newline fails.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike("^(?:" + pattern + r")\z"), F.lit(False))
