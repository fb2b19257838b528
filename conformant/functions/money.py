"""Locale price parsing, currency conversion and cent rounding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from conformant.functions.text import strip_text

# Exchange rates to euro used by the retail feeds.
EUR_RATES: Mapping[str, float] = {"EUR": 1.0, "GBP": 1.15}

# A plain decimal number once thousands marks are gone: optional sign, ASCII
# digits, optional fraction, at least one digit.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def parse_locale_price(col: Column | str, decimal_comma: bool) -> Column:
    """Parse a price text into a double; anything that is not a number gives null.

    With ``decimal_comma`` every ``.`` is a thousands mark and ``,`` the decimal
    mark (``1.234,50``); otherwise every ``,`` is a thousands mark (``1,234.50``).
    Guarding the cast with a pattern keeps ``NaN``, ``12d`` and ``Infinity`` out.
    """
    text = strip_text(col)
    plain = F.translate(text, ",.", ".") if decimal_comma else F.translate(text, ",", "")
    return F.when(plain.rlike(PLAIN_NUMBER), plain.try_cast("double"))


def convert_currency(col: Column | str, currency: str, rates: Mapping[str, float] = EUR_RATES) -> Column:
    """Multiply by the fixed rate of ``currency``; an unknown currency is an error."""
    if currency not in rates:
        raise ValueError(f"unknown currency {currency!r}; known: {sorted(rates)}")
    c = F.col(col) if isinstance(col, str) else col
    return c * F.lit(float(rates[currency]))


def round_cents(col: Column | str) -> Column:
    """Round a double to cents: nearest integer of value*100, ties to even, /100."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price, rounded half away from zero to cents on its shortest decimal form."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.round(q * p, 2)


def cents(col: Column | str) -> Column:
    """A cent-rounded double as an exact decimal, for order-independent sums."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,2)")


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum of cent amounts, returned as double (null if nothing adds)."""
    return F.sum(cents(col)).cast("double")
