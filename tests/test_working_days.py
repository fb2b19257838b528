"""Working days between made-up dates, against numpy's business days."""

import datetime as dt

import numpy as np

from conformant.operators.working_days import with_working_days

HOLIDAYS = ("01-01", "12-25")


def _expected(start, end):
    if start is None or end is None:
        return None
    a, b = np.datetime64(start.date()), np.datetime64(end.date())
    years = range(min(start.year, end.year), max(start.year, end.year) + 1)
    free = [np.datetime64(f"{y:04}-{h}") for y in years for h in HOLIDAYS]
    count = lambda lo, hi: int(np.busday_count(lo + 1, hi + 1, holidays=free))
    return count(a, b) if b >= a else -count(b, a)


def test_working_days_equal_a_day_by_day_count(spark):
    at = lambda *date, hour=0: dt.datetime(*date, hour)
    days = [at(2023, 12, d, hour=23 * (d % 2)) for d in range(20, 32)] + [at(2024, 1, 1), at(2024, 1, 6), at(2024, 2, 29), at(1700, 1, 1), at(2101, 12, 25), None]
    pairs = [(i * 100 + j, a, b) for i, a in enumerate(days) for j, b in enumerate(days)]
    found = with_working_days(spark.createDataFrame(pairs, "id int, start timestamp_ntz, end timestamp_ntz"), "start", "end", HOLIDAYS)
    assert {r.id: r.working_days for r in found.collect()} == {i: _expected(a, b) for i, a, b in pairs}


def test_no_dates(spark):
    rows = spark.createDataFrame([(None, None)], "start timestamp_ntz, end timestamp_ntz")
    assert [r.working_days for r in with_working_days(rows, "start", "end", ()).collect()] == [None]
    assert with_working_days(rows.limit(0), "start", "end", ()).count() == 0
