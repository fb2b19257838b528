import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conformant.functions.calendar import calendar_key
from conformant.functions.dates import calendar_days_between, parse_locale_date, whole_days_elapsed
from conformant.functions.keys import GLOBAL_ID_NAMESPACE, global_id, surrogate_key
from conformant.functions.money import convert_currency, line_amount, parse_locale_price, round_cents
from conformant.functions.text import normalize_country, normalize_text, strip_text


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strip_and_normalize(spark):
    # The addresses here and below are made up for the test.
    df = one_col(spark, ["\tA@Example.COM ", None, " x　", "\x1cy\n"])
    got = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert got == ["a@example.com", None, "x", "y"]
    assert [r[0] for r in df.select(strip_text("v")).collect()][0] == "A@Example.COM"


def test_normalize_country(spark):
    df = one_col(spark, [" spain ", "España", "SPAIN", None, "es"])
    got = [r[0] for r in df.select(normalize_country("v", {"SPAIN": "ES"})).collect()]
    assert got == ["ES", "ESPAÑA", "ES", None, "ES"]


def test_parse_dates_by_locale(spark):
    texts = [
        "03/04/2024", " 3/4/2024 ", "03-04-2024", "2024-04-03", "2024-04-03T10:05:07",
        "2024-04-03 9:5", "03/04/2024 10:30", "31/02/2023", "00/00/0000", "TBC", "sin fecha",
        "N/A", "", None, "03/04/2024 24:00", "03/04/2024 10:30:60", "2024/04/03", "3/4/24",
    ]
    df = one_col(spark, texts)
    es = [r[0] for r in df.select(parse_locale_date("v", day_first=True)).collect()]
    uk = [r[0] for r in df.select(parse_locale_date("v", day_first=False)).collect()]
    d = dt.datetime
    assert es[:7] == [
        d(2024, 4, 3), d(2024, 4, 3), d(2024, 4, 3), d(2024, 4, 3), d(2024, 4, 3, 10, 5, 7),
        d(2024, 4, 3, 9, 5), d(2024, 4, 3, 10, 30),
    ]
    assert uk[:3] == [d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4)]
    assert uk[3] == d(2024, 4, 3)
    assert es[7:] == [None] * (len(texts) - 7)
    assert uk[7] is None  # month 31 is impossible in the month-first order too


def test_day_arithmetic(spark):
    d = dt.datetime
    rows = [
        (d(2024, 1, 1, 0, 0), d(2024, 1, 21, 23, 0)),
        (d(2024, 1, 1, 23, 0), d(2024, 1, 2, 1, 0)),
        (d(2024, 1, 2, 10, 0), d(2024, 1, 1, 11, 0)),
        (None, d(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(whole_days_elapsed("s", "e"), calendar_days_between("s", "e")).collect()
    assert [tuple(r) for r in got] == [(20, 20), (0, 1), (0, -1), (None, None)]


def test_parse_prices(spark):
    es_texts = ["1.234,50", "12,50", "12.5", " 7 ", "-3,10", "12,50 €", "consultar", "", "NaN", "12d", None, "+,5"]
    es = [r[0] for r in one_col(spark, es_texts).select(parse_locale_price("v", True)).collect()]
    assert es == [1234.5, 12.5, 125.0, 7.0, -3.1, None, None, None, None, None, None, 0.5]
    uk_texts = ["1,234.50", "£12.50", "TBC", "0", "Infinity", "12."]
    uk = [r[0] for r in one_col(spark, uk_texts).select(parse_locale_price("v", False)).collect()]
    assert uk == [1234.5, None, None, 0.0, None, 12.0]


def test_gbp_cents_round_half_even(spark):
    df = one_col(spark, [0.10, 0.30, 0.50, 0.90, None], "double")
    got = [r[0] for r in df.select(round_cents(convert_currency("v", "GBP"))).collect()]
    assert got == [0.12, 0.34, 0.57, 1.03, None]


def test_unknown_currency_is_an_error():
    import pytest

    with pytest.raises(ValueError):
        convert_currency("v", "USD")


def test_line_amount_half_up(spark):
    df = spark.createDataFrame([(3, 0.335), (1, 2.675), (None, 1.0), (2, None)], "q int, p double")
    got = [r[0] for r in df.select(line_amount("q", "p")).collect()]
    assert got == [1.01, 2.68, None, None]


def test_global_id_known_values(spark):
    df = spark.createDataFrame(
        [("ES", 1), ("ES", 2), ("ES", 624), ("ES", 1544), ("UK", 1), ("ES", None)], "s string, i long"
    )
    got = [r[0] for r in df.select(global_id(F.col("i"), F.col("s"))).collect()]
    assert got == ["06e85f416d34", "f56000f400fa", "ce442f85eecf", "2229ba534352", "fe68a6b09c59", None]
    text = spark.createDataFrame([("007",)], "i string").select(global_id(F.col("i"), "ES")).first()[0]
    assert text == global_id_py("ES", 7)


def global_id_py(source, value):
    return uuid.uuid5(GLOBAL_ID_NAMESPACE, f"{source}:{value}").hex[:12]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=30))
def test_global_id_matches_uuid5(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "i long")
    got = [r[0] for r in df.select(global_id(F.col("i"), "uk")).collect()]
    assert got == [global_id_py("UK", i) for i in ids]


def test_surrogate_key_values(spark):
    df = one_col(spark, ["C001", None])
    assert [r[0] for r in df.select(surrogate_key("v")).collect()] == [-4583975396264843927, 42]


def test_calendar_key(spark):
    d = dt.datetime
    df = spark.createDataFrame(
        [(d(2024, 4, 3, 10, 30),), (d(1700, 1, 1),), (None,), (d(2031, 1, 1),)], "v timestamp_ntz"
    )
    got = [r[0] for r in df.select(calendar_key("v")).collect()]
    assert got == [20240403, None, None, None]
