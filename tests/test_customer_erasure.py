"""Erasing the details of customers who left, from all stored customer tables."""

import datetime as dt

from conformant.plans.erasure import CustomerTables
from conformant.plans.jobs import write_silver_tables
from conformant.plans.silver import PERSONAL_DETAILS, SilverLayer
from tests.feeds_builder import T0, clean_rows, make_feeds

CUT = dt.date(2023, 1, 1)
LATER = T0 + dt.timedelta(days=30)


def customer(number, left, joined=None, landed=T0, name="Made Up"):
    # made-up people
    return (number, "12345678Z", name, f"c{number}@example.com", "Spain", "Centro", "Madrid", "28001", "Calle 1", "2020-01-01", left, joined, landed)


def feeds(spark, *customers):
    return make_feeds(spark, clean_rows() | {("customers", "ES"): list(customers), ("customers", "UK"): []})


def texts(spark, base):
    """Every name that is left in any stored customer table."""
    tables = ("silver/customers", "gold/dim_customer", "history/customers")
    return {r.customer_name for t in tables for r in spark.read.parquet(f"{base}/{t}").collect()} - {None}


def test_who_is_due(spark, tmp_out):
    people = [
        customer(1, "2022-05-01"),
        customer(2, "2023-01-01"),  # on the day itself
        customer(3, None),
        customer(4, "2022-05-01", "2022-06-01"),  # came back
        customer(5, "2022-05-01", "2022-05-01"),
        customer(6, "2021-05-01"), customer(6, "2023-05-01", landed=LATER),  # the later date counts
        customer(7, None), customer(7, "2022-01-01", landed=LATER), customer(7, "2022-01-01", landed=LATER),
        customer(None, "2020-01-01"),
    ]
    tables = CustomerTables(feeds(spark, *people), tmp_out)
    tables.erase_departed(CUT)
    rows = tables.customers().collect()
    assert len(rows) == len(people)
    assert {r.customer_id for r in rows if r.erased} == {1, 5, 7}
    for r in rows:
        assert all((r[c] is None) == r.erased for c in PERSONAL_DETAILS)
        assert (r.region, r.city, r.country) == ("Centro", "Madrid", "ES")


def test_details_leave_every_table_and_stay_away(spark, tmp_out):
    both = feeds(spark, customer(1, "2022-05-01", name="Gone"), customer(2, None, name="Here"))
    tables = CustomerTables(both, tmp_out)
    tables.build()
    assert texts(spark, tmp_out) == {"Gone", "Here"}
    tables.erase_departed(CUT)
    assert texts(spark, tmp_out) == {"Here"}
    before = sorted(map(str, tables.customers().collect()))
    tables.erase_departed(CUT)
    tables.build()
    assert sorted(map(str, tables.customers().collect())) == before and texts(spark, tmp_out) == {"Here"}
    both.erased = tables.register()
    write_silver_tables(SilverLayer(both), f"{tmp_out}/other")
    assert {r.customer_name for r in spark.read.parquet(f"{tmp_out}/other/customers").collect()} == {None, "Here"}


def test_a_stopped_erasure_is_finished_by_the_next_run(spark, tmp_out, monkeypatch):
    tables = CustomerTables(feeds(spark, customer(1, "2022-05-01", name="Gone"), customer(2, None, name="Here")), tmp_out)
    tables.build()
    with monkeypatch.context() as stop:
        stop.setattr(tables, "build", lambda: 1 / 0)
        try:
            tables.erase_departed(CUT)
        except ZeroDivisionError:
            pass
    assert "Gone" in texts(spark, tmp_out)
    tables.erase_departed(CUT)
    assert texts(spark, tmp_out) == {"Here"}


def test_a_customer_who_comes_back_keeps_new_details(spark, tmp_out):
    CustomerTables(feeds(spark, customer(1, "2022-05-01", name="Old")), tmp_out).erase_departed(CUT)
    returned = CustomerTables(feeds(spark, customer(1, "2022-05-01", name="Old"), customer(1, "2022-05-01", "2024-01-15", LATER, "New")), tmp_out)
    returned.erase_departed(CUT)
    assert {(r.customer_name, r.erased) for r in returned.customers().collect()} == {(None, True), ("New", False)}
