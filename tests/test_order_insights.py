"""Identity groups, details as of an order, and the audit of written Gold tables, on made-up feeds worked out by hand."""

import datetime as dt
from decimal import Decimal
from statistics import median

from conformant.functions.keys import global_id
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold_audit import audit_gold_tables
from conformant.plans.identities import customer_identity_groups
from conformant.plans.jobs import run_gold_build, write_silver_tables
from conformant.plans.order_insights import orders_customer_as_of, suspect_line_prices
from conformant.plans.silver import SilverLayer
from pyspark.sql import functions as F
from tests.feeds_builder import T0, clean_rows, make_feeds


def customer(number, gov_id, email, city="Madrid", at=T0):
    return (number, gov_id, "Ana", email, "Spain", "Centro", city, "28001", "Calle 1", None, None, None, at)


def ids(spark, source, *numbers):
    return [spark.range(1).select(global_id(F.lit(n), source)).first()[0] for n in numbers]


def test_identity_groups_follow_chains(spark):
    rows = {
        ("customers", "ES"): [
            customer(1, "12345678Z", "a@x.es"), customer(2, "12345678Z", "b@x.es"), customer(3, None, " B@X.es "),
            customer(4, "invalid", "none"), customer(5, "invalid", "none"), customer(None, "12345678Z", "a@x.es"),
        ],
        ("customers", "UK"): [customer(1, "AB123456C", "b@x.es"), customer(1, "AB123456C", "b@x.es")],
    }
    found = {r[0]: (r[1], r[2]) for r in customer_identity_groups(SilverLayer(make_feeds(spark, rows))).collect()}
    one = [*ids(spark, "ES", 1, 2, 3), *ids(spark, "UK", 1)]
    alone = ids(spark, "ES", 4, 5)
    assert found == {i: (min(one), 4) for i in one} | {i: (i, 1) for i in alone}


def test_identity_groups_of_no_customers(spark):
    assert customer_identity_groups(SilverLayer(make_feeds(spark, {}))).collect() == []


def test_details_are_those_known_at_the_order(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = {
        ("customers", "ES"): [customer(1, None, "a@x.es", city, at) for city, at in (("Lugo", day(2, 8)), ("Soria", day(4, 8)), ("Vigo", day(4, 12)))],
        ("orders", "ES"): [
            (n, who, placed, None, None, None, None, T0)
            for n, who, placed in (
                (1, 1, "2024-01-02 07:59"), (2, 1, "2024-01-02 08:00"), (3, 1, "2024-01-04 07:00"), (4, 1, "2024-01-04 09:00"),
                (5, 1, "2024-01-09"), (6, 7, "2024-01-09"), (7, None, "2024-01-09"), (8, 1, None),
            )
        ],
    }
    found = {r["global_order_id"]: r["city"] for r in orders_customer_as_of(SilverLayer(make_feeds(spark, rows))).collect()}
    expected = [None, "Lugo", "Lugo", "Soria", "Vigo", None, None, None]
    assert found == dict(zip(ids(spark, "ES", *range(1, 9)), expected, strict=True))


def test_gold_audit_counts_revenue_of_an_order_landed_twice(spark, tmp_out):
    rows = clean_rows()
    first = rows[("orders", "ES")][0]
    rows[("orders", "ES")].append((*first[:-1], T0 + dt.timedelta(days=1)))
    write_silver_tables(SilverLayer(make_feeds(spark, rows)), f"{tmp_out}/silver")
    run_gold_build(spark, f"{tmp_out}/silver", f"{tmp_out}/gold")
    found = {(r[0], r[1]): (r[2], r[3]) for r in audit_gold_tables(spark, f"{tmp_out}/silver", f"{tmp_out}/gold").collect()}
    assert len(found) == 24
    assert found["excess_amount_eur", "fact_order_item"] == (23.6, False)
    assert found["duplicate_keys", "fact_order_item"] == (2, False)
    assert found["duplicate_keys", "dim_customer"] == (0, True)
    assert found["unresolved_keys", "payment_type_sk"] == (1, None)  # no catalog knows bizum
    assert all(passed for (check, _), (_, passed) in found.items() if check == "dangling_keys")


def test_prices_far_from_the_median(spark, data_dir):
    silver = SilverLayer(RetailFeeds(spark, f"{data_dir}/sf0.01"))
    lines = {(r.source_system, r.record_no): r for r in silver.lines.collect()}
    prices = {}
    for r in lines.values():
        if r.product_code is not None and (r.unit_price_eur or 0) > 0:
            prices.setdefault(r.product_code, []).append(Decimal(str(r.unit_price_eur)))
    expected = {}
    for key, r in lines.items():
        own = prices.get(r.product_code, [])
        if len(own) < 5 or not (r.unit_price_eur or 0) > 0:
            continue
        usual, price = median(own), Decimal(str(r.unit_price_eur))
        if price >= 10 * usual or 10 * price <= usual:
            expected[key] = (float(usual), None if r.quantity is None else float(r.quantity * (price - usual)))
    found = {(r.source_system, r.record_no): (r.median_price_eur, r.excess_amount_eur) for r in suspect_line_prices(silver).collect()}
    assert expected and found == expected
