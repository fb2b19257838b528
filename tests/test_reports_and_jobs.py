import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conformant.operators.quality import RuleViolationError
from conformant.plans import analytics, audits, reports
from conformant.plans.gold import GoldLayer
from conformant.plans.jobs import run_gold_build, run_silver_build
from conformant.plans.silver import SilverLayer
from tests.feeds_builder import T0, clean_rows, make_feeds


def silver_of(spark, rows):
    return SilverLayer(make_feeds(spark, rows))


def test_monthly_sales_brute_force(spark):
    rows = clean_rows()
    # January orders in two years, one line returned: one January row holds both.
    rows[("orders", "UK")].append((20, 1, "01/15/2023", None, "card", "delivered", "standard", T0))
    rows[("orders", "UK")].append((21, 1, "2024-01-02", None, "card", "delivered", "standard", T0))
    rows[("order_items", "UK")].append((20, "P00001", 3, "1.00", True, 3, T0))
    rows[("order_items", "UK")].append((21, "P00001", 1, "2.00", False, 4, T0))
    silver = silver_of(spark, rows)
    got = {(r["source_system"], r["month"]): r["gross_amount_eur"] for r in reports.monthly_sales(silver).collect()}
    lines = silver.order_items.collect()
    orders = silver.orders.collect()
    expect = {}
    for o in orders:
        total = sum(
            (Decimal(str(l["quantity"])) * Decimal(str(l["unit_price_eur"])) for l in lines
             if l["order_id"] == o["global_order_id"] and l["quantity"] is not None and l["unit_price_eur"] is not None),
            Decimal(0),
        )
        if any(l["order_id"] == o["global_order_id"] for l in lines):
            key = (o["source_system"], o["order_date"].month if o["order_date"] else None)
            expect[key] = expect.get(key, Decimal(0)) + total
    assert got == {k: float(v) for k, v in expect.items()}
    assert got[("UK", 1)] == pytest.approx(3 * 1.15 + 1 * 2.30)


def test_duplicate_keys_and_orphans(spark):
    rows = clean_rows()
    rows[("orders", "ES")] += [(10, 1, "03/04/2024", None, None, None, None, T0)] * 2
    rows[("order_items", "ES")].append((None, "P00001", 1, "1,00", False, 50, T0))
    rows[("order_items", "ES")].append((77, "P00001", 1, "1,00", False, 51, T0))
    rows[("products", "ES")].append(("P00009", "C999", "X", "Y", "1,00"))
    silver = silver_of(spark, rows)
    dup = {r["table_name"]: r["duplicate_count"] for r in reports.duplicate_keys(silver).collect()}
    assert dup["orders"] == 1 and dup["customers"] == 0 and dup["products"] == 0
    orphans = {r["relation"]: r["orphan_count"] for r in reports.orphans(silver).collect()}
    assert orphans == {"order_items_to_orders": 2, "orders_to_customers": 0, "products_to_categories": 1}


def test_lead_time_and_rank(spark):
    rows = clean_rows()
    rows[("products", "ES")] += [("P00010", "C001", "A", "S", "9,00"), ("P00011", "C001", "B", "S", "9,00"),
                                 ("P00012", "C001", "C", "S", "5,00"), ("P00013", "C001", "D", "S", None)]
    silver = silver_of(spark, rows)
    lead = reports.lead_time(silver).first()
    # ES 10: 2 days; ES 11: 2024-01-31 -> 2024-02-25 = 25 days; UK 10: 2024-03-04 -> 2024-03-06 = 2 days.
    assert (lead["avg_lead_time_days"], lead["min_days"], lead["max_days"]) == (9.67, 2, 25)
    ranks = {r["product_code"]: r["price_rank"] for r in reports.price_rank(silver).collect() if r["category"] == "C001"}
    assert ranks == {"P00001": 1, "P00010": 2, "P00011": 2, "P00012": 3}


def test_customer_summary_counts_unknown_customers(spark):
    rows = clean_rows()
    rows[("orders", "ES")].append((30, 555, "2024-05-01", None, None, None, None, T0))
    rows[("order_items", "ES")].append((30, "P00001", 2, "1,10", False, 60, T0))
    silver = silver_of(spark, rows)
    summary = {r["global_customer_id"]: r for r in analytics.customer_order_summary(silver).collect()}
    from tests.test_functions import global_id_py

    ghost = summary[global_id_py("ES", 555)]
    assert (ghost["n_orders"], ghost["n_lines"], ghost["gross_amount_eur"], ghost["known_customer"]) == (1, 1, 2.2, False)
    ana = summary[global_id_py("ES", 1)]
    assert ana["n_orders"] == 1 and ana["n_lines"] == 2 and ana["known_customer"] is True
    assert ana["gross_amount_eur"] == 20.1 + 3.5


def test_audits_on_odd_rows(spark):
    t = T0
    rows = clean_rows()
    rows[("categories", "UK")] += [(" C003", "Pets"), ("c003", "pets"), ("C003\n", "x"), (None, "none")]
    rows[("customers", "ES")].append((3, "1234567z", "X", None, None, None, None, None, None, None, None, None, t))
    rows[("customers", "ES")].append((3, "1234567z", "X", None, None, None, None, None, None, None, None, None, t))
    silver = silver_of(spark, rows)
    feeds = silver.feeds
    bad = {(r["raw_code"], r["n_rows"]) for r in audits.invalid_codes(feeds).collect()}
    assert bad == {(" C003", 1), ("c003", 1), ("C003\n", 1), (None, 1)}
    gov = audits.invalid_gov_ids(feeds).collect()
    assert [(r["customer_id"], r["gov_id"], r["n_rows"]) for r in gov] == [(3, "1234567z", 2)]
    dups = {(r["key_name"], r["key_value"]): (r["n_rows"], r["n_distinct_rows"])
            for r in audits.duplicate_source_keys(feeds).collect()}
    assert dups[("customer_id", "3")] == (2, 1)
    assert dups[("gov_id", "1234567z")] == (2, 1)
    dates = {(r["source_system"], r["raw_text"]): r["parsed"] for r in audits.parse_feed_dates(feeds).collect()}
    assert dates[("ES", "03/04/2023")] == dt.datetime(2023, 4, 3)
    assert dates[("UK", "03/04/2023")] == dt.datetime(2023, 3, 4)
    labels = {(r["source_system"], r["kind"], r["label"]): r["n_orders"] for r in audits.unmapped_labels(silver).collect()}
    assert labels == {("ES", "payment", "bizum"): 1, ("ES", "delivery", "urgente"): 1}


def test_silver_build_writes_only_clean_feeds(spark, tmp_out):
    feeds = make_feeds(spark, clean_rows())
    result = run_silver_build(feeds, f"{tmp_out}/silver")
    assert result.ok
    written = {w["path"].rsplit("/", 1)[1]: w["rows"] for w in result.written}
    assert written == {"ship_delay_warnings": 1, "categories": 3, "products": 3, "customers": 3,
                       "orders": 3, "order_items": 5}
    report = {(r["rule"], r["scope"]): r["violations"] for r in result.report.collect()}
    assert report[("ship_delay", "ES")] == 1 and sum(v for k, v in report.items() if k[0] != "ship_delay") == 0
    again = run_silver_build(feeds, f"{tmp_out}/silver")
    assert again.ok
    assert spark.read.parquet(f"{tmp_out}/silver/order_items").count() == 5
    summary = {r["table_name"]: (r["row_count"], r["column_count"])
               for r in run_gold_build(spark, f"{tmp_out}/silver", f"{tmp_out}/gold").collect()}
    assert summary["fact_order_item"] == (5, 13) and summary["dim_date"] == (4018, 9)
    gold = GoldLayer(SilverLayer(feeds))
    assert summary["dim_customer"][0] == gold.dim_customer.count()


def test_silver_build_refuses_dirty_feeds_and_lists_every_rule(spark, tmp_out):
    rows = clean_rows()
    rows[("products", "UK")].append(("p00004", "C003", "Bad", "S", "1.00"))
    rows[("orders", "UK")].append((10, 1, "03/09/2024", "03/01/2024", "card", "Shipped", "pickup", T0))
    feeds = make_feeds(spark, rows)
    with pytest.raises(RuleViolationError) as err:
        run_silver_build(feeds, f"{tmp_out}/silver")
    failed = {(rule, scope) for rule, scope, _, _ in err.value.failures}
    assert failed == {("product_code_format", "UK"), ("order_id_unique", "UK"),
                      ("order_before_ship", "UK"), ("global_order_id_unique", "ALL")}
    from conformant.sources.sinks import path_exists

    assert not path_exists(spark, f"{tmp_out}/silver/orders")
    assert path_exists(spark, f"{tmp_out}/silver/ship_delay_warnings")


def test_missing_column_is_reported(spark):
    rows = clean_rows()
    feeds = make_feeds(spark, rows)
    feeds._cache[("orders", "UK")] = feeds._cache[("orders", "UK")].drop("status")
    got = audits.required_columns(feeds).collect()
    assert [(r["feed"], r["missing_column"]) for r in got] == [("orders_uk", "status")]


def test_approx_distinct_is_exact_for_small_groups(spark, data_dir):
    from conformant.plans import queries

    folder = f"{data_dir}/sf0.01"
    silver = queries.open_silver(spark, folder)
    got = {(r[0], r[1], r[2]): r[3] for r in analytics.approx_distinct_customers_monthly(silver).collect()}
    o = silver.orders.where("global_customer_id IS NOT NULL AND order_date IS NOT NULL")
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in o.groupBy("source_system", F.year("order_date"), F.month("order_date"))
        .agg(F.countDistinct("global_customer_id")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_lead_time_quantiles_have_small_rank_error(spark, data_dir):
    from conformant.plans import queries

    silver = queries.open_silver(spark, f"{data_dir}/sf0.01")
    got = analytics.approx_lead_time_quantiles(silver).collect()
    days = {}
    for r in reports.lead_days(silver).select("source_system", "lead_days").collect():
        days.setdefault(r[0], []).append(r[1])
    assert {(r["source_system"], r["quantile"]) for r in got} == {(s, q) for s in days for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = days[r["source_system"]]
        n = len(values)
        assert r["lead_days"] in values
        below = sum(v < r["lead_days"] for v in values) / n
        at_or_below = sum(v <= r["lead_days"] for v in values) / n
        assert below <= r["quantile"] + 0.01 and at_or_below >= r["quantile"] - 0.01


def test_global_id_collisions_with_a_narrow_id(spark):
    """With 1-hex-digit ids, 40 customer ids must collide; the audit lists every shared id."""
    rows = clean_rows()
    rows[("customers", "ES")] = [
        (i, "12345678Z", "N", None, None, None, None, None, None, None, None, None, T0) for i in range(1, 41)
    ]
    feeds = make_feeds(spark, rows)
    by_id = {}
    for r in audits.global_id_map(feeds, width=1).collect():
        by_id.setdefault(r["global_id"], []).append(f"{r['source_system']}:{r['source_id']}")
    expected = {
        g: sorted(p, key=lambda k: (k.split(":")[0], int(k.split(":")[1])))
        for g, p in by_id.items() if len(p) >= 2
    }
    got = {r["global_id"]: (r["n_keys"], list(r["keys"])) for r in audits.global_id_collisions(feeds, width=1).collect()}
    assert got == {g: (len(p), p) for g, p in expected.items()}
    assert audits.global_id_collisions(feeds).count() == 0


def test_status_transitions_follow_landing_order(spark):
    rows = clean_rows()
    t = T0
    rows[("orders", "ES")] += [
        (10, 1, "03/04/2024", "05/04/2024", "Tarjeta", "enviado", "estandar", t + dt.timedelta(days=2)),
        (10, 1, "03/04/2024", "05/04/2024", "Tarjeta", "Entregado ", "estandar", t + dt.timedelta(days=3)),
        (10, 1, "03/04/2024", "05/04/2024", "Tarjeta", "entregado", "estandar", t + dt.timedelta(days=4)),
        (11, 2, "2024-01-31", None, "bizum", "cancelado", "urgente", t + dt.timedelta(days=1)),
    ]
    got = {(r["source_system"], r["from_status"], r["to_status"]): (r["n_changes"], r["n_orders"])
           for r in analytics.order_status_transitions(silver_of(spark, rows)).collect()}
    assert got == {
        ("ES", "Delivered", "Shipped"): (1, 1),
        ("ES", "Shipped", "Delivered"): (1, 1),
        ("ES", "Pending", "cancelado"): (1, 1),
    }


def test_cohort_revenue_brute_force(spark):
    rows = clean_rows()
    rows[("orders", "ES")].append((12, 1, "2024-06-15", None, None, None, None, T0))
    rows[("order_items", "ES")].append((12, "P00001", 2, "5,00", False, 7, T0))
    got = {(r["cohort"], r["months_since_first"]): (r["active_customers"], r["revenue_eur"])
           for r in analytics.customer_cohort_revenue(silver_of(spark, rows)).collect()}
    # ES customer 1: first order 2024-04 (20.10 + 3.50), again in 2024-06 (10.00).
    # ES customer 2: 2024-01 (36.00). UK customer 1: 2024-03 (4 x 0.12 + 1 x 0.34).
    assert got == {
        ("2024-04", 0): (1, 23.6), ("2024-04", 2): (1, 10.0),
        ("2024-01", 0): (1, 36.0), ("2024-03", 0): (1, 0.82),
    }


@pytest.mark.parametrize("name", [
    "silver_orders", "silver_customers", "late_arrivals", "ship_delay_warnings", "daily_sales_by_source",
    "report_lead_time", "fact_order_item",
])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    from conformant.plans import queries

    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted((tuple(r) for r in getattr(queries, name)(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted((tuple(r) for r in getattr(queries, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny


def test_price_drift_against_list_price(spark):
    rows = clean_rows()
    rows[("order_items", "ES")].append((10, "P00001", 1, "12,00", False, 9, T0))
    got = {(r["source_system"], r["product_code"], r["order_month"]): r
           for r in analytics.product_price_drift(silver_of(spark, rows)).collect()}
    es = got[("ES", "P00001", "2024-04")]
    assert es["list_price_eur"] == 1234.5 and es["n_lines"] == 2
    assert es["avg_charged_eur"] == (10.05 + 12.00) / 2 and es["min_charged_eur"] == 10.05
    assert es["drift_ratio"] == pytest.approx(11.025 / 1234.5 - 1)
    uk = got[("UK", "P00001", "2024-03")]
    assert uk["list_price_eur"] == 1234.52  # 1,073.50 GBP x 1.15 is 1234.52499... as a double
    assert ("ES", "P00002", "2024-04") in got and ("UK", "P00003", "2024-03") in got
