"""Feeds with absent columns, orders that land again, and lines that land before their orders (all rows are made up)."""

import os
from types import SimpleNamespace

import pytest

from conformant.plans.analytics import customer_cohort_revenue
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer
from conformant.plans.jobs import WARNINGS_TABLE, run_silver_build
from conformant.plans.silver import SilverLayer
from conformant.plans.retail import ES
from conformant.session import checkpoint_root
from conformant.streaming.sales import CurrentFactMaintainer, MonthlySalesMaintainer, envelope
from tests.feeds_builder import clean_rows, make_feeds


def test_every_rule_is_reported_beside_a_missing_column(spark, tmp_path):
    rows = clean_rows()
    rows["products", "UK"].append(("p9", "C001", "Cup", "Co", "1.00"))
    feeds = make_feeds(spark, rows)
    whole = run_silver_build(feeds, str(tmp_path / "a"), raise_on_failure=False).report.count()
    feeds._cache["customers", "ES"] = feeds.raw("customers", ES).drop("correo")
    result = run_silver_build(feeds, str(tmp_path / "b"), raise_on_failure=False)
    assert {("required_columns", "ES"), ("product_code_format", "UK")} <= {f[:2] for f in result.failures}
    assert result.report.count() == whole
    assert os.listdir(tmp_path / "b") == [WARNINGS_TABLE]


def test_an_order_that_lands_again_earns_once(spark):
    rows = clean_rows()
    once = customer_cohort_revenue(SilverLayer(make_feeds(spark, rows))).collect()
    rows["orders", "ES"].append(rows["orders", "ES"][0])
    assert sorted(customer_cohort_revenue(SilverLayer(make_feeds(spark, rows))).collect()) == sorted(once)


def test_lines_and_orders_may_land_before_what_they_name(spark, tmp_path):
    silver = SilverLayer(make_feeds(spark, clean_rows()))
    both = envelope(silver.orders, silver.lines)
    nobody = silver.customers.limit(0)
    fact = CurrentFactMaintainer(str(tmp_path / "fact"), nobody, silver.products, 4)
    sales = MonthlySalesMaintainer(str(tmp_path / "sales"), 4)
    for handler in (fact, sales):
        handler(both.where("feed_kind = 'line'"), 0)
        assert handler.read(spark).count() == 0
        handler(both.where("feed_kind = 'order'"), 1)
    assert {r.customer_sk for r in fact.read(spark).collect()} == {None}
    fact.customers = silver.customers
    want = GoldLayer(silver).fact_order_item
    assert sorted(map(str, fact.read(spark).collect())) == sorted(map(str, want.collect()))
    assert sum(r.n_lines for r in sales.read(spark).collect()) == want.count()


def test_a_cluster_needs_a_shared_folder():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=SimpleNamespace(get=lambda *_: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
