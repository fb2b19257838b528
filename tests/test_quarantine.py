"""Feeds that break rules are loaded without the rows that do (all rows are made up)."""

import datetime as dt
from collections import Counter

from conformant.plans.audits import rule_checks
from conformant.plans.feeds import RetailFeeds
from conformant.plans.quarantine import run_quarantine_build
from conformant.plans.silver import SilverLayer, StoredSilver
from conformant.operators.quality import rule_report
from conformant.plans.quarantine import checked_rows
from conformant.plans.retail import ENTITIES, SHOPS
from tests.feeds_builder import T0, clean_rows, make_feeds

LATER = T0 + dt.timedelta(days=1)


def _dirty():
    rows = clean_rows()
    rows["categories", "ES"] += [("C002", "Otro"), (" C009", None), (None, "x")]
    rows["products", "UK"] += [("p00009", "C001", "a", "b", "1"), ("P00001", "C001", "Lamp", "Group One", "1,073.50")]
    ana, luis = rows["customers", "ES"]
    moved = ana[:6] + ("Toledo",) + ana[7:-1] + (LATER,)  # a later landing replaces the first
    rows["customers", "ES"] += [moved, luis, (3, *luis[1:]), (None, "bad", *luis[2:]), (None, "bad", *luis[2:])]
    order = rows["orders", "ES"][0]
    rows["orders", "ES"] += [
        (12, 1, "05/04/2024", "03/04/2024", *order[4:]), (13, 1, *order[2:]), (13, 2, *order[2:]), (13, 2, *order[2:-1], T0 - dt.timedelta(days=9)),
        (None, 1, "05/04/2024", "03/04/2024", *order[4:]),
    ]
    rows["order_items", "ES"] += [(12, "P00001", 2, "1", None, 4, T0), (None, "P00001", None, "1", None, 5, T0), (10, "P00001", None, "1", None, 6, T0), (10, "P00001", None, "1", None, 6, T0)]
    return rows


EXPECTED = {
    ("ES", "category", "category_code_unique", "C002", 2), ("ES", "category", "category_code_format", " C009", 1), ("ES", "category", "category_code_format", None, 1),
    ("UK", "product", "product_code_format", "p00009", 1),
    ("ES", "customer", "gov_id_unique", "2", 1), ("ES", "customer", "gov_id_unique", "3", 1), ("ES", "customer", "id_present", None, 1), ("ES", "customer", "gov_id_format", None, 1),
    ("ES", "order", "order_before_ship", "12", 1), ("ES", "order", "order_id_unique", "13", 2), ("ES", "order", "id_present", None, 1), ("ES", "order", "order_before_ship", None, 1),
    ("ES", "order_item", "id_present", "5", 1), ("ES", "order_item", "quantity_present", "5", 1), ("ES", "order_item", "quantity_present", "6", 1),
}


def test_rejected_rows_carry_every_rule_they_break(spark, tmp_path):
    feeds, out = make_feeds(spark, _dirty()), str(tmp_path)
    for _ in range(2):  # a second run leaves the same tables
        assert {tuple(r) for r in run_quarantine_build(feeds, out).collect()} == EXPECTED
        stored = StoredSilver(spark, out)
        assert {r.city for r in stored.customers.collect()} == {"Toledo", "Leeds"}
        assert Counter(r.order_id_source for r in stored.orders.collect()) == {10: 2, 11: 1}
        assert stored.order_items.count() == 6  # the line of a rejected order stays
    rejected = spark.read.parquet(f"{out}/rejected/order_items_es").filter("record_no = 5").first()
    assert rejected.codigo_producto == "P00001" and rejected.broken_rules == ["id_present", "quantity_present"]
    assert spark.read.parquet(f"{out}/ship_delay_warnings").count() == 1


def test_accepted_rows_break_no_rule(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feeds = RetailFeeds(spark, folder)
    kept = {(e, shop.source): checked_rows(feeds.raw(e, shop), e, shop).where("size(broken_rules) = 0").drop("broken_rules") for e in ENTITIES for shop in SHOPS}
    accepted = RetailFeeds.from_frames(spark, kept)
    report = rule_report(spark, rule_checks(accepted, SilverLayer(accepted))).collect()
    assert [r for r in report if r.severity == "error" and r.violations] == []


def test_empty_feeds(spark, tmp_path):
    assert run_quarantine_build(make_feeds(spark, {}), str(tmp_path)).count() == 0
