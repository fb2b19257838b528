import datetime as dt

from conformant.functions.keys import surrogate_key
from conformant.plans.gold import GoldLayer
from conformant.plans.silver import SilverLayer
from tests.feeds_builder import T0, clean_rows, make_feeds


def gold_of(spark, rows, **kw):
    return GoldLayer(SilverLayer(make_feeds(spark, rows)), **kw)


def hash_of(spark, text):
    return spark.createDataFrame([(text,)], "v string").select(surrogate_key("v")).first()[0]


def test_dim_date_default_range(spark):
    g = gold_of(spark, {})
    d = g.dim_date
    assert d.count() == 4018
    row = d.where("date = DATE'2021-01-01'").first()
    assert row["date_sk"] == 20210101 and row["day_of_week"] == "Friday" and row["week_of_year"] == 53
    assert row["is_weekend"] is False


def test_dim_date_rejects_reversed_range(spark):
    import pytest

    with pytest.raises(ValueError):
        gold_of(spark, {}, calendar_start=dt.date(2024, 1, 2), calendar_end=dt.date(2024, 1, 1)).dim_date


def test_alias_dimensions(spark):
    g = gold_of(spark, clean_rows())
    pay = {r["payment_type_code"]: r for r in g.dim_payment_type.collect()}
    assert set(pay) == {"CC", None}
    assert pay["CC"]["payment_type_sk"] == hash_of(spark, "Credit Card")
    assert pay[None]["payment_type_sk"] == 42 and pay[None]["payment_type_name"] is None
    status = {r["order_status_code"]: r["order_status_name"] for r in g.dim_order_status.collect()}
    assert status == {0: "Delivered", 1: "Shipped", 2: "Pending"}
    ship = {r["shipping_method_code"]: r for r in g.dim_shipping_method.collect()}
    assert set(ship) == {"SM001", "SM003", "not_defined"}
    assert ship["not_defined"]["sla_max_days"] is None and ship["SM001"]["sla_max_days"] == 5


def test_geo_keeps_one_region_and_enrichment_misses_the_other(spark):
    t = T0
    rows = clean_rows()
    rows[("customers", "UK")] = [
        (1, "AB123456C", "Jo", "jo@example.com", "UK", "North", "Leeds", "X", "A", None, None, None, t),
        (2, "AB123457C", "Al", "al@example.com", "UK", "South", "Leeds", "Y", "B", None, None, None, t),
        (3, "AB123458C", "Bo", "bo@example.com", None, None, None, "Z", "C", None, None, None, t),
    ]
    g = gold_of(spark, rows)
    geo = [r for r in g.dim_geo.collect() if r["city"] == "Leeds"]
    assert len(geo) == 1 and geo[0]["region"] == "North"
    assert any(r["country"] is None and r["city"] is None for r in g.dim_geo.collect())
    enriched = {r["customer_sk"]: r for r in g.customer_enriched.collect()}
    by_name = {r["global_customer_id"]: r for r in enriched.values()}
    from tests.test_functions import global_id_py

    assert by_name[global_id_py("UK", 1)]["geo_sk"] == hash_of(spark, "UK|Leeds")
    assert by_name[global_id_py("UK", 2)]["geo_sk"] is None
    assert by_name[global_id_py("UK", 3)]["geo_sk"] is None


def test_fact_keys_and_amounts(spark):
    rows = clean_rows()
    rows[("orders", "ES")].append((10, 1, "03/04/2024", "06/04/2024", "Tarjeta", "enviado", "express", T0))
    rows[("orders", "ES")].append((12, 99, "2019-05-01", None, None, None, None, T0))
    rows[("order_items", "ES")].append((12, "P09999", 2, "1,25", False, 9, T0))
    rows[("order_items", "ES")].append((13, "P00001", 2, "1,25", False, 10, T0))
    g = gold_of(spark, rows)
    fact = g.fact_order_item.collect()
    from tests.test_functions import global_id_py

    es10 = [r for r in fact if r["global_order_id"] == global_id_py("ES", 10)]
    assert len(es10) == 4  # two lines x two Silver rows of the order
    assert {r["amount_eur"] for r in es10} == {20.1, 3.5}
    assert {r["order_status_sk"] for r in es10} == {hash_of(spark, "Delivered"), hash_of(spark, "Shipped")}
    es12 = [r for r in fact if r["global_order_id"] == global_id_py("ES", 12)]
    assert len(es12) == 1
    r = es12[0]
    assert r["date_sk_order"] is None and r["customer_sk"] is None and r["product_sk"] is None
    assert r["payment_type_sk"] is None and r["amount_eur"] == 2.5
    assert r["shipping_method_sk"] == hash_of(spark, "not_defined")
    assert not [r for r in fact if r["global_order_id"] == global_id_py("ES", 13)]
    uk = [r for r in fact if r["source_system"] == "UK"]
    assert {r["date_sk_order"] for r in uk} == {20240304}
    assert {r["customer_sk"] for r in uk} == {hash_of(spark, global_id_py("UK", 1))}


def test_bridge_keeps_both_categories(spark):
    rows = clean_rows()
    rows[("products", "UK")].append(("P00002", "C001", "Chair", "Two", "10.00"))
    g = gold_of(spark, rows)
    bridge = sorted((r["product_code"], r["category_code"]) for r in g.product_category_bridge.collect()
                    if r["product_code"] == "P00002")
    assert bridge == [("P00002", "C001"), ("P00002", "C002")]
    assert g.fact_order_item.where("product_sk IS NOT NULL").count() == g.fact_order_item.count()
