"""Batch handlers are safe to replay, and dimension keys are unique."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conformant.plans.gold import GoldLayer
from conformant.plans.silver import ORDER_COLUMNS, SilverLayer
from conformant.streaming.buckets import stage_once
from conformant.streaming.history import HistoryMaintainer
from conformant.streaming.upserts import LatestUpsert
from tests.feeds_builder import T0, clean_rows, make_feeds


def orders_of(spark, rows):
    return SilverLayer(make_feeds(spark, rows)).orders


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replay_and_late_batches(spark):
    root = tempfile.mkdtemp(prefix="conformant-upsert-")
    handler = LatestUpsert(f"{root}/table", f"{root}/staging", "global_order_id", "loaded_at", ORDER_COLUMNS, 4)
    newer = clean_rows()
    newer[("orders", "ES")] = [(10, 1, "03/04/2024", "05/04/2024", "card", "entregado", "estandar", T0 + dt.timedelta(days=5))]
    older = clean_rows()
    older[("orders", "ES")] = [(10, 1, "03/04/2024", None, "card", "pendiente", "estandar", T0)]
    handler(orders_of(spark, newer), 0)
    first = sorted_rows(handler.read(spark))
    handler(orders_of(spark, newer), 0)  # replay of the same batch
    assert sorted_rows(handler.read(spark)) == first
    handler(orders_of(spark, older), 1)  # an older landing arriving later
    assert sorted_rows(handler.read(spark)) == first
    status = handler.read(spark).where("order_id_source = 10 AND source_system = 'ES'").first()["status"]
    assert status == "entregado"


def test_upsert_reuses_a_staged_merge(spark):
    root = tempfile.mkdtemp(prefix="conformant-staged-")
    staged = f"{root}/staged"
    first, created = stage_once(spark, staged, lambda: spark.range(3))
    assert created and first.count() == 3
    again, created = stage_once(spark, staged, lambda: spark.range(10))
    assert not created and again.count() == 3


def test_history_replay_has_no_duplicate_versions(spark):
    root = tempfile.mkdtemp(prefix="conformant-history-")
    customers = SilverLayer(make_feeds(spark, clean_rows())).customers
    attrs = [c for c in customers.columns if c != "loaded_at"]
    handler = HistoryMaintainer(f"{root}/table", f"{root}/log", "global_customer_id", "loaded_at", attrs, 4)
    changed = customers.withColumn("email", F.lit("new@example.com")).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")
    )
    handler(customers, 0)
    handler(changed, 1)
    handler(changed, 1)
    history = handler.read(spark).collect()
    assert len(history) == 2 * customers.count()
    current = [r for r in history if r["is_current"]]
    assert {r["email"] for r in current} == {"new@example.com"}


def test_dimension_keys_are_unique(spark, data_dir):
    from conformant.plans import queries

    gold = GoldLayer(queries.open_silver(spark, f"{data_dir}/sf0.01"))
    for name, key in [
        ("dim_customer", "customer_sk"), ("dim_category", "category_sk"), ("dim_product", "product_sk"),
        ("dim_date", "date_sk"), ("dim_geo", "geo_sk"), ("dim_shipping_method", "shipping_method_sk"),
        ("dim_payment_type", "payment_type_sk"), ("dim_order_status", "order_status_sk"),
    ]:
        dim = getattr(gold, name)
        assert dim.count() == dim.select(key).distinct().count(), name
