"""Weekly demand forecasts."""

import datetime as dt
import os

import pytest

from conformant.plans.demand import weekly_demand_forecast
from conformant.plans.queries import open_silver
from conformant.plans.silver import SilverLayer
from tests.feeds_builder import T0, clean_rows, make_feeds

MONDAY = dt.date(2024, 11, 4)


def forecast(spark, sales):
    """Forecast from (days before the Monday, product, quantity); each sale is an order of its own."""
    orders, lines = [], []
    for i, (days, product, quantity) in enumerate(sales):
        orders.append((i, 1, (MONDAY - dt.timedelta(days=days)).isoformat() if days is not None else None, None, None, None, None, T0))
        lines.append((i, product, quantity, "1,00", False, i, T0))
    feeds = make_feeds(spark, clean_rows() | {("orders", "ES"): orders, ("order_items", "ES"): lines, ("orders", "UK"): [], ("order_items", "UK"): []})
    return {(r.product_code, r.week_start): r.forecast_units for r in weekly_demand_forecast(SilverLayer(feeds), MONDAY).collect()}


def test_steady_sales_go_on_and_later_orders_have_no_influence(spark):
    steady = [(7 * w + 1, "A", 10) for w in range(160)]
    odd = [(1, None, 5), (1, "B", 0), (1, "B", -3), (1, "C", None), (None, "D", 4), (0, "E", 9), (-10, "A", 1000), (500, "F", 3)]
    got = forecast(spark, steady + odd)
    assert {p for p, _ in got} == {"A", "F"} and len(got) == 16
    assert {w for _, w in got} == {MONDAY + dt.timedelta(days=7 * i) for i in range(8)}
    assert all(units == pytest.approx(10, rel=0.05) if product == "A" else units == 0 for (product, _), units in got.items())


def test_a_season_of_earlier_years_comes_again(spark):
    busy = lambda w: w % 52 == 50  # the second week from now, in earlier years
    got = forecast(spark, [(7 * w + 1, "A", 3000 if busy(w) else 1000) for w in range(160)])
    assert got["A", MONDAY + dt.timedelta(days=7)] > 2.5 * got["A", MONDAY]


def test_no_sales_give_no_rows(spark):
    assert forecast(spark, []) == {}


def test_start_must_be_a_monday(spark):
    with pytest.raises(ValueError):
        weekly_demand_forecast(None, dt.date(2024, 11, 5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_better_than_recent_means_on_the_weeks_that_followed(spark, data_dir, scale):
    silver = open_silver(spark, os.path.join(data_dir, scale))
    orders = {}
    for r in silver.orders.select("global_order_id", "loaded_at", "order_date").collect():
        if r.global_order_id and (r.global_order_id not in orders or orders[r.global_order_id][0] < r.loaded_at):
            orders[r.global_order_id] = (r.loaded_at, r.order_date)
    units = {}
    for r in silver.lines.where("product_code is not null and quantity > 0").collect():
        placed = orders.get(r.order_id, (None, None))[1]
        if placed:
            key = r.product_code, (placed.date() - MONDAY).days // 7
            units[key] = units.get(key, 0) + r.quantity
    got = {(r.product_code, (r.week_start - MONDAY).days // 7): r.forecast_units for r in weekly_demand_forecast(silver, MONDAY).collect()}
    assert {p for p, _ in got} == {p for p, w in units if w < 0}
    recent = {p: sum(units.get((p, w), 0) for w in range(-8, 0)) / 8 for p, _ in got}
    actual = sum(units.get(k, 0) for k in got)
    error = sum(abs(f - units.get(k, 0)) for k, f in got.items())
    simple = sum(abs(recent[k[0]] - units.get(k, 0)) for k in got)
    print(scale, actual, error / simple)
    assert error <= (0.9 if actual >= 2000 else 1.0) * simple
