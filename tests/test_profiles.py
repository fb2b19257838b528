"""Profiles from monthly summaries, against whole rows."""

import pandas as pd

from conformant.plans.feeds import RetailFeeds
from conformant.plans.profiles import LandingSummaries
from conformant.plans.retail import UK
from tests.feeds_builder import clean_rows, make_feeds


def _agrees(found, values):
    known = values.dropna()
    assert (found.n_rows, found.n_null) == (len(values), values.isna().sum())
    assert abs(found.approx_distinct - known.nunique()) <= 0.05 * known.nunique()
    if found.approx_median is not None:
        assert (known < found.approx_median).mean() <= 0.52 and (known <= found.approx_median).mean() >= 0.48 and found.approx_median in set(known)
    else:
        assert known.empty or not pd.api.types.is_numeric_dtype(known) or known.dtype == bool


def test_any_range_of_months(spark, data_dir, tmp_path):
    feeds = RetailFeeds(spark, f"{data_dir}/sf0.01")
    summaries = LandingSummaries(spark, str(tmp_path / "summaries"))
    summaries.add(feeds)
    ranges = [("orders_uk", "2022-03", "2022-03"), ("orders_uk", "2021-05", "2023-11"), ("orders_uk", "0000-00", "9999-99")]
    found = summaries.profile(spark.createDataFrame(ranges, "table_name string, first_month string, last_month string")).collect()
    orders = feeds.raw("orders", UK).toPandas()
    month = orders.loaded_at.dt.strftime("%Y-%m")
    assert len(found) == 3 * (len(orders.columns) - 1)
    for r in found:
        _agrees(r, orders[r.column_name][(month >= r.first_month) & (month <= r.last_month)])


def test_new_months_are_added_alone(spark, tmp_path):
    summaries, rows = LandingSummaries(spark, str(tmp_path / "summaries")), clean_rows()
    summaries.add(make_feeds(spark, rows))
    rows["orders", "UK"] = [(*rows["orders", "UK"][0][:-1], pd.Timestamp("2024-02-03").to_pydatetime())]
    for _ in range(2):
        summaries.add(make_feeds(spark, rows), since="2024-02")
        found = summaries.profile_to_each_month().where("table_name = 'orders_uk' and column_name = 'id'").collect()
        assert {(r.landing_month, r.n_rows, r.approx_distinct, r.approx_median) for r in found} == {("2024-01", 1, 1, 10.0), ("2024-02", 2, 1, 10.0)}
