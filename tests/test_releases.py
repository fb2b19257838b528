"""Tables that become current together (all rows are made up)."""

import datetime as dt

import pytest

from conformant.plans.gold import GOLD_TABLES, GoldLayer
from conformant.plans.jobs import publish_warehouse
from conformant.plans.silver import SilverLayer
from conformant.sources.releases import Releases
from tests.feeds_builder import T0, clean_rows, make_feeds


def _writer(spark, value, stop_after=None):
    def write(folder):
        for i, name in enumerate(("a", "b")):
            if i == stop_after:
                raise RuntimeError("stopped")
            spark.range(value).write.mode("overwrite").parquet(f"{folder}/{name}")

    return write


def test_readers_never_mix_releases(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.tables()
    releases.publish(1, _writer(spark, 1))
    opened = releases.tables()
    with pytest.raises(RuntimeError):
        releases.publish(2, _writer(spark, 2, stop_after=1))
    assert releases.current() == 1 and {df.count() for df in releases.tables().values()} == {1}
    releases.publish(2, _writer(spark, 2))  # the rerun finishes it
    releases.publish(2, _writer(spark, 9))  # publishing again changes nothing
    assert {df.count() for df in opened.values()} == {1}
    assert {df.count() for df in releases.tables().values()} == {2} and {df.count() for df in releases.tables(1).values()} == {1}
    sizes = {tuple(r) for r in releases.table_sizes().collect()}
    assert sizes == {(1, "a", 1, False), (1, "b", 1, False), (2, "a", 2, True), (2, "b", 2, True)}


def test_a_release_holds_what_had_landed(spark, tmp_path):
    rows = clean_rows()
    late = rows["order_items", "UK"][0][:-1] + (T0 + dt.timedelta(days=3),)
    rows["order_items", "UK"].append(late)
    feeds, releases = make_feeds(spark, rows), Releases(spark, str(tmp_path))
    publish_warehouse(releases, 1, feeds.landed_before((T0 + dt.timedelta(days=1)).date()))
    publish_warehouse(releases, 2, feeds.landed_before(None))
    assert [releases.tables(n)["fact_order_item"].count() for n in (1, 2)] == [5, 6]
    fact = GoldLayer(SilverLayer(feeds)).fact_order_item
    assert sorted(map(str, releases.tables()["fact_order_item"].collect())) == sorted(map(str, fact.collect()))
    assert set(GOLD_TABLES) < set(releases.tables()) and len(releases.tables()) == 14
