"""Silver tables that are stored by order, so that later joins needn't shuffle the lines."""

import re

from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer
from conformant.plans.jobs import register_silver_tables
from conformant.plans.silver import SilverLayer


def _shuffled_lines(df, scan):
    """The exchanges above the scan of the lines, which ``scan`` names."""
    path, found = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        step = re.match(r"([\s:]*)[+:]- (.*)", line)
        if step:  # other lines continue a literal
            path = [(depth, text) for depth, text in path if depth < len(step[1])] + [(len(step[1]), step[2])]
            if "FileScan" in step[2] and scan in step[2]:
                found += [text for _, text in path if text.startswith("Exchange")]
    return found


def test_the_fact_shuffles_no_lines(spark, data_dir, tmp_path):
    silver = SilverLayer(RetailFeeds(spark, f"{data_dir}/sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stored = register_silver_tables(silver, str(tmp_path), "bucketed_", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # orders are too large to broadcast, product codes are not
    try:
        fact = GoldLayer(stored).fact_order_item
        assert "SortMergeJoin" in fact._jdf.queryExecution().executedPlan().toString()
        assert _shuffled_lines(fact, "bucketed_order_items") == []
        assert _shuffled_lines(GoldLayer(silver).fact_order_item, "codigo_producto") != []
        assert sorted(map(str, fact.collect())) == sorted(map(str, GoldLayer(silver).fact_order_item.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in silver.tables():
            spark.sql(f"DROP TABLE bucketed_{name}")
