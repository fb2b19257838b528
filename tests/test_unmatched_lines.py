"""Lines whose order doesn't land in time (all rows are made up)."""

import datetime as dt

from conformant.plans.retail import ES
from conformant.plans.silver import order_items_frame, orders_frame
from conformant.streaming.sales import envelope
from conformant.streaming.unmatched import UnmatchedLines
from tests.feeds_builder import SCHEMAS

DAY = dt.datetime(2024, 1, 1)


def _batch(spark, orders=(), lines=()):
    """Orders as (id, day of landing), lines as (order id, record number, day of landing)."""
    order_rows = [(i, 1, None, None, None, None, None, DAY + dt.timedelta(days=d)) for i, d in orders]
    line_rows = [(o, "P00001", 1, "1", None, n, DAY + dt.timedelta(days=d)) for o, n, d in lines]
    o = spark.createDataFrame(order_rows, SCHEMAS["orders", "ES"])
    return envelope(orders_frame(o, ES), order_items_frame(spark.createDataFrame(line_rows, SCHEMAS["order_items", "ES"]), ES))


def test_a_line_is_reported_once_after_its_time(spark, tmp_path):
    watch = UnmatchedLines(spark, str(tmp_path))
    reported = lambda handler: sorted(r.record_no for r in handler.report(spark).collect())
    # lines are read before their orders; they are due seven days after day 3
    watch(_batch(spark, lines=[(1, 1, 3), (2, 2, 3), (3, 3, 3), (4, 4, 3), (None, 5, 3), (6, 6, 5), (3, 3, 3)]), 0)
    watch(_batch(spark, orders=[(1, 0), (2, 10), (3, 11), (4, 11), (4, 9)]), 1)
    assert reported(watch) == [3, 5]  # the order of line 6 may still come
    watch(_batch(spark, orders=[(1, 0), (2, 10), (3, 11), (4, 11), (4, 9)]), 1)  # replayed after a stop
    restarted = UnmatchedLines(spark, str(tmp_path))
    assert reported(restarted) == [3, 5]
    restarted(_batch(spark, orders=[(3, 12)]), 2)
    assert reported(restarted) == [3, 5, 6]
    row = restarted.read(spark).where("record_no = 6").first()
    assert row.due_at == DAY + dt.timedelta(days=12) and row.source_system == "ES"
