"""Each query with a SQL statement gives the same rows in Spark and in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from conformant.plans import queries
from conformant.streaming import queries as incremental
from conformant.plans.sql import names, statement

FEEDS = [
    "categories_es", "categories_uk", "products_es", "products_uk", "customers_es", "customers_uk",
    "orders_es", "orders_uk", "order_items_es", "order_items_uk",
]


def normal(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("n", "")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    return (type(v).__name__, v)


def canonical(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} folder")
    return base


@pytest.mark.parametrize("name", names())
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    expected = con.execute(statement(name)).fetchall()
    fn = getattr(queries, name, None) or getattr(incremental, name)
    got = fn(spark, folder).collect()
    assert canonical(got) == canonical(expected)
