"""Forecasts of how much of each product will be ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.operators.dimensions import latest_rows
from conformant.plans.order_insights import ORDER_VERSION
from conformant.plans.silver import SilverLayer

YEAR_WEEKS = 52
LEAST_WEEKS = 8  # a newer product's first sales are spread over so many weeks
#: Units a week at the yearly mean that count as seen in every season, so that a few orders don't make one.
STEADY_UNITS = 20


def weekly_units(silver: SilverLayer, before: dt.date) -> DataFrame:
    """Units ordered of each product, by how many weeks their week lies before a Monday (1 for the last one).

    An order counts in the week in which its latest version says it was placed.
    """
    orders = latest_rows(silver.orders, "global_order_id", "loaded_at", ORDER_VERSION)
    placed = orders.where(F.col("order_date") < F.lit(before).cast("timestamp_ntz")).select(
        F.col("global_order_id").alias("order_id"), F.ceil(F.datediff(F.lit(before), "order_date") / 7).cast("int").alias("weeks_ago")
    )
    sold = silver.lines.where(F.col("product_code").isNotNull() & (F.col("quantity") > 0)).select("order_id", "product_code", "quantity")
    return sold.join(placed, "order_id").groupBy("product_code", "weeks_ago").agg(F.sum("quantity").alias("units"))


def seasonal_factors(units: DataFrame, weeks: int, years: int) -> DataFrame:
    """How the next ``weeks`` compared in earlier years with the mean week of the year before them: ``ahead`` (from 0) and ``factor``.

    All products count together, because one alone sells too few units to show a season.
    """
    # year 0 is the last 52 weeks; the weeks ahead have their counterparts at the beginning of each year
    year, ahead = F.floor((F.col("weeks_ago") - 1) / YEAR_WEEKS), F.pmod(-F.col("weeks_ago"), F.lit(YEAR_WEEKS))
    totals = units.where(F.col("weeks_ago") <= (years + 1) * YEAR_WEEKS).groupBy(year.alias("year"), ahead.alias("ahead")).agg(F.sum("units").alias("units"))
    usual = totals.groupBy((F.col("year") - 1).alias("year")).agg(F.avg("units").alias("usual"))
    seen = totals.where(F.col("ahead") < weeks).join(usual, "year")
    return seen.groupBy("ahead").agg(((F.sum("units") + STEADY_UNITS) / (F.sum("usual") + STEADY_UNITS)).alias("factor"))


def weekly_demand_forecast(silver: SilverLayer, start: dt.date, weeks: int = 8, years: int = 2) -> DataFrame:
    """Units of each product that will be ordered in each of the ``weeks`` from ``start``, a Monday.

    A product's mean week of the last year is multiplied by what the season did to all sales in up to ``years`` earlier years. Without
    earlier years there is no season. Products that sold before, but not in the last year, get 0. Orders placed from ``start`` on have no influence.
    """
    if start.weekday():
        raise ValueError(f"{start} is not a Monday")
    units = weekly_units(silver, start)
    known = F.greatest(F.least(F.max("weeks_ago"), F.lit(YEAR_WEEKS)), F.lit(LEAST_WEEKS))
    recent = F.coalesce(F.sum(F.when(F.col("weeks_ago") <= YEAR_WEEKS, F.col("units"))), F.lit(0))
    usual = units.groupBy("product_code").agg((recent / known).alias("usual"))
    wanted = usual.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    factors = F.broadcast(seasonal_factors(units, weeks, years))  # one row for each week ahead
    return wanted.join(factors, "ahead", "left").select(
        "product_code",
        F.date_add(F.lit(start), (7 * F.col("ahead")).cast("int")).alias("week_start"),
        (F.col("usual") * F.coalesce("factor", F.lit(1.0))).cast("double").alias("forecast_units"),
    )
