"""Named warehouse queries, each a function of (spark, feed folder) returning a DataFrame.

The feed folder holds the ten raw shop feeds as ``<entity>_<shop>.parquet``.
Every query plans over the whole feeds; nothing is sampled or capped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from conformant.plans import analytics, audits, demand, erasure, identities, label_suggestions, order_insights, profiles, quarantine, reports
from conformant.plans.feeds import RetailFeeds
from conformant.plans.gold import GoldLayer
from conformant.plans.gold_audit import audit_gold_tables
from conformant.plans.jobs import publish_warehouse, run_gold_build, run_silver_build, write_silver_tables
from conformant.plans.silver import SilverLayer
from conformant.session import work_dir
from conformant.sources.releases import Releases


def open_feeds(spark: SparkSession, feed_dir: str) -> RetailFeeds:
    return RetailFeeds(spark, feed_dir)


def open_silver(spark: SparkSession, feed_dir: str) -> SilverLayer:
    return SilverLayer(open_feeds(spark, feed_dir))


def open_gold(spark: SparkSession, feed_dir: str) -> GoldLayer:
    return GoldLayer(open_silver(spark, feed_dir))


# Silver tables


def silver_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_silver(spark, feed_dir).categories


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_silver(spark, feed_dir).products


def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_silver(spark, feed_dir).customers


def silver_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_silver(spark, feed_dir).orders


def silver_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_silver(spark, feed_dir).order_items


# Gold tables


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_customer


def dim_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_category


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_product


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_date


def dim_geo(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_geo


def dim_shipping_method(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_shipping_method


def dim_payment_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_payment_type


def dim_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).dim_order_status


def customer_enriched(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).customer_enriched


def product_category_bridge(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).product_category_bridge


def fact_order_item(spark: SparkSession, feed_dir: str) -> DataFrame:
    return open_gold(spark, feed_dir).fact_order_item


# Silver reports


def report_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.row_counts(open_silver(spark, feed_dir))


def report_duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.duplicate_keys(open_silver(spark, feed_dir))


def report_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.orphans(open_silver(spark, feed_dir))


def report_date_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.date_violations(open_silver(spark, feed_dir))


def report_bad_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.bad_prices(open_silver(spark, feed_dir))


def report_bad_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.bad_lines(open_silver(spark, feed_dir))


def report_monthly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.monthly_sales(open_silver(spark, feed_dir))


def report_lead_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.lead_time(open_silver(spark, feed_dir))


def report_price_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.price_rank(open_silver(spark, feed_dir))


def silver_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.silver_audit(open_silver(spark, feed_dir))


# Feed and Silver audits


def required_columns_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.required_columns(open_feeds(spark, feed_dir))


def invalid_code_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.invalid_codes(open_feeds(spark, feed_dir))


def invalid_gov_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.invalid_gov_ids(open_feeds(spark, feed_dir))


def duplicate_source_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.duplicate_source_keys(open_feeds(spark, feed_dir))


def feed_rule_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = open_feeds(spark, feed_dir)
    return audits.feed_rule_violations(feeds, SilverLayer(feeds))


def ship_delay_warnings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.ship_delay_warnings(open_silver(spark, feed_dir))


def order_after_ship(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.order_after_ship(open_silver(spark, feed_dir))


def orphan_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.orphan_order_lines(open_silver(spark, feed_dir))


def lines_unknown_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.lines_unknown_product(open_silver(spark, feed_dir))


def geo_region_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.geo_region_conflicts(open_silver(spark, feed_dir))


def products_with_two_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.products_with_two_categories(open_silver(spark, feed_dir))


def unmapped_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.unmapped_labels(open_silver(spark, feed_dir))


def global_id_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.global_id_map(open_feeds(spark, feed_dir))


def global_id_collisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.global_id_collisions(open_feeds(spark, feed_dir))


def parse_feed_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.parse_feed_dates(open_feeds(spark, feed_dir))


def parse_feed_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.parse_feed_prices(open_feeds(spark, feed_dir))


def shipping_label_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.shipping_label_codes(open_feeds(spark, feed_dir))


# Analytics


def top_products_by_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.top_products_by_revenue(open_gold(spark, feed_dir))


def customer_order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.customer_order_summary(open_silver(spark, feed_dir))


def sla_breaches_by_method(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.sla_breaches_by_method(open_silver(spark, feed_dir))


def return_rate_by_source_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.return_rate_by_source_month(open_gold(spark, feed_dir))


def sales_by_category_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.sales_by_category_month(open_gold(spark, feed_dir))


def daily_sales_by_source(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.daily_sales_by_source(open_gold(spark, feed_dir))


def payment_mix_by_source(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.payment_mix_by_source(open_gold(spark, feed_dir))


def late_arrivals(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.late_arrivals(open_silver(spark, feed_dir))


def approx_distinct_customers_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(open_silver(spark, feed_dir))


def approx_lead_time_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.approx_lead_time_quantiles(open_silver(spark, feed_dir))


def order_status_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.order_status_transitions(open_silver(spark, feed_dir))


def customer_cohort_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.customer_cohort_revenue(open_silver(spark, feed_dir))


def product_price_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.product_price_drift(open_silver(spark, feed_dir))


def delivery_performance_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_insights.delivery_performance_by_region(open_silver(spark, feed_dir))


def orders_customer_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_insights.orders_customer_as_of(open_silver(spark, feed_dir))


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_insights.products_bought_together(open_silver(spark, feed_dir))


def customer_identity_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    return identities.customer_identity_groups(open_silver(spark, feed_dir))


# Batch jobs


def silver_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the raw-to-Silver job into a fresh folder under the checkpoint root; return its rule report.

    The job writes Silver only when no blocking rule fails; the report is
    returned either way.
    """
    return run_silver_build(open_feeds(spark, feed_dir), work_dir(spark, "silver"), raise_on_failure=False).report


def gold_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the Silver tables of the feeds, then run the Silver-to-Gold job on them."""
    base = work_dir(spark, "warehouse")
    write_silver_tables(open_silver(spark, feed_dir), f"{base}/silver")
    return run_gold_build(spark, f"{base}/silver", f"{base}/gold")


def gold_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the Silver and Gold tables of the feeds, then audit the Gold tables as written."""
    base = work_dir(spark, "warehouse")
    write_silver_tables(open_silver(spark, feed_dir), f"{base}/silver")
    run_gold_build(spark, f"{base}/silver", f"{base}/gold")
    return audit_gold_tables(spark, f"{base}/silver", f"{base}/gold")


def unmapped_label_suggestions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return label_suggestions.unmapped_label_suggestions(open_silver(spark, feed_dir))


def silver_build_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the build for dirty feeds into a fresh folder and return what it rejected."""
    return quarantine.run_quarantine_build(open_feeds(spark, feed_dir), work_dir(spark, "quarantine-build"))


def order_working_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_insights.order_working_days(open_silver(spark, feed_dir))


def landing_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarise every landing month of every feed, then profile all months up to each from the summaries."""
    summaries = profiles.LandingSummaries(spark, work_dir(spark, "landing-summaries"))
    summaries.add(open_feeds(spark, feed_dir))
    return summaries.profile_to_each_month()


def warehouse_releases(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the warehouse as it stood at two year ends and as it stands now, and list the tables of all releases."""
    published = Releases(spark, work_dir(spark, "warehouse-releases"))
    for release, before in enumerate((dt.date(2023, 1, 1), dt.date(2024, 1, 1), None), 1):
        publish_warehouse(published, release, open_feeds(spark, feed_dir).landed_before(before))
    return published.table_sizes()


def suspect_line_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return order_insights.suspect_line_prices(open_silver(spark, feed_dir))


def weekly_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units of each product that the busy weeks before the end of 2024 will need, as known on their first Monday."""
    return demand.weekly_demand_forecast(open_silver(spark, feed_dir), dt.date(2024, 11, 4))


def customer_data_erasure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the customer tables of the feeds, then erase the details of customers who left before 2023 from them."""
    tables = erasure.CustomerTables(open_feeds(spark, feed_dir), work_dir(spark, "customer-tables"))
    tables.build()
    tables.erase_departed(dt.date(2023, 1, 1))
    return tables.customers()
