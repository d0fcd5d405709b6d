"""Queries that publish the summary from each input source and serve it to a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import to_report_types
from tillbook.plans import dashboard, refresh
from tillbook.queries.anomalies import TOP_ANOMALIES_SQL
from tillbook.queries.baskets import TOP_RULES_SQL
from tillbook.queries.customers import SEGMENT_COUNTS_SQL, TOP_CUSTOMERS_SQL, WITH_RFM
from tillbook.queries.forecasts import REVENUE_FORECAST_SQL
from tillbook.queries.inputs import (
    restore_exports,
    read_feed_responses,
    create_temp_store,
    read_raw_lines,
)
from tillbook.queries.products import TOP_PRODUCTS_SQL, WITH_PRODUCTS
from tillbook.queries.revenue import (
    COUNTRY_REVENUE_SQL,
    MONTHLY_REVENUE_SQL,
    TOTAL_REVENUE_SQL,
    WITH_MONTHS,
)
from tillbook.sources.store import Store


def _create_published_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_temp_store(spark)
    refresh.publish_summary(read_raw_lines(spark, data_dir), store)
    return store


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table, publish all 11 sections as one summary, and return its entries."""
    return dashboard.get_summary_entries(
        _create_published_store(spark, data_dir).summaries.open()
    )


SUMMARY_ENTRIES_SQL = f"""
SELECT 'overall_summary' AS section, 1::BIGINT AS position, NULL::VARCHAR AS label,
    total_revenue AS value FROM ({TOTAL_REVENUE_SQL})
UNION ALL SELECT 'top_products', position, description, total_revenue FROM ({TOP_PRODUCTS_SQL})
UNION ALL ({WITH_PRODUCTS}
    SELECT 'all_products', position, description, amount FROM products WHERE position <= 100)
UNION ALL SELECT 'monthly_trend', time_index::BIGINT, label, monthly_revenue
    FROM ({MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'customer_frequency', position, customer_id::VARCHAR, purchase_count
    FROM ({TOP_CUSTOMERS_SQL})
UNION ALL ({WITH_RFM}
    SELECT 'rfm_analysis', spend_rank, customer_id::VARCHAR, monetary FROM rfm
    WHERE spend_rank <= 100)
UNION ALL SELECT 'customer_segments', row_number() OVER (ORDER BY segment), segment, customer_count
    FROM ({SEGMENT_COUNTS_SQL})
UNION ALL SELECT 'geo_distribution', position, country, revenue FROM ({COUNTRY_REVENUE_SQL})
UNION ALL SELECT 'market_basket', position, if_items || ' => ' || then_item, confidence
    FROM ({TOP_RULES_SQL})
UNION ALL SELECT 'forecast', step, label, forecast_revenue FROM ({REVENUE_FORECAST_SQL})
UNION ALL SELECT 'anomalies', position, invoice_no, total_amount FROM ({TOP_ANOMALIES_SQL})"""

PUBLISH_SUMMARY_SQL = f"""
SELECT * FROM ({SUMMARY_ENTRIES_SQL}) WHERE EXISTS (SELECT * FROM raw_invoice_lines)"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV exports and return the summary entries."""
    store = create_temp_store(spark)
    refresh.run_full_refresh(restore_exports(spark, data_dir), store)
    return dashboard.get_summary_entries(store.summaries.open())


def feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the feed responses and return the summary entries."""
    store = create_temp_store(spark)
    refresh.run_feed_refresh(read_feed_responses(spark, data_dir), store)
    return dashboard.get_summary_entries(store.summaries.open())


def summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary as a single nested document for the dashboard."""
    return dashboard.export_document(_create_published_store(spark, data_dir)).read()


def read_monthly_trend_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, then read its monthly trend section without recomputing it."""
    return to_report_types(
        _create_published_store(spark, data_dir)
        .summaries.open()
        .section("monthly_trend")
    )


READ_SUMMARY_SECTION_SQL = f"""{WITH_MONTHS}
SELECT x AS position, year, month, y::DOUBLE AS monthly_revenue FROM months"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dashboard charts as parallel JSON arrays of labels and values."""
    return dashboard.export_charts(_create_published_store(spark, data_dir)).read()


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five dashboard charts as JSON series and return their data points."""
    store = _create_published_store(spark, data_dir)
    dashboard.export_charts(store)
    return dashboard.build_chart_points(store.summaries.open())


DASHBOARD_CHARTS_SQL = f"""
SELECT chart, position,
    if(chart = 'products' AND length(label) > 20, substring(label, 1, 20) || '...', label) AS label,
    value
FROM ({SUMMARY_ENTRIES_SQL})
JOIN (VALUES ('products', 'top_products'), ('trend', 'monthly_trend'), ('forecast', 'forecast'),
          ('segments', 'customer_segments'), ('countries', 'geo_distribution')
     ) charts(chart, section) USING (section)"""
