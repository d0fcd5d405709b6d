"""Anomaly detection queries for sales lines, invoices and daily revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import anomalies
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import (
    LINE_FIELDS_SQL,
    REPORTED_LINE_SQL,
    WITH_SALES,
    sales,
)
from tillbook.scratch import stage

_WITH_OUTLIERS = f"""{WITH_SALES},
outliers AS (
    SELECT *, abs(total_amount - avg(total_amount) OVER ()) AS distance FROM sales
    QUALIFY distance > 3.0000000001 * nullif(stddev_samp(total_amount) OVER (), 0))"""


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and resulting outlier bounds of line amounts."""
    return anomalies.amount_stats(sales(spark, data_dir))


AMOUNT_STATS_SQL = f"""{WITH_SALES}
SELECT count(*) AS line_count, avg(total_amount)::DOUBLE AS mean_amount,
    stddev_samp(total_amount) AS stddev_amount, mean_amount - 3 * stddev_amount AS lower_bound,
    mean_amount + 3 * stddev_amount AS upper_bound
FROM sales"""


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose amount is more than three standard deviations from the mean."""
    return to_report_types(anomalies.amount_anomalies(stage(sales(spark, data_dir))))


AMOUNT_ANOMALIES_SQL = f"{_WITH_OUTLIERS} SELECT {REPORTED_LINE_SQL} FROM outliers"


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most extreme outlier lines."""
    return to_report_types(anomalies.top_anomalies(stage(sales(spark, data_dir))))


TOP_ANOMALIES_SQL = f"""{_WITH_OUTLIERS}
SELECT row_number() OVER (ORDER BY distance DESC, {LINE_FIELDS_SQL}) AS position,
    {REPORTED_LINE_SQL}
FROM outliers QUALIFY position <= 10"""


def product_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product outliers in line amount, which a global threshold can miss."""
    return to_report_types(
        anomalies.product_amount_anomalies(stage(sales(spark, data_dir)))
    )


PRODUCT_AMOUNT_ANOMALIES_SQL = f"""{WITH_SALES}
SELECT {REPORTED_LINE_SQL}, mean_amount, stddev_amount,
    (total_amount - mean_amount) / stddev_amount AS z_score
FROM (SELECT *, (avg(total_amount) OVER product)::DOUBLE AS mean_amount,
          stddev_samp(total_amount) OVER product AS stddev_amount
      FROM sales WINDOW product AS (PARTITION BY description)
      QUALIFY min(total_amount) OVER product < max(total_amount) OVER product)
WHERE abs(z_score) > 3.0000000001"""


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced far from their product's modal price, with the revenue impact."""
    return to_report_types(anomalies.price_anomalies(stage(sales(spark, data_dir))))


PRICE_ANOMALIES_SQL = f"""{WITH_SALES},
usual AS (
    SELECT stock_code AS code, year(invoice_ts) AS price_year, unit_price AS price
    FROM sales WHERE unit_price > 0 GROUP BY 1, 2, 3 HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY code, price_year ORDER BY count(*) DESC, price) = 1)
SELECT {REPORTED_LINE_SQL}, price::DOUBLE AS usual_price,
    ((unit_price - price) * quantity)::DOUBLE AS overcharge
FROM sales JOIN usual ON stock_code = code AND year(invoice_ts) = price_year
WHERE unit_price > 5 * price OR 5 * unit_price < price"""


def customer_invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose total is an outlier relative to the customer's earlier invoices."""
    return to_report_types(anomalies.customer_invoice_anomalies(sales(spark, data_dir)))


CUSTOMER_INVOICE_ANOMALIES_SQL = f"""{WITH_SALES}
SELECT customer_id, invoice_no, invoice_ts, total::DOUBLE AS invoice_total,
    count(*) OVER past AS past_count,
    (total - avg(total) OVER past) / nullif(stddev_samp(total) OVER past, 0) AS z_score
FROM (SELECT customer_id, invoice_no, min(invoice_ts) AS invoice_ts, sum(total_amount) AS total
      FROM sales GROUP BY ALL)
WINDOW past AS (PARTITION BY customer_id ORDER BY invoice_ts
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY past_count >= 10 AND min(total) OVER past < max(total) OVER past
    AND abs(z_score) > 3.0000000001"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a country's revenue is an outlier against its trailing four-week baseline."""
    return to_report_types(
        anomalies.detect_daily_revenue_anomalies(sales(spark, data_dir))
    )


DAILY_REVENUE_ANOMALIES_SQL = f"""{WITH_SALES}
SELECT country, sale_date, total::DOUBLE AS revenue, count(*) OVER past AS baseline_days,
    (total - avg(total) OVER past) / nullif(stddev_samp(total) OVER past, 0) AS z_score
FROM (SELECT country, invoice_ts::DATE AS sale_date, sum(total_amount) AS total
      FROM sales GROUP BY ALL)
WINDOW past AS (PARTITION BY country ORDER BY sale_date
                RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 7 AND min(total) OVER past < max(total) OVER past
    AND abs(z_score) > 3.0000000001"""


def iterated_anomaly_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat outlier detection until large outliers no longer mask smaller ones."""
    return anomalies.compute_iterative_anomaly_bounds(sales(spark, data_dir))


_FLAGGED_AMOUNTS_SQL = """amount, avg(amount) OVER () AS mean, stddev_samp(amount) OVER () AS deviation,
    coalesce(abs(amount - mean) > 3.0000000001 * deviation
             AND min(amount) OVER () < max(amount) OVER (), false) AS removed"""

ITERATED_ANOMALY_BOUNDS_SQL = f"""{WITH_SALES},
passes AS (
    SELECT 1::BIGINT AS round_no, {_FLAGGED_AMOUNTS_SQL} FROM (SELECT total_amount AS amount FROM sales)
    UNION ALL
    SELECT round_no + 1, {_FLAGGED_AMOUNTS_SQL}
    FROM (SELECT round_no, amount FROM passes QUALIFY bool_or(removed) OVER () AND NOT removed))
SELECT round_no, count(*) AS line_count, max(mean)::DOUBLE AS mean_amount,
    max(deviation) AS stddev_amount, count(*) FILTER (removed) AS removed_count
FROM passes GROUP BY round_no"""
