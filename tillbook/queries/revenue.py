"""Revenue queries: overall, by month and by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import month_label
from tillbook.operators import bridge, revenue
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import WITH_SALES, rounded_sql, sales

WITH_MONTHS = f"""{WITH_SALES},
months AS (
    SELECT year(invoice_ts) AS year, month(invoice_ts) AS month,
        strftime(min(invoice_ts), '%Y-%m') AS label,
        row_number() OVER (ORDER BY min(invoice_ts)) AS x, sum(total_amount) AS y
    FROM sales GROUP BY 1, 2)"""


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and the latest sale timestamp, the reference point for recency."""
    return to_report_types(revenue.total_revenue(sales(spark, data_dir)))


TOTAL_REVENUE_SQL = f"""{WITH_SALES}
SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue, max(invoice_ts) AS as_of
FROM sales"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with each month's label and time index."""
    months = revenue.with_month_index(revenue.monthly_revenue(sales(spark, data_dir)))
    label = month_label(F.col("year"), F.col("month")).alias("label")
    return to_report_types(
        months, "year", "month", label, "time_index", "monthly_revenue"
    )


MONTHLY_REVENUE_SQL = f"""{WITH_MONTHS}
SELECT year, month, label, x::DOUBLE AS time_index, y::DOUBLE AS monthly_revenue FROM months"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue in descending order."""
    return to_report_types(
        revenue.rank_countries(revenue.country_revenue(sales(spark, data_dir)))
    )


COUNTRY_REVENUE_SQL = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, country NULLS LAST) AS position,
    country, sum(total_amount)::DOUBLE AS revenue
FROM sales GROUP BY country"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: revenue, growth, transaction count and country count."""
    return to_report_types(revenue.headline_kpis(sales(spark, data_dir)))


HEADLINE_KPIS_SQL = f"""{WITH_MONTHS}
SELECT {rounded_sql("coalesce(sum(total_amount), 0)")} AS total_revenue,
    (SELECT 100 * (y - base)::DOUBLE / nullif(base, 0)::DOUBLE
     FROM (SELECT x, y, lag(y) OVER (ORDER BY x) AS base FROM months)
     ORDER BY x DESC LIMIT 1) AS growth_pct,
    count(DISTINCT invoice_no) AS transaction_count, count(DISTINCT country) AS country_count
FROM sales"""


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with month-over-month and year-over-year growth."""
    return to_report_types(revenue.monthly_kpis(sales(spark, data_dir)))


MONTHLY_KPIS_SQL = f"""{WITH_MONTHS},
counts AS (
    SELECT strftime(invoice_ts, '%Y-%m') AS label, count(DISTINCT invoice_no) AS transaction_count,
        count(DISTINCT customer_id) AS customer_count, count(DISTINCT country) AS country_count
    FROM sales GROUP BY 1)
SELECT m.label, m.y::DOUBLE AS revenue, (sum(m.y) OVER (ORDER BY m.x))::DOUBLE AS running_revenue,
    transaction_count, customer_count, country_count,
    100 * (m.y - previous.y)::DOUBLE / nullif(previous.y, 0)::DOUBLE AS growth_pct,
    100 * (m.y - year_ago.y)::DOUBLE / nullif(year_ago.y, 0)::DOUBLE AS yearly_growth_pct
FROM months m JOIN counts USING (label)
LEFT JOIN months previous ON previous.x = m.x - 1
LEFT JOIN months year_ago ON year_ago.year = m.year - 1 AND year_ago.month = m.month"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by country, year and month, with subtotals for drill-down."""
    return to_report_types(revenue.revenue_rollup(sales(spark, data_dir)))


REVENUE_ROLLUP_SQL = f"""{WITH_SALES}
SELECT CASE grouping(country, year, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country_year'
        WHEN 3 THEN 'country' WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total' END AS grain,
    country, year, month, sum(total_amount)::DOUBLE AS revenue,
    TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(invoice_ts) AS year, month(invoice_ts) AS month FROM sales)
GROUP BY ROLLUP (country), ROLLUP (year, month) HAVING count(*) > 0"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into volume, price, gained/lost products and returns."""
    return to_report_types(bridge.revenue_bridge(sales(spark, data_dir)))


REVENUE_BRIDGE_SQL = f"""{WITH_MONTHS},
sold AS (
    SELECT x, description, sum(quantity) AS units, sum(total_amount) AS amount,
        amount::DOUBLE / units AS price
    FROM sales JOIN months ON label = strftime(invoice_ts, '%Y-%m')
    WHERE quantity > 0 GROUP BY x, description),
effects AS (
    SELECT coalesce(now.x, base.x + 1) AS x, sum((now.units - base.units) * base.price) AS volume,
        sum((now.price - base.price) * now.units) AS prices,
        sum(now.amount) FILTER (base.x IS NULL) AS gained,
        -sum(base.amount) FILTER (now.x IS NULL) AS lost,
        coalesce(sum(now.amount), 0) - coalesce(sum(base.amount), 0) AS all_four
    FROM sold now FULL JOIN sold base
        ON now.x = base.x + 1 AND now.description IS NOT DISTINCT FROM base.description
    GROUP BY 1)
SELECT m.label, b.y::DOUBLE AS base_revenue, m.y::DOUBLE AS revenue,
    coalesce(volume, 0) AS volume_effect, coalesce(prices, 0) AS price_effect,
    coalesce(gained, 0)::DOUBLE AS gained_effect, coalesce(lost, 0)::DOUBLE AS lost_effect,
    (m.y - b.y - coalesce(all_four, 0))::DOUBLE AS returns_effect
FROM months m JOIN months b ON b.x = m.x - 1 LEFT JOIN effects ON effects.x = m.x"""
