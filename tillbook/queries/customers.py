"""Customer analytics: purchase frequency, RFM segments and scores, cohorts and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import round_money
from tillbook.operators import customers, lifecycle
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import WITH_SALES, rounded_sql, sales

_SEGMENT_CASE_SQL = """CASE WHEN recency < 30 AND frequency > 10 THEN 'Champions'
    WHEN recency < 60 AND frequency > 5 THEN 'Loyal Customers'
    WHEN recency > 180 THEN 'At Risk' ELSE 'Potential Loyalists' END"""

WITH_RFM = f"""{WITH_SALES},
rfm AS (
    SELECT customer_id,
        (SELECT max(invoice_ts) FROM sales)::DATE - max(invoice_ts)::DATE AS recency,
        count(*) AS frequency, sum(total_amount) AS spend, spend::DOUBLE AS monetary,
        row_number() OVER (ORDER BY sum(total_amount) DESC, customer_id) AS spend_rank
    FROM sales GROUP BY customer_id),
segments AS (SELECT *, {_SEGMENT_CASE_SQL} AS segment FROM rfm)"""


def _load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.compute_rfm_metrics(sales(spark, data_dir))


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines and distinct invoices per customer."""
    return customers.customer_frequency(sales(spark, data_dir))


CUSTOMER_FREQUENCY_SQL = f"""{WITH_SALES}
SELECT customer_id, count(*) AS purchase_count, count(DISTINCT invoice_no) AS invoice_count
FROM sales GROUP BY customer_id"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by purchase count."""
    return customers.top_customers(customer_frequency(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id) AS position, customer_id,
    count(*) AS purchase_count
FROM sales GROUP BY customer_id QUALIFY position <= 10"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and segment."""
    return to_report_types(customers.assign_rfm_segments(_load_rfm(spark, data_dir)))


RFM_SEGMENTS_SQL = f"""{WITH_RFM}
SELECT customer_id, recency, frequency, monetary, segment FROM segments"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return customers.count_customers_by_segment(
        customers.assign_rfm_segments(_load_rfm(spark, data_dir))
    )


SEGMENT_COUNTS_SQL = f"""{WITH_RFM}
SELECT segment, count(*) AS customer_count FROM segments GROUP BY segment"""


def rfm_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by spend, with amounts rounded for the customers page."""
    listing = customers.rfm_listing(_load_rfm(spark, data_dir))
    return to_report_types(listing.withColumn("monetary", round_money("monetary")))


RFM_LISTING_SQL = f"""{WITH_RFM}
SELECT spend_rank AS position, customer_id, recency, frequency, {rounded_sql("spend")} AS monetary
FROM rfm WHERE spend_rank <= 100"""


def rfm_by_invoice_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM segments as of the last year end, using distinct invoice count as frequency."""
    return to_report_types(
        customers.assign_rfm_segments(
            customers.compute_rfm_at_last_year_end(sales(spark, data_dir))
        )
    )


RFM_BY_INVOICE_AS_OF_SQL = f"""{WITH_SALES}
SELECT *, {_SEGMENT_CASE_SQL} AS segment FROM (
    SELECT customer_id, as_of, as_of - max(invoice_ts)::DATE AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(total_amount)::DOUBLE AS monetary
    FROM (SELECT *, make_date(year(max(invoice_ts) OVER ()) - 1, 12, 31) AS as_of FROM sales)
    WHERE invoice_ts::DATE <= as_of GROUP BY customer_id, as_of)"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer quintile scores (1 to 5) for recency, frequency and monetary value."""
    return to_report_types(customers.with_rfm_scores(_load_rfm(spark, data_dir)))


RFM_SCORES_SQL = f"""{WITH_RFM}
SELECT customer_id, recency, frequency, monetary,
    1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM rfm"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions from one month end to the next."""
    return lifecycle.compute_segment_migration(sales(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""{WITH_SALES},
ends AS (SELECT max(invoice_ts) AS month_end FROM sales GROUP BY date_trunc('month', invoice_ts)),
standings AS (
    SELECT *, {_SEGMENT_CASE_SQL} AS to_segment FROM (
        SELECT month_end, customer_id, month_end::DATE - max(invoice_ts)::DATE AS recency,
            count(*) AS frequency
        FROM ends JOIN sales ON invoice_ts <= month_end GROUP BY month_end, customer_id))
SELECT strftime(month_end, '%Y-%m') AS label, from_segment, to_segment, count(*) AS customer_count
FROM (SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month_end)
          AS from_segment
      FROM standings)
GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue over time for each monthly acquisition cohort."""
    return to_report_types(lifecycle.cohort_retention(sales(spark, data_dir)))


COHORT_RETENTION_SQL = f"""{WITH_SALES},
firsts AS (
    SELECT customer_id, date_trunc('month', min(invoice_ts)) AS first_month FROM sales GROUP BY 1)
SELECT strftime(first_month, '%Y-%m') AS cohort,
    date_diff('month', first_month, invoice_ts) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(total_amount)::DOUBLE AS revenue
FROM sales JOIN (SELECT *, count(*) OVER (PARTITION BY first_month) AS cohort_size FROM firsts)
    USING (customer_id)
GROUP BY cohort, months_since, cohort_size"""


def at_risk_winback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List at-risk customers with spend, favourite product and last country for win-back offers."""
    return to_report_types(lifecycle.at_risk_winback(sales(spark, data_dir)))


AT_RISK_WINBACK_SQL = f"""{WITH_RFM}
SELECT customer_id, recency, frequency, monetary,
    (SELECT description FROM sales WHERE customer_id = c.customer_id AND description IS NOT NULL
     GROUP BY 1 ORDER BY sum(total_amount) DESC, description LIMIT 1) AS favourite_product,
    (SELECT country FROM sales WHERE customer_id = c.customer_id AND country IS NOT NULL
     ORDER BY invoice_ts DESC, country LIMIT 1) AS last_country
FROM segments c WHERE segment = 'At Risk'"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten products by revenue, with buyer count and revenue share."""
    return to_report_types(lifecycle.segment_top_products(sales(spark, data_dir)))


SEGMENT_TOP_PRODUCTS_SQL = f"""{WITH_RFM}
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY amount DESC, description NULLS LAST)
        AS position,
    description, amount::DOUBLE AS total_revenue, buyer_count,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY segment), 0)::DOUBLE AS revenue_share
FROM (SELECT segment, description, sum(total_amount) AS amount,
          count(DISTINCT customer_id) AS buyer_count
      FROM sales JOIN segments USING (customer_id) GROUP BY ALL)
QUALIFY position <= 10"""
