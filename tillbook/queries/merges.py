"""Incremental updates to stored tables from deliveries and invoice revisions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_sales
from tillbook.operators.frames import to_report_types
from tillbook.plans.increments import append_to_clean_table
from tillbook.plans.revisions import merge_revisions
from tillbook.plans.totals import CUSTOMERS, MONTHS, RunningTotals, find_restated_months
from tillbook.queries.inputs import (
    LINE_FIELDS_SQL,
    REPORTED_LINE_SQL,
    WITH_SALES,
    clean_sql,
    landing_lines,
    read_table,
    create_store_with_history,
    typed_sql,
)
from tillbook.schema import CLEAN_FIELDS
from tillbook.streaming.replay import arrival_order, split_into_batches

WITH_ADDED = f"""{WITH_SALES},
added AS (SELECT * FROM {clean_sql("landing_lines")} EXCEPT SELECT * FROM sales),
merged AS (SELECT *, false AS is_new FROM sales UNION ALL SELECT *, true FROM added)"""


def merge_invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections and cancellations into the clean table in arrival order; read it back."""
    store = create_store_with_history(spark, data_dir)
    revisions = read_table(spark, data_dir, "invoice_revisions")
    for batch in split_into_batches(revisions, arrival_order(), batches=2):
        merge_revisions(batch, store)
    return to_report_types(store.clean.read(), *CLEAN_FIELDS, "revision_id")


MERGE_INVOICE_REVISIONS_SQL = f"""{WITH_SALES},
winners AS (
    SELECT * FROM invoice_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY invoice_no))
SELECT {REPORTED_LINE_SQL}, revision_id FROM (
    SELECT *, NULL AS revision_id FROM sales ANTI JOIN winners USING (invoice_no)
    UNION
    SELECT {LINE_FIELDS_SQL}, total_amount, revision_id FROM {typed_sql("winners")} WHERE usable)"""


def upsert_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into stored customer totals, and report each row's change status."""
    store = create_store_with_history(spark, data_dir)
    totals = RunningTotals(store, CUSTOMERS)
    totals.catch_up()
    baseline_version = totals.table.version
    for batch in split_into_batches(
        landing_lines(spark, data_dir), arrival_order(), batches=2
    ):
        append_to_clean_table(clean_sales(batch), store)
        totals.catch_up()
    return to_report_types(totals.changes_since(baseline_version).drop("before"))


UPSERT_CUSTOMER_TOTALS_SQL = f"""{WITH_ADDED}
SELECT customer_id, max(invoice_ts) AS last_purchase, count(*) AS frequency,
    sum(total_amount)::DOUBLE AS monetary,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'unchanged' END AS status
FROM merged GROUP BY customer_id"""


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the stored monthly totals, and report the months that changed."""
    store = create_store_with_history(spark, data_dir)
    monthly_totals = RunningTotals(store, MONTHS)
    monthly_totals.catch_up()
    baseline_version = monthly_totals.table.version
    append_to_clean_table(clean_sales(landing_lines(spark, data_dir)), store)
    monthly_totals.catch_up()
    return to_report_types(find_restated_months(monthly_totals, baseline_version))


RESTATE_LATE_MONTHS_SQL = f"""{WITH_ADDED}
SELECT year(invoice_ts) AS year, month(invoice_ts) AS month,
    count(*) FILTER (is_new) AS added_lines,
    (sum(total_amount) FILTER (NOT is_new))::DOUBLE AS revenue_before,
    sum(total_amount)::DOUBLE AS revenue_after
FROM merged GROUP BY 1, 2 HAVING bool_or(is_new)"""
