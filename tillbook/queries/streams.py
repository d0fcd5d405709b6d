"""Queries that replay stored tables through streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import to_report_types, union_all
from tillbook.plans.dashboard import get_summary_entries
from tillbook.plans.refresh import publish_summary, republish
from tillbook.plans.revisions import merge_revisions
from tillbook.queries.baskets import RULE_COLUMNS_SQL, with_rules_sql
from tillbook.queries.customers import RFM_SEGMENTS_SQL
from tillbook.queries.inputs import (
    LINE_FIELDS_SQL,
    RAW_AND_LANDING_SQL,
    REPORTED_LINE_SQL,
    WITH_SALES,
    read_archived_exports,
    clean_sql,
    landing_lines,
    create_temp_store,
    read_raw_lines,
    read_table,
    create_store_with_history,
    typed_sql,
)
from tillbook.queries.merges import MERGE_INVOICE_REVISIONS_SQL, WITH_ADDED
from tillbook.queries.publishing import SUMMARY_ENTRIES_SQL
from tillbook.schema import CLEAN_FIELDS
from tillbook.sources.store import Store
from tillbook.streaming import alerts, figures, ingest, pair_rules
from tillbook.streaming.replay import (
    JobFactory,
    arrival_order,
    replay_exports,
    replay_lines,
)


def _replay_history(spark: SparkSession, data_dir: str, job: JobFactory) -> Store:
    store = create_temp_store(spark)
    replay_lines(
        read_table(spark, data_dir, "raw_invoice_lines"), F.col("record_id"), job, store
    )
    return store


def _replay_deliveries(store: Store, data_dir: str, job: JobFactory) -> Store:
    replay_lines(landing_lines(store.spark, data_dir), arrival_order(), job, store)
    return store


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries into the clean table, republish per batch, and return the final summary."""
    store = create_store_with_history(spark, data_dir)
    _replay_deliveries(store, data_dir, ingest.incremental_refresh)
    return get_summary_entries(store.summaries.open())


INCREMENTAL_REFRESH_SQL = SUMMARY_ENTRIES_SQL.replace(
    "raw_invoice_lines", RAW_AND_LANDING_SQL
)


def _compute_run_metrics(run_no: int, store: Store) -> DataFrame:
    total = store.summaries.open().section("overall_summary").select("total_revenue")
    return store.clean.read().agg(
        F.lit(run_no).alias("run_no"),
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        total.scalar().alias("total_revenue"),
    )


def refresh_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics after each full refresh, revision merge and streaming run on one store."""
    store = create_temp_store(spark)
    history = read_raw_lines(spark, data_dir)
    deliveries = landing_lines(spark, data_dir)

    def merge_and_republish(revisions: DataFrame, store: Store) -> None:
        merge_revisions(revisions, store)
        republish(store)

    def run_incremental_refresh(lines: DataFrame, store: Store) -> None:
        replay_lines(lines, F.lit(0), ingest.incremental_refresh, store, batches=1)

    runs = [
        (publish_summary, history),
        (merge_and_republish, read_table(spark, data_dir, "invoice_revisions")),
        (run_incremental_refresh, deliveries),
        (publish_summary, deliveries),
        (run_incremental_refresh, history),
    ]
    run_metrics = []
    for run_no, (job, lines) in enumerate(runs, 1):
        job(lines, store)
        run_metrics.append(_compute_run_metrics(run_no, store))
    return to_report_types(union_all(run_metrics))


REFRESH_AFTER_REVISIONS_SQL = f"""{WITH_ADDED},
revised AS (
    SELECT invoice_no, total_amount::DECIMAL(38, 4) AS total_amount
    FROM ({MERGE_INVOICE_REVISIONS_SQL})),
seen(runs, invoice_no, total_amount) AS (
    SELECT [1], invoice_no, total_amount FROM sales
    UNION ALL SELECT if(EXISTS (FROM landing_lines), [2, 3], [2, 3, 4, 5]), * FROM revised
    UNION ALL SELECT [3], invoice_no, total_amount
        FROM added ANTI JOIN invoice_revisions USING (invoice_no)
    UNION ALL SELECT [4], invoice_no, total_amount FROM {clean_sql("landing_lines")}
    UNION ALL SELECT [5], invoice_no, total_amount FROM merged WHERE EXISTS (FROM landing_lines)
    UNION ALL SELECT [1, 2, 3, 4, 5], NULL, 0)
SELECT run_no, count(invoice_no) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
    sum(total_amount)::DOUBLE AS total_revenue
FROM (SELECT unnest(runs)::BIGINT AS run_no, * FROM seen) GROUP BY run_no"""


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive in a watched folder and return the clean table."""
    store = create_temp_store(spark)
    replay_exports(
        read_archived_exports(spark, data_dir), ingest.watch_csv_folder, store
    )
    return to_report_types(store.clean.read(), *CLEAN_FIELDS)


def live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return revenue overall and by product, month, country and customer."""
    store = _replay_history(spark, data_dir, figures.live_revenue)
    return to_report_types(figures.read_current_revenue(store))


LIVE_REVENUE_SQL = f"""{WITH_SALES}
SELECT CASE grouping(description, label, country, customer_id) WHEN 7 THEN 'product'
        WHEN 11 THEN 'month' WHEN 13 THEN 'country' WHEN 14 THEN 'customer' ELSE 'total' END
        AS breakdown,
    coalesce(description, label, country, customer_id::VARCHAR) AS group_key,
    coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
    TRY_CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS label FROM sales)
GROUP BY GROUPING SETS ((), (description), (label), (country), (customer_id))"""


def live_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return each customer's final RFM metrics and segment."""
    store = _replay_history(spark, data_dir, figures.live_rfm_segments)
    return to_report_types(figures.read_current_segments(store))


LIVE_RFM_SEGMENTS_SQL = RFM_SEGMENTS_SQL


def live_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return the final pairwise association rules."""
    store = _replay_history(spark, data_dir, pair_rules.live_pair_rules)
    return pair_rules.PairCounts(store).rules()


LIVE_PAIR_RULES_SQL = f"""{with_rules_sql()}
SELECT {RULE_COLUMNS_SQL} FROM rules WHERE len(if_items) = 1"""


def live_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries and return alerts for lines outside the historical outlier bounds."""
    store = create_store_with_history(spark, data_dir)
    _replay_deliveries(store, data_dir, alerts.live_anomaly_alerts)
    return to_report_types(alerts.alerts(store).read())


LIVE_ANOMALY_ALERTS_SQL = f"""{WITH_ADDED}
SELECT * FROM (
    SELECT {REPORTED_LINE_SQL}, (total_amount - (SELECT avg(total_amount) FROM sales))
        / (SELECT nullif(stddev_samp(total_amount), 0) FROM sales) AS z_score
    FROM added)
WHERE abs(z_score) > 3.0000000001"""


def live_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by event-time hour and country, excluding lines over 48 hours late."""
    store = _replay_deliveries(
        create_temp_store(spark), data_dir, figures.live_hourly_revenue
    )
    return to_report_types(figures.hourly_totals(store).read())


LIVE_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', invoice_ts) AS hour_start, country, sum(total_amount)::DOUBLE AS revenue,
    count(*) AS line_count
FROM (SELECT DISTINCT {LINE_FIELDS_SQL}, total_amount FROM {typed_sql("landing_lines")}
      WHERE usable AND arrived_at <= invoice_ts + INTERVAL 48 HOURS)
GROUP BY ALL"""
