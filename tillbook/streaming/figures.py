"""Revenue metrics and customer segments, updated and queryable after every micro-batch."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.operators.cleaning import distinct_sales, get_valid_lines
from tillbook.operators.customers import (
    RFM_COLUMNS,
    SegmentRules,
    assign_rfm_segments,
    with_recency,
)
from tillbook.operators.frames import union_all
from tillbook.plans.increments import append_new_lines
from tillbook.plans.totals import BREAKDOWNS, CUSTOMERS, HOURS, RunningTotals
from tillbook.schema import CLEAN_SCHEMA
from tillbook.sources.store import Store, partition_by_month
from tillbook.sources.tables import Table
from tillbook.streaming.ingest import ingest_lines
from tillbook.streaming.job import StreamJob, read_line_stream

MAX_DELAY = datetime.timedelta(hours=48)


def live_revenue(landing: str, store: Store) -> StreamJob:
    """Build a job that maintains the aggregates used by ``read_current_revenue``."""
    return ingest_lines(
        landing, store, "live_revenue", RunningTotals(store, BREAKDOWNS).catch_up
    )


def read_current_revenue(store: Store) -> DataFrame:
    """Read revenue, quantity and line count by product, month, country and customer.

    The result always includes a grand total row.
    """
    metrics_df = RunningTotals(store, BREAKDOWNS).read()
    is_total = F.col("breakdown") == "total"
    sums = (
        sum_or_zero(name).alias(name)
        for name in ("revenue", "total_quantity", "line_count")
    )
    total_df = metrics_df.filter(is_total).agg(F.lit("total").alias("breakdown"), *sums)
    return union_all([metrics_df.filter(~is_total), total_df])


def live_rfm_segments(landing: str, store: Store) -> StreamJob:
    """Build a job that maintains the customer totals used by ``read_current_segments``."""
    return ingest_lines(
        landing, store, "live_segments", RunningTotals(store, CUSTOMERS).catch_up
    )


def read_current_segments(
    store: Store, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return the RFM metrics and segment of each customer.

    Recency is computed at read time, so it stays current without rewriting customer rows.
    """
    rfm_df = with_recency(RunningTotals(store, CUSTOMERS).read())
    return assign_rfm_segments(rfm_df.select(*RFM_COLUMNS), rules)


def hourly_totals(store: Store) -> RunningTotals:
    """Return running revenue and line counts by sale hour and country, excluding late data."""
    by_month = partition_by_month("invoice_ts")
    on_time_table = store.table(
        "timely_lines", schema=CLEAN_SCHEMA, partitioning=by_month
    )
    return RunningTotals(store, HOURS, on_time_table)


def late_lines(store: Store) -> Table:
    """Return the quarantine table of lines too late for the hourly totals, one row per delivery."""
    return store.quarantine("late_lines", partitioning=partition_by_month("arrived_at"))


def live_hourly_revenue(
    landing: str, store: Store, max_delay: datetime.timedelta = MAX_DELAY
) -> StreamJob:
    """Build a job that maintains ``hourly_totals`` and quarantines rows over ``max_delay`` late.

    Lateness is based on each row's own arrival time. A watermark would make the result depend on
    micro-batch boundaries, and a single future-dated row would advance it.
    """
    totals = hourly_totals(store)
    late_table = late_lines(store)
    is_late = F.coalesce(
        F.col("arrived_at") > F.col("invoice_ts") + max_delay, F.lit(False)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_lines(batch_df.filter(is_late).distinct(), late_table)
        append_new_lines(distinct_sales(batch_df.filter(~is_late)), totals.lines)
        totals.catch_up()

    source_df = get_valid_lines(read_line_stream(store.spark, landing))
    return StreamJob(source_df, process_batch, store.checkpoint("live_hourly_revenue"))
