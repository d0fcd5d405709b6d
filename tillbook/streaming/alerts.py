"""Streaming alerts for outlier line amounts, using the last full refresh as the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tillbook.operators.anomalies import DEVIATIONS, get_amount_baseline, amount_stats
from tillbook.operators.cleaning import (
    distinct_sales,
    with_line_amount,
    get_valid_lines,
)
from tillbook.plans.increments import append_new_lines, find_new_lines
from tillbook.schema import CLEAN_FIELDS, CLEAN_SCHEMA
from tillbook.sources.store import BY_INVOICE_YEAR, Store
from tillbook.sources.tables import Table
from tillbook.streaming.job import StreamJob, read_line_stream

_ALERT_SCHEMA = StructType([*CLEAN_SCHEMA, StructField("z_score", DoubleType())])


def alerts(store: Store) -> Table:
    """Return the table of lines flagged as outliers, with their ``z_score``."""
    return store.table(
        "alerts/lines", schema=_ALERT_SCHEMA, partitioning=BY_INVOICE_YEAR
    )


def _get_or_compute_stats(store: Store, version: int) -> DataFrame:
    """Return amount statistics for a version of the clean table, cached across restarts."""
    table = store.table("alerts/bounds")
    snapshot = table.snapshot()
    if not snapshot.version or snapshot.source_version != version:
        table.replace(
            amount_stats(store.clean.read(version=version)), source_version=version
        )
    return table.read()


def live_anomaly_alerts(
    landing: str, store: Store, deviations: float = DEVIATIONS
) -> StreamJob:
    """Build a job that appends each outlier to ``alerts`` once, unless it is in the baseline.

    The baseline is the last full refresh, so incoming lines and later appends do not shift the
    thresholds. The outlier filter runs first, so only outliers are shuffled or looked up.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_version = store.clean.snapshot().replaced_in
        baseline = get_amount_baseline(_get_or_compute_stats(store, refresh_version))
        outliers_df = distinct_sales(
            baseline.outliers(with_line_amount(batch_df), deviations)
        )
        new_df = find_new_lines(outliers_df, store.clean, refresh_version)
        append_new_lines(
            new_df.select(*CLEAN_FIELDS, baseline.z_score().alias("z_score")),
            alerts(store),
        )

    source_df = get_valid_lines(read_line_stream(store.spark, landing))
    return StreamJob(source_df, process_batch, store.checkpoint("live_anomaly_alerts"))
