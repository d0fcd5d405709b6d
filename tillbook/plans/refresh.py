"""Full refresh pipeline: load, clean, analyse and publish.

Each table is updated atomically, and the summary is published last. A run that fails or finds no
input leaves the published summary unchanged, and the next run needs no cleanup.
"""

from enum import StrEnum

from pyspark.sql import DataFrame

from tillbook.operators.cleaning import clean_sales
from tillbook.operators.quality import rejected_lines
from tillbook.plans.loading import load_csv_exports, load_json_feed
from tillbook.plans.summary import get_section_builders
from tillbook.plans.totals import Aggregate, RunningTotals
from tillbook.sources.store import Store
from tillbook.sources.tables import Table


class RefreshOutcome(StrEnum):
    """Outcome of a completed refresh. A failed refresh raises an exception instead."""

    PUBLISHED = "published"
    SKIPPED = "skipped"


def rebuild_clean_table(raw: DataFrame, store: Store) -> int:
    """Overwrite the clean table with cleaned ``raw`` lines, even if empty; return the row count."""
    return store.clean.replace(clean_sales(raw))


def quarantine_rejected_lines(raw: DataFrame, store: Store) -> Table:
    """Quarantine the records rejected by cleaning, with their reasons, and return the table."""
    quarantine = store.quarantine("lines")
    quarantine.replace(rejected_lines(raw))
    return quarantine


def republish(store: Store, keep_totals: bool = False) -> RefreshOutcome:
    """Publish a summary of the clean table, unless the current summary is up to date.

    With ``keep_totals``, the underlying aggregates are persisted, and later runs update them
    incrementally from the new lines.
    """
    version = store.clean.version
    if version == store.summaries.open().source_version:
        return RefreshOutcome.SKIPPED

    def refresh_totals(aggregate: Aggregate) -> DataFrame:
        totals = RunningTotals(store, aggregate)
        totals.catch_up()
        return totals.read()

    sales = store.clean.read(version=version)
    store.summaries.publish(
        get_section_builders(sales, refresh_totals if keep_totals else None), version
    )
    return RefreshOutcome.PUBLISHED


def publish_summary(raw: DataFrame, store: Store) -> RefreshOutcome:
    """Rebuild the clean table from ``raw`` and publish its summary, unless ``raw`` is empty."""
    sales = clean_sales(raw, in_place=True)
    if not store.clean.replace(sales, unless_empty=True):
        if raw.isEmpty():
            return RefreshOutcome.SKIPPED
        store.clean.replace(sales.limit(0))
    return republish(store)


def run_full_refresh(folder: str, store: Store) -> RefreshOutcome:
    """Replace all existing lines with the CSV exports in ``folder``, then clean and publish."""
    if not load_csv_exports(folder, store.raw, store.quarantine("exports")):
        return RefreshOutcome.SKIPPED
    return publish_summary(store.raw.read(), store)


def run_feed_refresh(responses: DataFrame, store: Store) -> RefreshOutcome:
    """Replace all existing lines with those in saved feed responses, then clean and publish."""
    if not load_json_feed(responses, store.raw, store.quarantine("answers")):
        return RefreshOutcome.SKIPPED
    return publish_summary(store.raw.read(), store)
