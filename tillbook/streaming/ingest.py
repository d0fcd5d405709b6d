"""Streaming ingestion into the clean table. Lines are deduplicated however late they arrive."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators.cleaning import to_sales_schema, get_valid_lines
from tillbook.plans.increments import append_to_clean_table
from tillbook.plans.loading import split_valid_and_rejected
from tillbook.plans.refresh import republish
from tillbook.sources.csv_exports import parse_exports
from tillbook.sources.csv_files import read_documents
from tillbook.sources.store import Store
from tillbook.streaming.job import (
    StreamJob,
    list_batch_files,
    read_file_stream,
    read_line_stream,
    nothing,
    get_small_file_settings,
)


def ingest_lines(
    landing: str,
    store: Store,
    job_name: str,
    after_batch: Callable[[], object] = nothing,
) -> StreamJob:
    """Build a job that appends new valid lines to the clean table, then calls ``after_batch``.

    Each job name has its own checkpoint. Jobs that share a store must run one at a time.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_to_clean_table(to_sales_schema(batch_df), store)
        after_batch()

    source_df = get_valid_lines(read_line_stream(store.spark, landing))
    return StreamJob(source_df, process_batch, store.checkpoint(job_name))


def with_publishing(job: StreamJob, store: Store) -> StreamJob:
    """Return a copy of ``job`` that republishes the full summary after a run changes the data.

    Nine sections come from incrementally updated running totals. Association rules and outliers
    depend on the full dataset, so they rescan three columns of the clean table.
    """
    return replace(job, finish=partial(republish, store, keep_totals=True))


def incremental_refresh(landing: str, store: Store) -> StreamJob:
    """Build the hourly job that appends new lines to the clean table and publishes the summary."""
    return with_publishing(ingest_lines(landing, store, "incremental_refresh"), store)


def watch_csv_folder(folder: str, store: Store) -> StreamJob:
    """Build a job that appends new valid lines from CSV exports and quarantines rejected input."""
    quarantine = store.quarantine("exports")
    checkpoint = store.checkpoint("csv_folder")

    def process_batch(_batch_df: DataFrame, batch_id: int) -> None:
        documents = read_documents(
            store.spark, list_batch_files(store.spark, checkpoint, batch_id)
        )
        raw_df, rejected_df = split_valid_and_rejected(
            parse_exports(documents), "source_file"
        )
        # Only the last batch can be replayed, so checking the latest commit keeps this idempotent.
        if quarantine.snapshot().source_version != batch_id + 1:
            quarantine.append(rejected_df, source_version=batch_id + 1)
        append_to_clean_table(to_sales_schema(get_valid_lines(raw_df)), store)

    settings = get_small_file_settings(store.spark, folder)
    return StreamJob(
        read_file_stream(store.spark, folder),
        process_batch,
        checkpoint,
        settings=settings,
    )
