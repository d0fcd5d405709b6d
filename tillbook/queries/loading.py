"""Ingestion and auditing of CSV exports and JSON feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import to_report_types
from tillbook.plans import loading
from tillbook.queries.inputs import (
    read_archived_exports,
    restore_exports,
    read_feed_responses,
    create_temp_store,
)
from tillbook.schema import SALE_FIELDS
from tillbook.sources.csv_exports import audit_exports
from tillbook.sources.json_feed import audit_responses


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of CSV exports into the raw table, and read that table back."""
    store = create_temp_store(spark)
    folder = restore_exports(spark, data_dir)
    loading.load_csv_exports(folder, store.raw, store.quarantine("exports"))
    file_id = F.regexp_extract("source_file", r"/(-?\d+)\.csv$", 1).cast("bigint")
    return to_report_types(store.raw.read(), file_id.alias("file_id"), *SALE_FIELDS)


def load_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved feed responses into the raw table, and read that table back."""
    store = create_temp_store(spark)
    loading.load_json_feed(
        read_feed_responses(spark, data_dir), store.raw, store.quarantine("answers")
    )
    return to_report_types(store.raw.read(), "response_id", *SALE_FIELDS)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against the declared schema, and count its loadable rows."""
    return to_report_types(
        audit_exports(
            read_archived_exports(spark, data_dir).select("file_id", "content")
        )
    )


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saved feed response for errors and malformed payloads."""
    return audit_responses(read_feed_responses(spark, data_dir))


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports and the feed into one clean table that records each sale's sources."""
    clean_table = create_temp_store(spark).clean
    exports = read_archived_exports(spark, data_dir).select("content")
    loading.combine_sources(exports, read_feed_responses(spark, data_dir), clean_table)
    return to_report_types(clean_table.read())
