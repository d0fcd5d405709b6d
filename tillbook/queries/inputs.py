"""Readers for the query input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_sales, normalize_column_names
from tillbook.operators.frames import repartition_small_scan
from tillbook.plans.refresh import rebuild_clean_table
from tillbook.schema import SALE_FIELDS
from tillbook.scratch import create_scratch_folder
from tillbook.session import SMALL_SPLIT_SETTINGS, clone_session
from tillbook.sources.archive import unpack_files
from tillbook.sources.store import Store
from tillbook.sources.tables import create_empty_dataframe


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of invoice lines in small input splits, unless the session sets a split size.

    Cleaning shuffles a large table into over 200 partitions, so each task buffers its whole input.
    Split size is resolved at job start by the session that opened the files. A cloned session opens
    them, and the union rebinds the DataFrame to ``spark`` without changing that session's config.
    """
    lines = read_table(clone_session(spark, SMALL_SPLIT_SETTINGS), data_dir, name)
    return create_empty_dataframe(spark, lines.schema).union(lines)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_invoice_lines``: the ``record_id`` and sale fields of every ingested record."""
    raw_lines = normalize_column_names(read_lines(spark, data_dir, "raw_invoice_lines"))
    # Partition by the fields that need no parsing. This co-locates duplicates, so deduplication
    # needs no second shuffle, and avoids skew from even the largest invoice.
    return repartition_small_scan(
        raw_lines, "invoice_no", "stock_code", "description", "quantity", "customer_id"
    )


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_lines``: newly delivered lines, with ``delivery_id`` and ``arrived_at``."""
    return read_lines(spark, data_dir, "landing_lines")


def read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved ``feed_responses``, with ``response_id``, ``http_status`` and ``body``."""
    return repartition_small_scan(
        read_table(spark, data_dir, "feed_responses"), "response_id"
    )


def read_archived_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_exports``: one file per row, with ``file_id``, ``arrived_at`` and ``content``."""
    return repartition_small_scan(read_table(spark, data_dir, "csv_exports"), "file_id")


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports to a new folder as ``<file_id>.csv``, and return its path."""
    folder = create_scratch_folder(spark, "exports")
    file_name = F.format_string("%d.csv", "file_id")
    unpack_files(
        read_archived_exports(spark, data_dir), file_name, F.col("content"), folder
    )
    return folder


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw invoice lines."""
    return clean_sales(read_raw_lines(spark, data_dir))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store that lasts until the application ends."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_store_with_history(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store and populate its clean table with the cleaned raw lines."""
    store = create_temp_store(spark)
    rebuild_clean_table(read_raw_lines(spark, data_dir), store)
    return store


SALE_FIELDS_SQL = ", ".join(SALE_FIELDS)
LINE_FIELDS_SQL = SALE_FIELDS_SQL.replace("invoice_date", "invoice_ts")
RAW_AND_LANDING_SQL = f"""(
    SELECT {SALE_FIELDS_SQL} FROM raw_invoice_lines
    UNION ALL SELECT {SALE_FIELDS_SQL} FROM landing_lines)"""
REPORTED_LINE_SQL = """invoice_no, stock_code, description, quantity, invoice_ts,
    unit_price::DOUBLE AS unit_price, customer_id, country, total_amount::DOUBLE AS total_amount"""


def typed_sql(table: str) -> str:
    """Build SQL for all raw rows with decimal prices, parsed timestamps and two validity flags."""
    return rf"""(
    SELECT *, quantity::DECIMAL(20, 0) * unit_price AS total_amount,
        CASE WHEN regexp_full_match(invoice_date, '\d\d\d\d-\d\d-\d\d \d\d:\d\d')
              AND invoice_date NOT LIKE '0000%'
             THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M') END AS invoice_ts,
        invoice_no IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
            AND unit_price IS NOT NULL AND invoice_date IS NOT NULL AS complete,
        complete AND invoice_ts IS NOT NULL AS usable
    FROM (SELECT * REPLACE (TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 4)) AS unit_price)
          FROM {table}))"""


def clean_sql(table: str) -> str:
    """Build SQL for the valid, deduplicated lines of a raw table."""
    return f"(SELECT DISTINCT {LINE_FIELDS_SQL}, total_amount FROM {typed_sql(table)} WHERE usable)"


def rounded_sql(amount: str) -> str:
    """Build SQL to round a decimal amount to two places, half to even, before casting to double."""
    return f"""(CASE WHEN abs({amount}) % 0.02 = 0.005 THEN {amount} - sign({amount}) * 0.005
        ELSE round({amount}, 2) END)::DOUBLE"""


WITH_SALES = f"WITH RECURSIVE sales AS MATERIALIZED {clean_sql('raw_invoice_lines')}"
