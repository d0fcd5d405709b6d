"""Individual cleaning steps, the full cleaning pipeline and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, quality
from tillbook.operators.frames import to_report_types
from tillbook.plans.refresh import quarantine_rejected_lines
from tillbook.queries.inputs import (
    LINE_FIELDS_SQL,
    REPORTED_LINE_SQL,
    SALE_FIELDS_SQL,
    WITH_SALES,
    landing_lines,
    create_temp_store,
    read_raw_lines,
    read_table,
    sales,
    create_store_with_history,
    typed_sql,
)
from tillbook.schema import SALE_FIELDS

_TYPED_RAW_SQL = typed_sql("raw_invoice_lines")
_REPORTED_SALE_SQL = SALE_FIELDS_SQL.replace(
    "unit_price", "unit_price::DOUBLE AS unit_price"
)


def _read_typed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_to_schema(read_table(spark, data_dir, "raw_invoice_lines"))


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records to a store's raw table using the declared schema, and read it back."""
    raw_table = create_temp_store(spark).raw
    raw_table.replace(_read_typed_raw(spark, data_dir), unless_empty=True)
    return to_report_types(raw_table.read(), *SALE_FIELDS)


WRITE_RAW_SQL = f"SELECT {_REPORTED_SALE_SQL} FROM {_TYPED_RAW_SQL}"


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records without applying any other cleaning rule."""
    raw_lines = cleaning.repartition_by_invoice(read_raw_lines(spark, data_dir))
    return to_report_types(
        cleaning.drop_duplicate_lines(cleaning.conform_to_schema(raw_lines))
    )


DROP_DUPLICATE_LINES_SQL = f"""
SELECT {_REPORTED_SALE_SQL} FROM (SELECT DISTINCT {SALE_FIELDS_SQL} FROM {_TYPED_RAW_SQL})"""


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have all five required fields."""
    return to_report_types(
        cleaning.drop_incomplete_lines(_read_typed_raw(spark, data_dir))
    )


DROP_INCOMPLETE_LINES_SQL = (
    f"SELECT record_id, {_REPORTED_SALE_SQL} FROM {_TYPED_RAW_SQL} WHERE complete"
)


def parse_invoice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's invoice timestamp, returning null for invalid date strings."""
    parsed = cleaning.parse_invoice_time(
        read_table(spark, data_dir, "raw_invoice_lines")
    )
    return to_report_types(parsed, "record_id", "invoice_ts")


PARSE_INVOICE_TIME_SQL = f"SELECT record_id, invoice_ts FROM {_TYPED_RAW_SQL}"


def drop_undated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose date is a valid timestamp in exactly the expected format."""
    parsed = cleaning.parse_invoice_time(_read_typed_raw(spark, data_dir))
    return to_report_types(cleaning.drop_undated_lines(parsed))


DROP_UNDATED_LINES_SQL = f"""
SELECT record_id, {_REPORTED_SALE_SQL.replace("invoice_date", "invoice_ts")}
FROM {_TYPED_RAW_SQL} WHERE invoice_ts IS NOT NULL"""


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's exact amount, or null if it lacks a quantity or a valid price."""
    return to_report_types(
        cleaning.with_line_amount(_read_typed_raw(spark, data_dir)),
        "record_id",
        "total_amount",
    )


LINE_AMOUNT_SQL = (
    f"SELECT record_id, total_amount::DOUBLE AS total_amount FROM {_TYPED_RAW_SQL}"
)


def rebuild_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the clean table with the cleaned raw lines, and read it back."""
    return to_report_types(create_store_with_history(spark, data_dir).clean.read())


REBUILD_CLEAN_TABLE_SQL = f"{WITH_SALES} SELECT {REPORTED_LINE_SQL} FROM sales"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records that cleaning drops, and return them with rejection reasons."""
    quarantine = quarantine_rejected_lines(
        read_raw_lines(spark, data_dir), create_temp_store(spark)
    )
    return quarantine.read().select(
        "record_id", "reason", "duplicate_of", "missing_fields"
    )


REJECTED_LINES_SQL = f"""
SELECT record_id,
    CASE WHEN record_id > first_id THEN 'duplicate' WHEN NOT complete THEN 'incomplete'
         ELSE 'undated' END AS reason,
    nullif(first_id, record_id) AS duplicate_of,
    concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
        if(invoice_date IS NULL, 'invoice_date', NULL), if(invoice_no IS NULL, 'invoice_no', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(unit_price IS NULL, 'unit_price', NULL)
    ) AS missing_fields
FROM (SELECT *, min(record_id) OVER (PARTITION BY {SALE_FIELDS_SQL}) AS first_id FROM {_TYPED_RAW_SQL})
WHERE record_id > first_id OR NOT usable"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each cleaning rule on row count and revenue."""
    return to_report_types(
        quality.compute_cleaning_funnel(read_raw_lines(spark, data_dir))
    )


CLEANING_FUNNEL_SQL = f"""
WITH typed AS {_TYPED_RAW_SQL},
once AS (SELECT DISTINCT * EXCLUDE (record_id) FROM typed),
stages(stage_no, stage, row_count, revenue) AS (
    SELECT 1, 'raw', count(*), sum(total_amount) FROM typed
    UNION ALL SELECT 2, 'distinct', count(*), sum(total_amount) FROM once
    UNION ALL SELECT 3, 'complete', count(*), sum(total_amount) FROM once WHERE complete
    UNION ALL SELECT 4, 'dated', count(*), sum(total_amount) FROM once WHERE usable)
SELECT stage_no::BIGINT AS stage_no, stage, row_count,
    coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped_count,
    coalesce(revenue, 0)::DOUBLE AS revenue
FROM stages"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose lines have conflicting customers, countries or months."""
    return to_report_types(quality.invoice_conflicts(sales(spark, data_dir)))


INVOICE_CONFLICTS_SQL = f"""{WITH_SALES}
SELECT invoice_no, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT country) AS country_count,
    count(DISTINCT date_trunc('month', invoice_ts)) AS month_count,
    count(*) AS line_count, sum(total_amount)::DOUBLE AS invoice_total,
    min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM sales GROUP BY invoice_no
HAVING greatest(customer_count, country_count, month_count) > 1"""


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clean lines that differ only in case or surrounding spaces, and the excess revenue."""
    return to_report_types(quality.near_duplicate_lines(sales(spark, data_dir)))


NEAR_DUPLICATE_LINES_SQL = f"""{WITH_SALES}
SELECT lower(trim(invoice_no, ' ')) AS invoice_no, lower(trim(stock_code, ' ')) AS stock_code,
    lower(trim(description, ' ')) AS description, quantity, invoice_ts,
    unit_price::DOUBLE AS unit_price, customer_id, lower(trim(country, ' ')) AS country,
    count(*) AS copies, (sum(total_amount) - min(total_amount))::DOUBLE AS excess_revenue
FROM sales GROUP BY ALL HAVING copies > 1"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected, duplicate and new row counts and the maximum arrival delay per delivery."""
    history = cleaning.get_valid_lines(read_raw_lines(spark, data_dir))
    return to_report_types(
        quality.delivery_audit(landing_lines(spark, data_dir), history)
    )


DELIVERY_AUDIT_SQL = f"""{WITH_SALES},
landed AS {typed_sql("landing_lines")},
firsts AS (
    SELECT min(delivery_id) AS delivery_id, total_amount
    FROM (SELECT * FROM landed WHERE usable UNION ALL BY NAME SELECT * FROM sales)
    GROUP BY {LINE_FIELDS_SQL}, total_amount HAVING count(*) = count(usable)),
gains AS (SELECT delivery_id, count(*) AS n, sum(total_amount) AS amount FROM firsts GROUP BY 1)
SELECT delivery_id, count(*) AS row_count, count(*) FILTER (NOT usable) AS rejected_count,
    coalesce(max(n), 0) AS new_count, row_count - rejected_count - new_count AS repeat_count,
    coalesce(max(amount), 0)::DOUBLE AS new_revenue,
    (max(floor(epoch(arrived_at - invoice_ts) / 60)) FILTER (usable))::BIGINT AS max_delay_minutes
FROM landed LEFT JOIN gains USING (delivery_id) GROUP BY delivery_id"""
