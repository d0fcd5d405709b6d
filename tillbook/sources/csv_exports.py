"""Parse and audit CSV exports, mapping each file's header to the declared schema.

These functions take a DataFrame of documents. The ``content`` column holds the CSV text; all
other columns identify the source and are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import (
    ends_inside_quotes,
    split_fields,
    split_records,
    strip_bom,
)
from tillbook.functions.parsing import extra_fields_json, parse_sale_fields
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.schema import EXTRA_FIELDS, SOURCE_COLUMN_NAMES


def _get_provenance_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "content"]


def _with_headers(documents: DataFrame) -> DataFrame:
    """Add the ``records``, the ``header`` fields, and the source columns ``missing`` from it.

    ``closed`` counts the complete records, excluding the last one if it has an unclosed quote.
    """
    records = split_records(strip_bom(F.col("content")))
    header = F.coalesce(split_fields(F.get("records", 0)), F.array())
    missing = F.array_except(F.lit(sorted(SOURCE_COLUMN_NAMES.values())), header)
    records_df = with_columns_no_pushdown(documents, records=records).drop("content")
    last_record = F.concat_ws("", F.try_element_at("records", F.lit(-1)), F.lit("\n"))
    num_complete = F.size("records") - ends_inside_quotes(
        last_record, starts_inside=False
    ).cast("int")
    return with_columns_no_pushdown(
        records_df, header=header, missing=missing, closed=num_complete
    )


def parse_exports(documents: DataFrame) -> DataFrame:
    """Return one row per record, with typed sale fields, extra fields and any rejection reason.

    Rejected rows have a ``reason`` and keep their raw text in ``rejected_text``. The reason is
    ``long_record``, ``unclosed_quote``, ``missing_columns`` (set on every line of the affected
    file) or ``empty``. Short records are padded with nulls, and empty fields become null.
    """
    provenance_columns = _get_provenance_columns(documents)
    files = _with_headers(documents)
    column_indices = [
        F.array_position("header", name) - 1 for name in SOURCE_COLUMN_NAMES.values()
    ]
    records = files.select(
        *provenance_columns,
        "header",
        "records",
        "closed",
        (F.size("missing") > 0).alias("unusable"),
        F.array(*column_indices).cast("array<int>").alias("columns_at"),
    ).select("*", F.posexplode_outer("records").alias("record_no", "record"))
    fields = F.col("fields")
    reason = (
        F.when(F.col("record").isNull(), "empty")
        .when(F.col("unusable"), "missing_columns")
        .when(F.col("record_no") >= F.col("closed"), "unclosed_quote")
        .when(F.size(fields) > F.size("header"), "long_record")
    )

    def get_field(index: Column) -> Column:
        return F.nullif(F.get(fields, index), F.lit(""))

    raw_values = {
        name: get_field(F.col("columns_at")[position])
        for position, name in enumerate(SOURCE_COLUMN_NAMES.values())
    }
    entries = F.transform(
        "header",
        lambda name, index: F.struct(
            name.alias("key"), get_field(index).alias("value")
        ),
    )
    has_extras = F.size("header") > len(SOURCE_COLUMN_NAMES)
    data_records = records.filter(F.col("unusable") | (F.col("record_no") > 0))
    return with_columns_no_pushdown(
        data_records, fields=split_fields(F.col("record"))
    ).select(
        *provenance_columns,
        *parse_sale_fields(raw_values),
        F.when(has_extras, extra_fields_json(entries)).alias(EXTRA_FIELDS),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("record")).alias("rejected_text"),
    )


def audit_exports(documents: DataFrame) -> DataFrame:
    """Return one row per document with its ``status``, missing columns and record counts."""
    has_all_columns = F.size("missing") == 0
    num_columns = F.size("header")
    data_records = F.slice(
        "records", 2, F.greatest(F.when(has_all_columns, F.col("closed") - 1), F.lit(0))
    )
    files = with_columns_no_pushdown(
        _with_headers(documents),
        widths=F.transform(data_records, lambda r: F.size(split_fields(r))),
    )
    status = (
        F.when(num_columns == 0, "empty")
        .when(~has_all_columns, "missing_columns")
        .when(F.size("widths") == 0, "no_records")
        .otherwise("accepted")
    )
    return files.select(
        *_get_provenance_columns(documents),
        status.alias("status"),
        F.array_join("missing", ",").alias("missing_columns"),
        (num_columns - len(SOURCE_COLUMN_NAMES) + F.size("missing")).alias(
            "extra_column_count"
        ),
        F.size(F.filter("widths", lambda count: count <= num_columns)).alias(
            "loaded_records"
        ),
        F.size(F.filter("widths", lambda count: count < num_columns)).alias(
            "short_records"
        ),
        F.size(F.filter("widths", lambda count: count > num_columns)).alias(
            "long_records"
        ),
    )
