"""Schemas for raw and clean invoice lines."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Use decimals for money so that sums do not depend on partitioning.
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)

# Sum quantities in this type so that an extreme value cannot overflow and fail the job.
UNITS = DecimalType(38, 0)

# Maps each of the eight sale fields to its name in CSV headers and JSON keys.
SOURCE_COLUMN_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
SALE_FIELDS = tuple(SOURCE_COLUMN_NAMES)

# Fields needed to determine a line's amount, date, invoice and customer.
REQUIRED_FIELDS = (
    "invoice_no",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)

# Source metadata columns. Rows that differ only in these columns are duplicates.
PROVENANCE_FIELDS = (
    "_id",
    "record_id",
    "source_file",
    "response_id",
    "delivery_id",
    "arrived_at",
)

# Holds any additional source fields as a JSON object with sorted keys and no null values.
EXTRA_FIELDS = "extra_fields"


def _build_schema(**types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_SCHEMA = _build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=StringType(),
    unit_price=PRICE,
    customer_id=LongType(),
    country=StringType(),
)

# Loader output schema. Each row populates one of the two provenance columns.
LOADED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("response_id", LongType()),
        *RAW_SCHEMA,
        StructField(EXTRA_FIELDS, StringType()),
    ]
)

# Schema of Parquet files from upstream producers. The first two columns are optional.
LANDING_SCHEMA = _build_schema(
    delivery_id=LongType(),
    arrived_at=TimestampNTZType(),
    **{field.name: field.dataType for field in RAW_SCHEMA}
    | {"unit_price": DoubleType()},
)

# Sale timestamps are UTC, stored as TIMESTAMP_NTZ so that the session time zone cannot shift
# a sale into another day or month.
CLEAN_SCHEMA = _build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_ts=TimestampNTZType(),
    unit_price=PRICE,
    customer_id=LongType(),
    country=StringType(),
    total_amount=MONEY,
)
CLEAN_FIELDS = tuple(CLEAN_SCHEMA.fieldNames())

# Natural key of a clean line; total_amount is derived from these fields.
LINE_FIELDS = tuple(name for name in CLEAN_FIELDS if name != "total_amount")


class MissingFieldsError(ValueError):
    """Raised when a table is missing any of the eight sale fields."""


def require_sale_fields(columns: list[str]) -> None:
    """Fail fast with ``MissingFieldsError`` if any sale field is missing from ``columns``."""
    missing = [name for name in SALE_FIELDS if name not in columns]
    if missing:
        raise MissingFieldsError(f"input lacks the sale fields: {', '.join(missing)}")
