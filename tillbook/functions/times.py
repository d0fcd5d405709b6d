"""Date and time expressions, with integer encodings for cheap subtraction, comparison and grouping."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_date() -> Column:
    """Return the date of ``invoice_ts``."""
    return F.col("invoice_ts").cast("date")


def date_literal(date: datetime.date) -> Column:
    """Build a date literal from an ISO string to avoid time zone or calendar conversion."""
    return F.lit(date.isoformat()).cast("date")


def year_and_month() -> list[Column]:
    """Extract ``year`` and ``month`` (1 to 12) columns from ``invoice_ts``."""
    return [
        F.year("invoice_ts").cast("bigint").alias("year"),
        F.month("invoice_ts").cast("bigint").alias("month"),
    ]


def month_number(timestamp: Column | str = "invoice_ts") -> Column:
    """Return the month index of ``timestamp``: calendar months since the start of year 0."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def year_from_month_index(month_index: Column) -> Column:
    """Extract the year from a month index."""
    return F.floor(month_index / 12)


def month_from_month_index(month_index: Column) -> Column:
    """Extract the month (1 to 12) from a month index."""
    return month_index % 12 + 1


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def utc_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant, regardless of the session time zone."""
    return F.timestamp_seconds(epoch_seconds(timestamp))
