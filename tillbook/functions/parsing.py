"""Parse source strings into typed values. Invalid input yields null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import PRICE, SOURCE_COLUMN_NAMES

# Matches a decimal number. Capture groups: integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_INTEGER_PATTERN = r"\A-?\d++\z"

# Matches exactly yyyy-MM-dd HH:mm, excluding year 0, which is not a valid calendar year.
_SALE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued string as a bigint: ``42``, ``42.0`` and ``4.2e1`` all yield 42."""
    integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    integer_digits = F.length(integer) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    in_range = F.abs(text.try_cast("double")) < 1e19
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(
            (significant_digits <= integer_digits) & in_range,
            text.try_cast("decimal(20,0)").try_cast("bigint"),
        )
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a price, rounded half-up to four decimals."""
    # Check the magnitude first so the decimal cast never expands an extreme exponent into digits.
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 1e-5, F.lit(0).cast(PRICE))
        .when(magnitude < 1e15, text.try_cast(PRICE))
    )


def parse_sale_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm``, or with the given Spark ``pattern``."""
    if pattern is None:
        return F.when(text.rlike(_SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(utc_timestamp))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def parse_sale_fields(raw_fields: dict[str, Column]) -> list[Column]:
    """Parse the eight sale fields into their schema types from strings keyed by source name."""
    parsers = {
        "quantity": parse_whole,
        "unit_price": parse_price,
        "customer_id": parse_whole,
    }
    return [
        (
            parsers[name](raw_fields[source]) if name in parsers else raw_fields[source]
        ).alias(name)
        for name, source in SOURCE_COLUMN_NAMES.items()
    ]


def extra_fields_json(entries: Column) -> Column:
    """Serialize the ``(key, value)`` entries that are not sale fields as a canonical JSON object.

    Keys are sorted and null values are dropped, so equal records produce the same JSON regardless
    of column order, and a missing column is equivalent to a null one. Returns null if no entries
    remain.
    """
    known_columns = list(SOURCE_COLUMN_NAMES.values())
    extras = F.sort_array(
        F.filter(
            entries,
            lambda entry: ~entry["key"].isin(known_columns)
            & entry["value"].isNotNull(),
        )
    )
    deduplicated = F.filter(
        extras,
        lambda entry, index: F.array_position(extras["key"], entry["key"]) == index + 1,
    )
    return F.when(F.size(extras) > 0, F.to_json(F.map_from_entries(deduplicated)))
