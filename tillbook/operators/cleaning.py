"""Clean raw invoice lines into the sales dataset that every analysis reads.

Each step supports both batch and streaming DataFrames. Returns, free goods and lines without a
product or country are kept, and text is never trimmed, case-folded or normalised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from tillbook.functions.money import priced
from tillbook.functions.parsing import parse_price, parse_sale_time, parse_whole
from tillbook.operators.frames import (
    partition_with_skew_split,
    partition_for_aggregation,
    in_ranges,
    union_all,
    with_columns_no_pushdown,
)
from tillbook.operators.joins import split_duplicate_candidates
from tillbook.schema import (
    CLEAN_FIELDS,
    PRICE,
    PROVENANCE_FIELDS,
    RAW_SCHEMA,
    REQUIRED_FIELDS,
    SOURCE_COLUMN_NAMES,
    require_sale_fields,
)

# Duplicate lines match on these fields even before parsing, as do lines for the same basket item.
_UNPARSED_FIELDS = ("invoice_no", "description")


def _cast_to_declared_type(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(target_type, StringType) or isinstance(source_type, IntegralType):
        return column.try_cast(target_type)
    if target_type != PRICE:
        return parse_whole(column.cast("string"))
    if isinstance(source_type, DoubleType):
        return column.try_cast(PRICE)
    return parse_price(column.cast("string"))


def normalize_column_names(raw: DataFrame) -> DataFrame:
    """Rename source columns to their canonical names, and raise if a sale field is missing."""
    columns = raw.columns
    renames = {
        source: name
        for name, source in SOURCE_COLUMN_NAMES.items()
        if source in columns
    }
    renamed = raw.withColumnsRenamed(renames) if renames else raw
    require_sale_fields(renamed.columns)
    return renamed


def conform_to_schema(raw: DataFrame) -> DataFrame:
    """Rename and cast the sale fields to the schema. Invalid values, such as NaN, become null."""
    raw = normalize_column_names(raw)
    raw_types = {field.name: field.dataType for field in raw.schema}
    casts = {
        field.name: _cast_to_declared_type(
            F.col(field.name), raw_types[field.name], field.dataType
        )
        for field in RAW_SCHEMA
        if raw_types[field.name] != field.dataType
    }
    return with_columns_no_pushdown(raw, **casts) if casts else raw


def repartition_by_invoice(raw: DataFrame) -> DataFrame:
    """Split raw lines into bounded partitions so that deduplication needs no further shuffle."""
    return in_ranges(normalize_column_names(raw), _UNPARSED_FIELDS)


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop the provenance columns and deduplicate on all remaining columns."""
    return lines.drop(*PROVENANCE_FIELDS).distinct()


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Check that no ``required`` field is null, in a form that supports predicate pushdown."""
    predicate = F.lit(True)
    for name in required:
        predicate &= F.col(name).isNotNull()
    return predicate


def drop_incomplete_lines(
    lines: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows missing a required field: by default invoice, quantity, date, price or customer."""
    return lines.filter(is_complete(required))


def parse_invoice_time(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Replace the ``invoice_date`` string with ``invoice_ts``, which is null if parsing fails."""
    parsed = with_columns_no_pushdown(
        lines, invoice_date=parse_sale_time(F.col("invoice_date"), pattern)
    )
    return parsed.withColumnRenamed("invoice_date", "invoice_ts")


def drop_undated_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose date failed to parse, which would otherwise be grouped under a null month."""
    return lines.filter(F.col("invoice_ts").isNotNull())


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``total_amount``, which is negative for a return."""
    return lines.withColumn("total_amount", priced())


def get_valid_lines(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Return typed, complete rows with valid dates, keeping duplicates and provenance columns."""
    # The first filter is pushed down to the scan; the second catches nulls from failed casts.
    typed = drop_incomplete_lines(
        conform_to_schema(drop_incomplete_lines(normalize_column_names(raw)))
    )
    return drop_undated_lines(parse_invoice_time(typed, date_pattern))


def to_sales_schema(usable: DataFrame) -> DataFrame:
    """Project valid lines to the clean schema, with extra columns last. Duplicates are kept."""
    lines = with_line_amount(usable.drop(*PROVENANCE_FIELDS))
    extra_columns = [f"`{name}`" for name in lines.columns if name not in CLEAN_FIELDS]
    return lines.select(*CLEAN_FIELDS, *extra_columns)


def distinct_sales(usable: DataFrame) -> DataFrame:
    """Deduplicate valid lines, add ``total_amount`` and put any extra columns last."""
    return to_sales_schema(drop_duplicate_lines(usable))


def clean_sales(
    raw: DataFrame, date_pattern: str | None = None, in_place: bool = False
) -> DataFrame:
    """Validate and deduplicate ``raw``. Extra columns are kept and form part of the dedup key.

    Filtering before deduplication gives the same result as the reverse order, and keeps incomplete
    rows out of the single shuffle. ``raw`` is also counted and, if large, sampled.

    With ``in_place``, lines known to be unique skip that shuffle and stay in their input partition.
    The rows are the same, but the layout is better suited to writing than to further aggregation.
    """
    if in_place:
        raw = normalize_column_names(raw).drop(*PROVENANCE_FIELDS)
        unique_lines, candidates, _ = split_duplicate_candidates(
            raw, _UNPARSED_FIELDS, raw.count()
        )
        if candidates is not raw:
            unique_sales = to_sales_schema(get_valid_lines(unique_lines, date_pattern))
            return unique_sales.union(clean_sales(candidates, date_pattern))
    bounded, skewed = partition_with_skew_split(
        normalize_column_names(raw), _UNPARSED_FIELDS
    )
    subsets = [get_valid_lines(subset, date_pattern) for subset in bounded]
    for subset in skewed:
        # Lines sharing a hot key may not be duplicates, so partition by all columns after parsing.
        lines = get_valid_lines(subset, date_pattern).drop(*PROVENANCE_FIELDS)
        subsets += partition_for_aggregation(
            lines, [f"`{name}`" for name in lines.columns]
        )
    return union_all(map(distinct_sales, subsets))
