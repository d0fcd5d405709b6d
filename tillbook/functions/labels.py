"""Display labels for reports and charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.times import month_from_month_index, year_from_month_index


def product_label(description: Column, width: int = 20) -> Column:
    """Truncate a description to ``width`` characters for a chart axis, adding ``...`` if longer."""
    truncated = F.concat(F.substring(description, 1, width), F.lit("..."))
    return F.when(F.length(description) > width, truncated).otherwise(description)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)


def month_number_label(number: Column) -> Column:
    """Format a month index as ``yyyy-MM``, preserving nulls."""
    return F.when(
        number.isNotNull(),
        month_label(year_from_month_index(number), month_from_month_index(number)),
    )


def forecast_label(step: Column) -> Column:
    """Format a forecast step as ``Next Month 1``, ``Next Month 2`` and so on."""
    return F.concat(F.lit("Next Month "), step.cast("string"))


def items_label(items: Column | str) -> Column:
    """Join an already sorted array of products with `` + ``."""
    return F.array_join(items, " + ")


def rounded_percent(count: Column, total: Column) -> Column:
    """Return an integer percentage, rounded half to even. Dividing last keeps .5 ties exact."""
    return F.bround(100 * count / total).cast("bigint")
