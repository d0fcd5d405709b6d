"""Exact arithmetic on monetary amounts, and the ratios derived from them."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY, UNITS


def priced() -> Column:
    """Return the line amount: quantity times unit price, with no tax, discount or rounding."""
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def units() -> Column:
    """Cast the line quantity to a type wide enough to sum without overflow."""
    return F.col("quantity").cast(UNITS)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def round_money(amount: Column | str) -> Column:
    """Round half to even to two decimals. For display only: sort and sum before rounding."""
    return F.bround(amount, 2)


def decimal_literal(value: float) -> Column:
    """Convert a float such as 0.05 to a decimal literal so threshold comparisons are exact."""
    return F.lit(Decimal(str(value)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``current``, or null if ``base`` is null or 0."""
    return 100 * ratio(current - base, base)
