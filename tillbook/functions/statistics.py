"""Mean, standard deviation and linear regression that handle constant and single-row input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import ratio

# Prevents floating-point error from flagging a value that lies exactly on the threshold.
Z_TOLERANCE = 1e-10


def exact_mean(amount: Column) -> Column:
    """Compute the mean as the exact sum divided by the count, independent of partitioning."""
    return ratio(F.sum(amount), F.count(amount))


def sample_stddev(amount: Column) -> Column:
    """Compute the sample standard deviation: null for one value, exactly 0 for constant input."""
    value = amount.cast("double")
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of ``value``, or null if ``stddev`` is null or 0."""
    return F.try_divide(value.cast("double") - mean, stddev)


def exceeds_z_threshold(score: Column, threshold: float) -> Column:
    """Check whether the absolute z-score is strictly greater than ``threshold``."""
    return F.abs(score) > threshold + Z_TOLERANCE


def fit_linear_trend(y: Column, x: Column) -> list[Column]:
    """Return least-squares ``slope`` and ``intercept`` aggregates. A single point has slope 0."""
    return [
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(y, x), exact_mean(y)).alias("intercept"),
    ]


def predict_linear_trend(x: Column) -> Column:
    """Predict the value at ``x`` from the ``slope`` and ``intercept`` columns."""
    return F.col("intercept") + F.col("slope") * x


def snap_to_zero(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
