"""Minimum covariance determinant (MCD) estimation for any number of cohorts, in pure Spark SQL.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen (1999) from two
deterministic initial estimates, regularised by a minimum standard deviation per feature. Each step
is a single pass: moments are aggregated by cohort and narrow distance bucket, then summed over the
nearest buckets, so no cohort is ever sorted or collected. Estimates stay in a DataFrame and are
inverted with column expressions. Each fit iterates until it converges, so a cohort's estimate does
not depend on other cohorts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_all
from tillbook.operators.joins import Lookup

_BANDS_PER_LOG = 16
# A fit has converged once a step lowers its log-determinant by no more than this. Regularisation
# bounds the log-determinant from below, which guarantees termination.
_CONVERGENCE_TOLERANCE = 0.005
_REWEIGHTING_QUANTILE = 0.975

# In-place Gauss-Jordan inversion of a flattened {p} x {p} matrix; also yields its log-determinant.
_INVERSE_SQL = """aggregate(sequence(0, {p} - 1), struct(scatter AS matrix, 0D AS log_det),
    (s, k) -> struct(
        transform(s.matrix, (cell, at) -> CASE
            WHEN at = k * {p} + k THEN 1 / cell
            WHEN at DIV {p} = k THEN cell / s.matrix[k * {p} + k]
            WHEN at % {p} = k THEN -cell / s.matrix[k * {p} + k]
            ELSE cell - s.matrix[at - at % {p} + k] * s.matrix[k * {p} + at % {p}]
                / s.matrix[k * {p} + k] END) AS matrix,
        s.log_det + ln(s.matrix[k * {p} + k]) AS log_det))"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(int(value) + 100)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _pairs(n_features: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_features) for j in range(i, n_features)]


def squared_mahalanobis(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre``, given ``inverse``."""
    return F.expr(
        " + ".join(
            f"{1 + (i != j)} * inverse[{i * n_features + j}]"
            f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
            for i, j in _pairs(n_features)
        )
    )


def adjusted_squared_mahalanobis(
    n_features: int, i: int, j: int, extra_var_i: Column, extra_var_j: Column
) -> Column:
    """Return ``squared_mahalanobis`` with extra per-row variance on features ``i`` and ``j``.

    Uses the Woodbury identity to avoid inverting a matrix for each row.
    """

    def weighted_residual(row: int) -> Column:
        terms = (
            f"inverse[{row * n_features + k}] * (x[{k}] - centre[{k}])"
            for k in range(n_features)
        )
        return F.expr(" + ".join(terms))

    inv_ii, inv_ij, inv_jj = (
        F.col("inverse")[a * n_features + b] for a, b in ((i, i), (i, j), (j, j))
    )
    scale_i = 1 + extra_var_i * inv_ii
    scale_j = 1 + extra_var_j * inv_jj
    cross_term = extra_var_i * extra_var_j * inv_ij
    correction = (
        extra_var_i * scale_j * weighted_residual(i) ** 2
        + extra_var_j * scale_i * weighted_residual(j) ** 2
    )
    correction -= 2 * cross_term * weighted_residual(i) * weighted_residual(j)
    return squared_mahalanobis(n_features) - correction / (
        scale_i * scale_j - cross_term * inv_ij
    )


def _estimate_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], consistency_factor: float
) -> DataFrame:
    """Compute ``centre``, ``inverse`` and ``log_det`` from the moments ``m<i>`` and ``m<i>_<j>``.

    ``moving`` is true if ``log_det`` improves on ``earlier_log_det`` by more than the tolerance.
    """
    indices = range(len(min_stddevs))
    covariance_exprs = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i in indices
        for j in indices
    )
    columns = ["cohort", "start", "earlier_log_det", "centre"]
    return (
        moments.selectExpr(
            *columns[:-1],
            f"array({', '.join(f'm{i}' for i in indices)}) AS centre",
            f"array({', '.join(covariance_exprs)}) AS scatter",
        )
        .selectExpr(*columns, f"{_INVERSE_SQL.format(p=len(indices))} AS solved")
        .selectExpr(*columns, "solved.matrix AS inverse", "solved.log_det")
        .withColumn(
            "moving",
            F.col("log_det") < F.col("earlier_log_det") - _CONVERGENCE_TOLERANCE,
        )
    )


def _moment_expressions(n_features: int) -> dict[str, str]:
    first_moments = {f"m{i}": f"x[{i}]" for i in range(n_features)}
    return first_moments | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _pairs(n_features)
    }


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return two initial estimates: sample mean and covariance, and median with ``min_stddevs``."""
    n_features = len(min_stddevs)
    means = (
        F.expr(f"avg({term}) AS {name}")
        for name, term in _moment_expressions(n_features).items()
    )
    # Round first so that the exact median only has to count a few hundred distinct values.
    medians = F.array(*(F.median(F.round(F.col("x")[i], 2)) for i in range(n_features)))
    summary = points.groupBy("cohort").agg(*means, medians.alias("medians"))
    initial_moments = {
        name: F.expr(f"if(start = 0, {name}, {term.replace('x[', 'medians[')})")
        for name, term in _moment_expressions(n_features).items()
    }
    initial_fits = summary.selectExpr(
        "*", "explode(array(0, 1)) AS start", "0D AS earlier_log_det"
    )
    # Initial estimates are not fitted to a support-sized subset, so their determinants are ignored.
    return _estimate_from_moments(
        initial_fits.withColumns(initial_moments), min_stddevs, 1.0
    ).withColumns({"log_det": F.lit(math.inf), "moving": F.lit(True)})


def _refit(
    points: DataFrame,
    estimates: Lookup,
    min_stddevs: Sequence[float],
    weight_sql: str,
    support_fraction: float,
) -> Lookup:
    """Refit unconverged estimates, weighting each distance bucket by ``weight_sql``.

    ``support_fraction`` is the fraction of points that the weights are expected to retain.
    """
    n_features = len(min_stddevs)
    fit_keys = ["cohort", "start", "earlier_log_det"]
    moment_exprs = _moment_expressions(n_features)
    bucket = F.floor(
        F.log(F.greatest(squared_mahalanobis(n_features), F.lit(1e-6))) * _BANDS_PER_LOG
    )
    bucket_sums = (
        estimates.join_to(points, ["cohort"])
        .filter("moving")
        .groupBy(
            "cohort",
            "start",
            F.col("log_det").alias(fit_keys[-1]),
            bucket.alias("band"),
        )
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({v}) AS {k}") for k, v in moment_exprs.items()),
        )
    )
    moments = (
        bucket_sums.withColumn("weight", F.expr(weight_sql))
        .groupBy(*fit_keys)
        .agg(
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moment_exprs
            )
        )
    )
    # Correct for the covariance shrinkage caused by trimming Gaussian data.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    return Lookup(
        _estimate_from_moments(moments, min_stddevs, consistency_factor),
        moving=F.count_if("moving"),
    )


def fit_cohorts(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.6
) -> Lookup:
    """Estimate the ``centre`` and ``inverse`` covariance of the vectors ``x`` per ``cohort``.

    Fits the ``support_fraction`` of each cohort with the smallest covariance determinant, then
    reweights once to include all inliers. ``min_stddevs`` are added to the standard deviations in
    quadrature, so the covariance stays invertible for constant features and single-point cohorts.
    """
    partition_sql = "PARTITION BY cohort, start"
    weight_sql = f"""greatest(0D, least(1D,
        ({support_fraction}D * sum(n) OVER ({partition_sql}) - sum(n) OVER ({partition_sql} ORDER BY band) + n) / n))"""
    estimates = Lookup(_compute_initial_estimates(points, min_stddevs))
    converged = []
    while not converged or estimates.metrics["moving"]:
        estimates = _refit(points, estimates, min_stddevs, weight_sql, support_fraction)
        converged.append(estimates.table.filter("NOT moving"))
    best_fit_expr = F.min_by(
        F.struct("*"), F.struct(F.round("log_det", 9), "start")
    ).alias("best")
    best_fits = (
        union_all(converged).groupBy("cohort").agg(best_fit_expr).select("best.*")
    )
    raw_estimates = Lookup(best_fits.withColumn("moving", F.lit(True)))
    bucket_cutoff = (
        math.log(chi_square_quantile(_REWEIGHTING_QUANTILE, len(min_stddevs)))
        * _BANDS_PER_LOG
    )
    return _refit(
        points,
        raw_estimates,
        min_stddevs,
        f"double(band < {bucket_cutoff})",
        _REWEIGHTING_QUANTILE,
    )
