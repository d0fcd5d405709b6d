"""Anomaly detection for lines, invoices and daily revenue, using z-scores against a baseline."""

import math
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import ratio
from tillbook.functions.statistics import (
    Z_TOLERANCE,
    exact_mean,
    exceeds_z_threshold,
    sample_stddev,
    z_score,
)
from tillbook.functions.times import month_number, sale_date
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import with_chunked_prefix_sums, top_n
from tillbook.schema import CLEAN_FIELDS, MONEY
from tillbook.scratch import materialize, measured
from tillbook.session import SMALL_SPLIT_SETTINGS, with_defaults

DEVIATIONS = 3.0

_SAFE_BOUND_FACTOR = 0.99

_TRIMMING_REPORT_SCHEMA = pa.schema(
    {
        "round_no": pa.int64(),
        "line_count": pa.int64(),
        "mean_amount": pa.float64(),
        "stddev_amount": pa.float64(),
        "removed_count": pa.int64(),
    }
)


@dataclass(frozen=True)
class AmountBaseline:
    """A fixed mean and sample standard deviation of line amounts, for scoring other lines."""

    mean: float | None
    deviation: float | None

    def z_score(self) -> Column:
        """Return the z-score of ``total_amount``, or null if the stddev is zero or undefined."""
        mean, stddev = (
            F.lit(value).cast("double") for value in (self.mean, self.deviation)
        )
        return z_score(F.col("total_amount"), mean, stddev)

    def outliers(self, sales: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
        """Return the lines whose absolute z-score is strictly greater than ``deviations``."""
        if self.deviation:
            # Prefilter on slightly narrower literal bounds to allow predicate pushdown.
            # The z-score filter below determines the final result.
            margin = _SAFE_BOUND_FACTOR * deviations * self.deviation
            low, high = (
                F.lit(self.mean + sign * margin).try_cast(MONEY) for sign in (-1, 1)
            )
            sales = sales.filter(
                (F.col("total_amount") <= low) | (F.col("total_amount") >= high)
            )
        return sales.filter(exceeds_z_threshold(self.z_score(), deviations))


def _mean_and_stddev_aggs() -> list[Column]:
    amount = F.col("total_amount")
    return [
        exact_mean(amount).alias("mean_amount"),
        sample_stddev(amount).alias("stddev_amount"),
    ]


def amount_stats(sales: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Return one row with the count, mean, sample stddev and outlier bounds of line amounts."""
    mean = F.col("mean_amount")
    margin = deviations * F.col("stddev_amount")
    stats = sales.agg(F.count("*").alias("line_count"), *_mean_and_stddev_aggs())
    return stats.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )


def get_amount_baseline(stats: DataFrame) -> AmountBaseline:
    """Build an ``AmountBaseline`` from the output of ``amount_stats``."""
    return AmountBaseline(*stats.select("mean_amount", "stddev_amount").first())


def amount_anomalies(sales: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Return outlier lines, using a baseline of all lines including the outliers themselves."""
    return get_amount_baseline(amount_stats(sales)).outliers(sales, deviations)


def top_anomalies(
    sales: DataFrame, n: int = 10, deviations: float = DEVIATIONS
) -> DataFrame:
    """Return up to ``n`` outliers farthest from the mean, without padding with inliers."""
    baseline = get_amount_baseline(amount_stats(sales))
    # Use decimal arithmetic so that lines equally far above and below the mean tie exactly.
    distance = F.abs(F.col("total_amount") - Decimal(f"{baseline.mean or 0:.6f}"))
    # Collect the top amounts first, so that the filter can be pushed down for data skipping.
    extremes = top_n(
        baseline.outliers(sales, deviations).select("total_amount"),
        [distance.desc()],
        n,
    )
    amounts = [row.total_amount for row in extremes.collect()]
    lines = sales.filter(F.col("total_amount").isin(amounts)).select(*CLEAN_FIELDS)
    return top_n(lines, [distance.desc(), *map(F.asc_nulls_last, CLEAN_FIELDS)], n)


def product_amount_anomalies(
    sales: DataFrame, deviations: float = DEVIATIONS
) -> DataFrame:
    """Return the lines whose amount is an outlier for their product."""
    baselines = sales.groupBy("description").agg(*_mean_and_stddev_aggs())
    score = z_score(F.col("total_amount"), F.col("mean_amount"), F.col("stddev_amount"))
    with with_defaults(sales.sparkSession, SMALL_SPLIT_SETTINGS):
        joined = lookup(
            sales, baselines.filter(F.col("stddev_amount") > 0), ["description"]
        )
    return joined.withColumn("z_score", score).filter(
        exceeds_z_threshold(F.col("z_score"), deviations)
    )


def price_anomalies(sales: DataFrame, factor: int = 5, min_lines: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their ``usual_price``.

    ``usual_price`` is the modal positive price per stock code and year. It must appear on at least
    ``min_lines`` lines, and ties go to the lowest price. ``overcharge`` is the revenue impact of
    the difference. This catches a misplaced decimal point on a cheap line, which the amount-based
    checks miss.
    """
    keys = ["stock_code", "year"]
    price = F.col("unit_price")
    modal_price = F.col("usual_price")
    lines = sales.dropna(subset="stock_code").withColumn("year", F.year("invoice_ts"))
    modal_prices = (
        lines.filter(price > 0)
        .groupBy(*keys, price)
        .count()
        .filter(F.col("count") >= min_lines)
        .groupBy(*keys)
        .agg(F.min(F.struct(-F.col("count"), price))["unit_price"].alias("usual_price"))
    )
    with with_defaults(sales.sparkSession, SMALL_SPLIT_SETTINGS):
        joined = lookup(lines, modal_prices, keys)
    return joined.filter(
        (price > modal_price * factor) | (price * factor < modal_price)
    ).select(
        *CLEAN_FIELDS,
        modal_price,
        ((price - modal_price) * F.col("quantity")).alias("overcharge"),
    )


def customer_invoice_anomalies(
    sales: DataFrame, deviations: float = DEVIATIONS, min_prior_invoices: int = 10
) -> DataFrame:
    """Return invoices that are outliers relative to the customer's strictly earlier invoices.

    To handle skew, history is pre-aggregated per minute and prefix-summed in monthly chunks, so
    even an account with a third of all invoices is split across tasks.
    """
    invoices = materialize(
        sales.groupBy("customer_id", "invoice_no").agg(
            F.min("invoice_ts").alias("invoice_ts"),
            F.sum("total_amount").alias("invoice_total"),
        )
    )
    # Shift totals by the customer's first total, which is in every history window. This keeps the
    # sums of squares numerically stable, and exactly 0 when all prior totals are equal.
    first_total = F.min(F.struct("invoice_ts", "invoice_total"))["invoice_total"]
    first_totals = invoices.groupBy("customer_id").agg(first_total.alias("origin"))
    offset = (F.col("invoice_total") - F.col("origin")).cast("double")
    invoices = lookup(invoices, first_totals, ["customer_id"])
    minute_stats = (
        invoices.groupBy("customer_id", "invoice_ts")
        .agg(
            F.count("*").alias("n"),
            F.sum(offset).alias("sum"),
            F.sum(offset**2).alias("squares"),
        )
        .withColumn("month_no", month_number())
    )
    history = with_chunked_prefix_sums(
        materialize(minute_stats),
        by=["customer_id"],
        chunk="month_no",
        order=["invoice_ts"],
        past_count=F.col("n"),
        past_sum=F.col("sum"),
        past_squares=F.col("squares"),
    )
    count = F.col("past_count")
    mean = ratio(F.col("past_sum"), count)
    stddev = F.sqrt(ratio(F.col("past_squares") - mean * F.col("past_sum"), count - 1))
    baselines = history.filter(
        (count >= min_prior_invoices) & (F.col("past_squares") > 0)
    ).select(
        "customer_id",
        "invoice_ts",
        count,
        mean.alias("mean"),
        stddev.alias("deviation"),
    )
    return (
        lookup(invoices, baselines, ["customer_id", "invoice_ts"])
        .withColumn("z_score", z_score(offset, F.col("mean"), F.col("deviation")))
        .filter(exceeds_z_threshold(F.col("z_score"), deviations))
        .select(
            "customer_id",
            "invoice_no",
            "invoice_ts",
            "invoice_total",
            "past_count",
            "z_score",
        )
    )


def detect_daily_revenue_anomalies(
    sales: DataFrame,
    deviations: float = DEVIATIONS,
    window_days: int = 28,
    min_days: int = 7,
) -> DataFrame:
    """Return daily revenue outliers per country, relative to a trailing window of sales days."""
    daily_revenue = sales.groupBy("country", sale_date().alias("sale_date")).agg(
        F.sum("total_amount").alias("revenue")
    )
    revenue = F.col("revenue")
    window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-window_days, -1)
    )
    count = F.count(revenue).over(window)
    has_variance = F.min(revenue).over(window) < F.max(revenue).over(window)
    stddev = F.when(has_variance, F.stddev_samp(revenue).over(window))
    score = z_score(revenue, ratio(F.sum(revenue).over(window), count), stddev)
    scored = daily_revenue.withColumns({"baseline_days": count, "z_score": score})
    return scored.filter(
        (F.col("baseline_days") >= min_days)
        & exceeds_z_threshold(F.col("z_score"), deviations)
    )


def _baseline_from_histogram(
    histogram: DataFrame, mean_estimate: float
) -> tuple[int, AmountBaseline]:
    """Compute the line count and baseline from an amount histogram, given an estimated mean."""
    line_count = F.col("lines")
    while True:
        count, total, sum_squares, distinct_amounts = histogram.agg(
            F.sum(line_count),
            F.sum("revenue"),
            F.sum(line_count * (F.col("amount") - mean_estimate) ** 2),
            F.count("*"),
        ).first()
        if not count:
            return 0, AmountBaseline(None, None)
        mean = float(total / count)
        if distinct_amounts == 1:
            return count, AmountBaseline(mean, 0.0 if count > 1 else None)
        centred_sum_squares = sum_squares - count * (mean - mean_estimate) ** 2
        if centred_sum_squares >= sum_squares / 100:
            return count, AmountBaseline(
                mean, math.sqrt(centred_sum_squares / (count - 1))
            )
        # A poor estimate caused catastrophic cancellation, so retry with the computed mean.
        mean_estimate = mean


def compute_iterative_anomaly_bounds(
    sales: DataFrame, deviations: float = DEVIATIONS
) -> DataFrame:
    """Apply sigma clipping until no more lines are removed, returning one row per iteration.

    Lines are scanned once to build a histogram of distinct amounts. The remaining amounts always
    form a contiguous range, so each iteration is one aggregation over that much smaller table.
    """
    amount = F.col("amount")
    histogram, metrics = measured(
        sales.groupBy(F.col("total_amount").cast("double").alias("amount")).agg(
            F.count("*").alias("lines"), F.sum("total_amount").alias("revenue")
        ),
        mean=ratio(F.sum("revenue"), F.sum("lines")),
    )
    report = []
    low, high = -math.inf, math.inf
    count, baseline = _baseline_from_histogram(histogram, metrics["mean"] or 0.0)
    while count:
        remaining, next_baseline = count, baseline
        if baseline.deviation:
            margin = (deviations + Z_TOLERANCE) * baseline.deviation
            low = max(low, baseline.mean - margin)
            high = min(high, baseline.mean + margin)
            remaining, next_baseline = _baseline_from_histogram(
                histogram.filter(amount.between(low, high)), baseline.mean
            )
        report.append(
            (
                len(report) + 1,
                count,
                baseline.mean,
                baseline.deviation,
                count - remaining,
            )
        )
        if remaining == count:
            break
        count, baseline = remaining, next_baseline
    rows = [dict(zip(_TRIMMING_REPORT_SCHEMA.names, values)) for values in report]
    return sales.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _TRIMMING_REPORT_SCHEMA)
    )
