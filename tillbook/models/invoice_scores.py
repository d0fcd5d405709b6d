"""Invoice anomaly scoring by Mahalanobis distance from a fitted baseline.

Each invoice is described by a few log-scale signals, measured relative to the typical values for
its products, its customer or the time of day. A multivariate Gaussian is fitted to the signals,
then refitted without outliers so that they cannot mask themselves by inflating the covariance.
The Mahalanobis distance also detects unusual combinations of signals, such as a high-value
invoice with very few lines.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.operators.joins import Lookup, lookup
from tillbook.scratch import materialize

# Order matters: each signal is conditioned on the preceding ones, so list causes before effects.
SIGNALS = (
    "lines",
    "rare_products",
    "time_of_day",
    "mixed_returns",
    "price",
    "quantity",
    "value",
    "customer_habit",
)

# Under the Gaussian model, fewer than 1 in 50,000 normal invoices exceed this distance.
REVIEW_THRESHOLD = 6.0

# Floor on each signal's standard deviation. Without it, a price off by a cent could rank highest.
_MIN_STDDEV = 0.2

# Number of other invoices at which a customer's baseline gets a weight of 0.5.
_BASELINE_INVOICES = 5


@dataclass(frozen=True)
class InvoiceBaseline:
    """The mean and covariance of ``SIGNALS`` over normal invoices."""

    mean: np.ndarray
    covariance: np.ndarray

    def score(self, signals: DataFrame) -> DataFrame:
        """Add the ``anomaly_score`` and its largest contributor, ``main_signal``.

        The squared distance decomposes into one term per signal: its squared standardised
        residual, conditional on the preceding signals.
        """
        centred = [F.col(name) - float(mean) for name, mean in zip(SIGNALS, self.mean)]
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        sq_residuals = (
            sum(col * float(weight) for col, weight in zip(centred[: row + 1], weights))
            ** 2
            for row, weights in enumerate(whitening)
        )
        terms = F.col("terms")
        max_position = F.array_position(terms, F.array_max(terms)).cast("int")
        score_columns = {
            "anomaly_score": F.sqrt(sum(terms[index] for index in range(len(SIGNALS)))),
            "main_signal": F.element_at(F.lit(list(SIGNALS)), max_position),
        }
        return (
            with_columns_no_pushdown(signals, terms=F.array(*sq_residuals))
            .withColumns(score_columns)
            .drop("terms")
        )


def _fit_baseline(signals: DataFrame) -> InvoiceBaseline:
    dim = len(SIGNALS)
    rows, columns = np.tril_indices(dim)
    cross_products = (
        F.col(SIGNALS[i]) * F.col(SIGNALS[j]) for i, j in zip(rows, columns)
    )
    moments = signals.agg(*map(F.avg, SIGNALS), *map(F.avg, cross_products)).first()
    moments = np.array([moment or 0.0 for moment in moments])
    mean = moments[:dim]
    second_moments = np.zeros((dim, dim))
    second_moments[rows, columns] = second_moments[columns, rows] = moments[dim:]
    return InvoiceBaseline(
        mean, second_moments - np.outer(mean, mean) + _MIN_STDDEV**2 * np.eye(dim)
    )


def _aggregate_invoices(sales: DataFrame) -> DataFrame:
    """Aggregate lines to one row per invoice, with signals relative to per-product baselines."""
    log_price = F.log(F.abs(F.col("unit_price").cast("double")) + 0.01)
    log_units = F.log1p(F.abs(F.col("quantity").cast("double")))
    product_stats = Lookup(
        sales.groupBy("description").agg(
            F.percentile_approx(log_price, 0.5, 100).alias("usual_price"),
            F.percentile_approx(log_units, 0.5, 100).alias("usual_units"),
            F.count("*").alias("product_lines"),
        ),
        lines=F.coalesce(F.sum("product_lines"), F.lit(0)),
    )
    return_rate = F.avg((F.col("total_amount") < 0).cast("int"))
    first_line = F.min(F.struct("invoice_ts", "customer_id"))
    return (
        product_stats.join_to(sales, ["description"])
        .groupBy("invoice_no")
        .agg(
            first_line["customer_id"].alias("customer_id"),
            first_line["invoice_ts"].alias("invoice_ts"),
            F.count("*").alias("line_count"),
            F.sum("total_amount").alias("invoice_total"),
            F.log1p(F.sum(F.abs("total_amount"))).alias("value"),
            F.log(F.count("*")).alias("lines"),
            F.max(F.abs(log_price - F.col("usual_price"))).alias("price"),
            F.max(log_units - F.col("usual_units")).alias("quantity"),
            F.avg(F.log(product_stats.metrics["lines"] / F.col("product_lines"))).alias(
                "rare_products"
            ),
            (4 * return_rate * (1 - return_rate)).alias("mixed_returns"),
        )
    )


def compute_invoice_signals(sales: DataFrame) -> DataFrame:
    """Compute all ``SIGNALS`` per invoice, taking customer and timestamp from its earliest line."""
    invoices = materialize(_aggregate_invoices(sales)).withColumn(
        "hour", F.hour("invoice_ts")
    )
    customer_stats = invoices.groupBy("customer_id").agg(
        F.sum("value").alias("all_values"), (F.count("*") - 1).alias("others")
    )
    n_others, value = F.col("others"), F.col("value")
    residual = (n_others * value - (F.col("all_values") - value)) / (
        n_others + _BASELINE_INVOICES
    )
    surprisal = F.log(F.max("count").over(Window.partitionBy()) / F.col("count"))
    hourly_scores = (
        invoices.groupBy("hour").count().select("hour", surprisal.alias("time_of_day"))
    )
    return (
        lookup(invoices, customer_stats, ["customer_id"])
        .withColumn("customer_habit", residual)
        .join(F.broadcast(hourly_scores), "hour")
        .select(
            "invoice_no",
            "customer_id",
            "invoice_ts",
            "line_count",
            "invoice_total",
            *SIGNALS
        )
    )


def score_invoices(
    sales: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each invoice with its ``anomaly_score``, ``main_signal`` and ``needs_review`` flag."""
    signals = materialize(compute_invoice_signals(sales))
    inliers = (
        _fit_baseline(signals)
        .score(signals)
        .filter(F.col("anomaly_score") <= REVIEW_THRESHOLD)
    )
    scored = _fit_baseline(inliers).score(signals)
    return scored.withColumn(
        "needs_review", F.col("anomaly_score") > review_threshold
    ).drop(*SIGNALS)
