"""Purchase frequency and churn, using the modified BG/NBD model (Batislam et al., 2007).

Each customer visits at a constant rate, gamma-distributed across customers, and churns permanently
after each visit with a beta-distributed probability. Exposure is each customer's own observation
period, so the model can be fitted on a history of any length and predict over any horizon.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import sale_date
from tillbook.scratch import measured, stage

# For fitting, counts and days are rounded to this many bins per natural-log unit. The collected
# table is then bounded by the date range, at about 100,000 rows for ten years.
_STEPS_PER_LOG = 12

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def aggregate_daily_visits(sales: DataFrame) -> tuple[DataFrame, int]:
    """Return ``lines`` and ``amount`` per customer and epoch ``day``, plus the latest day."""
    visits = sales.groupBy("customer_id", F.unix_date(sale_date()).alias("day")).agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("amount")
    )
    visits, metrics = measured(visits, stage, last=F.max("day"))
    return visits, metrics["last"] or 0


def summarize_customer_history(
    visits: DataFrame, cutoff: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each customer's RFM features before day ``cutoff``, plus any ``extra_aggs``."""

    def before_cutoff(col_name: str) -> Column:
        return F.when(F.col("day") < cutoff, F.col(col_name))

    customers = visits.groupBy("customer_id").agg(
        (cutoff - F.max(before_cutoff("day"))).alias("recency"),
        F.sum(before_cutoff("lines")).alias("frequency"),
        F.sum(before_cutoff("amount")).alias("monetary"),
        (F.count(before_cutoff("day")) - 1).alias("repeats"),
        (F.max(before_cutoff("day")) - F.min(before_cutoff("day"))).alias(
            "active_days"
        ),
        (cutoff - 1 - F.min(before_cutoff("day"))).alias("observed_days"),
        *extra_aggs,
    )
    return stage(customers.filter(F.col("repeats") >= 0))


@dataclass(frozen=True)
class BuyingModel:
    """Visit rate ~ Gamma(``visits``, ``days``); churn probability ~ Beta(``leave``, ``stay``).

    The defaults (one visit every two months and low churn) are a weak prior. They matter only when
    the history is too short to determine the parameters.
    """

    visits: float = 1.0
    days: float = 60.0
    leave: float = 1.0
    stay: float = 30.0

    def rate(self) -> Column:
        """Return a customer's expected visits per day while active."""
        return (self.visits + F.col("repeats")) / (self.days + F.col("observed_days"))

    def still_there(self) -> Column:
        """Return P(alive), the probability that a customer has not churned."""
        active_ratio = (self.days + F.col("active_days")) / (
            self.days + F.col("observed_days")
        )
        alive_weight = (self.stay + F.col("repeats")) * F.pow(
            active_ratio, self.visits + F.col("repeats")
        )
        return alive_weight / (alive_weight + self.leave)

    def returns_within(self, days: int) -> Column:
        """Return the probability of at least one visit in the next ``days`` days."""
        exposure = self.days + F.col("observed_days")
        p_no_visit = F.pow(exposure / (exposure + days), self.visits + F.col("repeats"))
        return self.still_there() * (1 - p_no_visit)

    def visits_within(self, days: int) -> Column:
        """Approximate an active customer's expected visits in the next ``days`` days."""
        p_churn = self.leave / (self.leave + self.stay + F.col("repeats") + 1)
        return -F.expm1(-self.rate() * days * p_churn) / p_churn


def _log_likelihood(params: np.ndarray, profiles: np.ndarray) -> float:
    # Standard BG/NBD notation: visit rate ~ Gamma(r, alpha), churn probability ~ Beta(a, b).
    r, alpha, a, b = params
    repeats, active_days, observed_days, weights = profiles
    unique_repeats, inverse = np.unique(repeats, return_inverse=True)
    gamma_terms = (
        _log_gamma(r + unique_repeats)
        + _log_gamma(b + unique_repeats + 1)
        - _log_gamma(a + b + unique_repeats + 1)
        + (math.lgamma(a + b) - math.lgamma(r) - math.lgamma(b))
    )
    log_alive = -(r + repeats) * np.log(alpha + observed_days)
    log_churned = np.log(a / (b + repeats)) - (r + repeats) * np.log(
        alpha + active_days
    )
    return weights @ (
        gamma_terms[inverse]
        + r * math.log(alpha)
        + np.logaddexp(log_alive, log_churned)
    )


def fit_buying_model(customers: DataFrame) -> BuyingModel:
    """Fit the maximum a posteriori model to the output of ``summarize_customer_history``.

    Spark counts the customers in each binned profile, and the optimisation runs on the driver.
    """

    def round_log_scale(col_name: str) -> Column:
        return F.expm1(F.round(F.log1p(col_name) * _STEPS_PER_LOG) / _STEPS_PER_LOG)

    profile_counts = customers.groupBy(
        *map(round_log_scale, ("repeats", "active_days", "observed_days"))
    ).count()
    profiles = np.array(sorted(profile_counts.collect()), float).reshape(-1, 4).T
    prior_mean = np.log(astuple(BuyingModel()))

    def log_posterior(point: np.ndarray) -> float:
        return (
            _log_likelihood(np.exp(point), profiles)
            - ((point - prior_mean) ** 2).sum() / 2
        )

    # Pattern search. Scaling both parameters of a distribution preserves its mean, which lets the
    # search follow the posterior's narrow ridges.
    directions = np.vstack([np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])
    point, step = prior_mean, 1.0
    while step > 1e-3:
        best = max(
            [point, *(point + step * directions), *(point - step * directions)],
            key=log_posterior,
        )
        point, step = best, step / 2 if best is point else step
    return BuyingModel(*np.exp(point).tolist())
