"""Per-customer spend forecasts for prioritising offers and outreach."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.models.buying import (
    aggregate_daily_visits,
    fit_buying_model,
    summarize_customer_history,
)

HORIZON_DAYS = 180

# Number of recent visits at which recent spend and the full history are weighted equally.
_CREDIBLE_VISITS = 12


def forecast_spend(
    sales: DataFrame,
    cutoff: datetime.date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each customer's ``predicted_spend`` from ``cutoff`` through ``horizon_days`` after it.

    The model is trained only on lines before the cutoff, which may be later than the latest sale.
    It defaults to ``horizon_days`` before the latest sale, so that ``actual_spend`` is complete.
    ``recent_spend`` covers an equally long window before the cutoff and is the naive baseline.

    The forecast is expected visits times spend per visit, with the latter shrunk towards the
    typical value across customers. Frequent buyers are weighted towards their recent spend, which
    reflects their growth. Customers unlikely to return will most likely spend nothing, so their
    forecast is discounted below the mean, and the forecasts sum to less than the expected total.
    """
    visits, last_day = aggregate_daily_visits(sales)
    cutoff_day = (
        (cutoff - datetime.date(1970, 1, 1)).days if cutoff else last_day - horizon_days
    )
    window_days = horizon_days + 1

    def amount_in_window(start_day: int) -> Column:
        return F.when(
            F.col("day").between(start_day, start_day + horizon_days), F.col("amount")
        )

    customers = summarize_customer_history(
        visits,
        cutoff_day,
        F.count(amount_in_window(cutoff_day - window_days)).alias("recent_visits"),
        sum_or_zero(amount_in_window(cutoff_day - window_days)).alias("recent_spend"),
        sum_or_zero(amount_in_window(cutoff_day)).alias("actual_spend"),
    )
    model = fit_buying_model(customers)
    total_spend, recent_spend = (
        F.greatest(F.col(name).cast("double"), F.lit(0.0))
        for name in ("monetary", "recent_spend")
    )
    prior = (
        customers.agg(F.avg(F.sqrt(total_spend / (F.col("repeats") + 1)))).first()[0]
        or 0
    ) ** 2
    long_run_spend = (
        model.visits_within(window_days)
        * (total_spend + prior)
        / (F.col("repeats") + 2)
    )
    credibility = F.col("recent_visits") / (F.col("recent_visits") + _CREDIBLE_VISITS)
    expected = model.still_there() * (
        credibility * recent_spend + (1 - credibility) * long_run_spend
    )
    predicted = expected * F.sqrt(model.returns_within(window_days))
    return customers.select(
        "customer_id",
        "recent_spend",
        "actual_spend",
        predicted.alias("predicted_spend"),
    )
