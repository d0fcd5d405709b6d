"""Lapse (churn) prediction: which customers will be inactive long enough to become at risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.buying import (
    aggregate_daily_visits,
    fit_buying_model,
    summarize_customer_history,
)
from tillbook.operators.customers import RFM_COLUMNS, SegmentRules

HORIZON_DAYS = SegmentRules().at_risk_recency


def _with_lapse_probability(customers: DataFrame, horizon_days: int) -> DataFrame:
    repurchase_probability = fit_buying_model(customers).returns_within(horizon_days)
    return customers.withColumn("lapse_probability", 1 - repurchase_probability)


def backtest_lapse_model(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict as of ``horizon_days`` before the latest sale and add the actual ``lapsed`` label."""
    visits, last_day = aggregate_daily_visits(sales)
    cutoff = last_day - horizon_days
    customers = summarize_customer_history(
        visits, cutoff, (F.max("day") < cutoff).alias("lapsed")
    )
    return _with_lapse_probability(customers, horizon_days + 1).select(
        *RFM_COLUMNS, "lapsed", "lapse_probability"
    )


def predict_lapse(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Predict each customer's probability of no purchase in the next ``horizon_days``.

    The horizon is measured from the latest sale in the data.
    """
    visits, last_day = aggregate_daily_visits(sales)
    scored = _with_lapse_probability(
        summarize_customer_history(visits, last_day + 1), horizon_days
    )
    return scored.withColumn("recency", F.col("recency") - 1).select(
        *RFM_COLUMNS, "lapse_probability"
    )
