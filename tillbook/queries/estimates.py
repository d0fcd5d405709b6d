"""Queries based on sketches and ML models. Results are approximate, within stated bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    clusters,
    customer_value,
    invoice_scores,
    lapse,
    recommendations,
)
from tillbook.operators import sketches
from tillbook.operators.cleaning import get_valid_lines
from tillbook.operators.customers import compute_rfm_metrics
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import landing_lines, create_temp_store, sales
from tillbook.scratch import stage


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices and customers by country and month by merging stored sketches."""
    sketch_table = create_temp_store(spark).table("reach_sketches")
    sketch_table.replace(sketches.reach_sketches(sales(spark, data_dir)))
    return sketches.estimate_reach(sketch_table.read())


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount percentiles per country, as mean and standard deviation can mislead."""
    return sketches.amount_percentiles(sales(spark, data_dir))


def approx_product_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's quartiles and count the lines beyond its outlier fences."""
    return to_report_types(sketches.product_fences(stage(sales(spark, data_dir))))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return to_report_types(
        clusters.assign_rfm_clusters(compute_rfm_metrics(sales(spark, data_dir)))
    )


def lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lapse (churn) predictions made as of 180 days before the latest sale."""
    return to_report_types(lapse.backtest_lapse_model(sales(spark, data_dir)))


def lapse_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's lapse probability over the next 180 days, for proactive retention."""
    return to_report_types(lapse.predict_lapse(sales(spark, data_dir)))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's spend in the last six months with a forecast from earlier data."""
    return to_report_types(customer_value.forecast_spend(sales(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer from purchase history, and flag those bought later."""
    recommended_products = recommendations.recommend(sales(spark, data_dir))
    return recommendations.with_hits(
        recommended_products, get_valid_lines(landing_lines(spark, data_dir))
    )


def learned_invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's anomaly score and its most anomalous feature."""
    return to_report_types(invoice_scores.score_invoices(stage(sales(spark, data_dir))))
