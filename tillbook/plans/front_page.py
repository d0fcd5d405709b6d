"""Export the dashboard front page as JSON files built from a single published summary."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import forecast_label
from tillbook.functions.money import growth_pct, round_money, sum_or_zero
from tillbook.operators.forecast import combine_actuals_and_forecast
from tillbook.operators.frames import union_all
from tillbook.plans.dashboard import (
    build_chart_points,
    chart_series,
    collect_by_position,
)
from tillbook.scratch import materialize
from tillbook.sources.exports import read_export, replace_export
from tillbook.sources.store import Store
from tillbook.sources.summaries import Summary

CUSTOMERS_SHOWN = 8
RULES_SHOWN = 5

_PANEL_SCHEMA = (
    "panel string, position bigint, label string, value double, second_value double"
)


def _build_panel(
    name: str,
    df: DataFrame,
    label: Column,
    value: Column,
    second_value: Column | None = None,
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        F.col("position").cast("bigint"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
        F.lit(second_value).cast("double").alias("second_value"),
    )


def _build_tiles_panel(summary: Summary) -> DataFrame:
    revenue = F.col("monthly_revenue")
    growth = growth_pct(revenue, F.lag(revenue).over(Window.orderBy("position")))
    monthly_growth = summary.section("monthly_trend").select(
        F.col("position").alias("month_no"), growth.alias("growth")
    )
    other_sections = map(
        summary.section, ["overall_summary", "transactions", "geo_distribution"]
    )
    metrics = {
        "total_revenue": round_money(sum_or_zero("total_revenue")),
        "growth_pct": F.max_by("growth", "month_no"),
        "transaction_count": F.max("transaction_count"),
        "country_count": F.count("country"),
    }
    values = F.array(*(metric.cast("double") for metric in metrics.values()))
    tiles = (
        union_all([monthly_growth, *other_sections])
        .agg(values.alias("values"))
        .select(F.posexplode("values").alias("index", "value"))
        .withColumn("position", F.col("index") + 1)
    )
    return _build_panel(
        "tiles", tiles, F.get(F.lit(list(metrics)), "index"), F.col("value")
    )


def _build_trend_panel(summary: Summary) -> DataFrame:
    actuals = summary.section("monthly_trend").withColumnRenamed(
        "position", "time_index"
    )
    forecast = summary.section("forecast").withColumn(
        "label", forecast_label(F.col("position"))
    )
    series = combine_actuals_and_forecast(actuals, forecast).withColumnRenamed(
        "time_index", "position"
    )
    return _build_panel("trend", series, *map(F.col, ("label", "actual", "forecast")))


def panels(summary: Summary) -> DataFrame:
    """Build the panels for KPI tiles, the trend with its forecast, top customers and top rules."""
    top_customers = summary.section("rfm_analysis").filter(
        F.col("position") <= CUSTOMERS_SHOWN
    )
    top_rules = summary.section("rule_labels").filter(F.col("position") <= RULES_SHOWN)
    rule_label = F.concat("if_items", F.lit(" => "), "then_item")
    spend = round_money("monetary")
    panels_df = union_all(
        [
            _build_tiles_panel(summary),
            _build_trend_panel(summary),
            _build_panel(
                "customers",
                top_customers,
                F.col("customer_id"),
                spend,
                F.col("recency"),
            ),
            _build_panel("rules", top_rules, rule_label, F.col("confidence_pct")),
        ]
    )
    return panels_df if summary.folder else panels_df.limit(0)


def export_front_page(store: Store, destination: str) -> None:
    """Write ``panels``, ``charts`` and ``trend`` for the latest summary under ``destination``.

    ``trend`` is a single object with equal-length ``label``, ``actual`` and ``forecast`` arrays.
    """
    summary = store.summaries.open()
    panels_df = materialize(panels(summary))
    points = collect_by_position(F.struct("label", "value", "second_value"))
    trend_fields = {"label": "label", "actual": "value", "forecast": "second_value"}
    outputs = {
        "panels": panels_df.coalesce(1).sortWithinPartitions("panel", "position"),
        "charts": chart_series(build_chart_points(summary)),
        "trend": panels_df.filter(F.col("panel") == "trend").agg(
            *(points[field].alias(name) for name, field in trend_fields.items())
        ),
    }

    def write_outputs(folder: str) -> None:
        for name, df in outputs.items():
            df.write.json(f"{folder}/{name}", ignoreNullFields=False)

    replace_export(store.spark, destination, write_outputs)


def read_exported_panels(spark: SparkSession, destination: str) -> DataFrame:
    """Read the panels of an exported front page."""
    return read_export(spark, f"{destination}/panels", "json", _PANEL_SCHEMA)
