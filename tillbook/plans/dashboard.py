"""Reshape a published summary for dashboards without rereading the sales lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import (
    forecast_label,
    items_label,
    month_label,
    product_label,
)
from tillbook.operators.frames import to_report_types, union_all
from tillbook.sources.store import Store
from tillbook.sources.summaries import SECTION_SCHEMAS, Summary
from tillbook.sources.tables import Table

# Maps each chart to its source summary section.
CHARTS = {
    "products": "top_products",
    "trend": "monthly_trend",
    "segments": "customer_segments",
    "countries": "geo_distribution",
    "forecast": "forecast",
}


def _get_label_value_columns() -> dict[str, tuple[Column, str]]:
    rule_label = F.concat(
        items_label("antecedent"), F.lit(" => "), items_label("consequent")
    )
    return {
        "overall_summary": (F.lit(None), "total_revenue"),
        "top_products": (F.col("description"), "total_revenue"),
        "all_products": (F.col("description"), "total_revenue"),
        "monthly_trend": (
            month_label(F.col("year"), F.col("month")),
            "monthly_revenue",
        ),
        "customer_frequency": (F.col("customer_id"), "purchase_count"),
        "rfm_analysis": (F.col("customer_id"), "monetary"),
        "customer_segments": (F.col("segment"), "customer_count"),
        "geo_distribution": (F.col("country"), "revenue"),
        "market_basket": (rule_label, "confidence"),
        "forecast": (forecast_label(F.col("position")), "forecast_revenue"),
        "anomalies": (F.col("invoice_no"), "total_amount"),
    }


def get_summary_entries(
    summary: Summary, sections: Sequence[str] = tuple(SECTION_SCHEMAS)
) -> DataFrame:
    """Return the entries of ``sections`` in long format: section, position, label and value.

    If no summary is published, the result is empty, without even a total row.
    """
    label_value_cols = _get_label_value_columns()
    entries = union_all(
        summary.section(name).select(
            F.lit(name).alias("section"),
            "position",
            label_value_cols[name][0].cast("string").alias("label"),
            F.col(label_value_cols[name][1]).cast("double").alias("value"),
        )
        for name in sections
    )
    return entries if summary.folder else entries.limit(0)


def collect_by_position(entry: Column) -> Column:
    """Aggregate the non-null entries into an array ordered by ``position``."""
    indexed_entry = F.when(
        entry.isNotNull(), F.struct("position", entry.alias("entry"))
    )
    return F.sort_array(F.collect_list(indexed_entry))["entry"]


def summary_document(summary: Summary) -> DataFrame:
    """Return one row with the total as a struct and every other section as an array of structs."""

    def nest_section(name: str) -> DataFrame:
        entries = to_report_types(summary.section(name))
        return entries.select("position", F.struct(*entries.columns[1:]).alias(name))

    section_arrays = union_all(map(nest_section, SECTION_SCHEMAS)).agg(
        *(collect_by_position(F.col(name)).alias(name) for name in SECTION_SCHEMAS)
    )
    return section_arrays.withColumn("overall_summary", F.get("overall_summary", 0))


def build_chart_points(summary: Summary, label_width: int = 20) -> DataFrame:
    """Return one row per data point for all ``CHARTS``: chart, position, label and value."""
    chart = F.coalesce(
        *(F.when(F.col("section") == section, name) for name, section in CHARTS.items())
    )
    label = F.col("label")
    display_label = F.when(
        chart == "products", product_label(label, label_width)
    ).otherwise(label)
    return get_summary_entries(summary, list(CHARTS.values())).select(
        chart.alias("chart"), "position", display_label.alias("label"), "value"
    )


def chart_series(points: DataFrame) -> DataFrame:
    """Return one row per chart with parallel JSON label and value arrays, empty if it has no data."""
    all_charts = points.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHARTS))).alias("chart")
    )
    sorted_points = collect_by_position(
        F.when(F.col("position").isNotNull(), F.struct("label", "value"))
    )
    return (
        union_all([points, all_charts])
        .groupBy("chart")
        .agg(
            F.to_json(sorted_points["label"]).alias("labels_json"),
            F.to_json(sorted_points["value"]).alias("values_json"),
        )
    )


def export_document(store: Store) -> Table:
    """Overwrite the document table from the current summary and return the table."""
    table = store.table("dashboard/document")
    table.replace(summary_document(store.summaries.open()))
    return table


def export_charts(store: Store) -> Table:
    """Overwrite the chart series table from the current summary and return the table."""
    table = store.table("dashboard/charts")
    table.replace(chart_series(build_chart_points(store.summaries.open())))
    return table
