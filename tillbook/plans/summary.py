"""Builders for the eleven summary sections, grouped by shared aggregate."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.operators import anomalies, customers, forecast, products, revenue, rules
from tillbook.operators.ranking import top_n
from tillbook.plans.totals import (
    COUNTRIES,
    CUSTOMERS,
    MONTHS,
    PRODUCT_LINES,
    PRODUCTS,
    Aggregate,
)
from tillbook.scratch import materialize
from tillbook.sources.summaries import SectionBuilder

_SEGMENT_COUNT = 4

Sections = dict[str, DataFrame]


def _build_basket_sections(sales: DataFrame, totals: DataFrame) -> Sections:
    invoice_count_df = materialize(
        sales.agg(F.count_distinct("invoice_no").alias("transaction_count"))
    )
    product_counts = totals.withColumn("baskets", invoice_count_df.scalar())
    top_rules = materialize(
        rules.get_top_rules(rules.mine_association_rules(sales, counts=product_counts))
    )
    return {
        "market_basket": top_rules.withColumn("consequent", F.array("consequent")),
        "rule_labels": rules.rule_labels(top_rules),
        "transactions": invoice_count_df.withColumn("position", F.lit(1)),
    }


def _build_anomaly_sections(sales: DataFrame) -> Sections:
    return {"anomalies": anomalies.top_anomalies(sales)}


def _build_month_sections(totals: DataFrame) -> Sections:
    monthly_totals = materialize(revenue.with_month_index(totals))
    grand_total = monthly_totals.agg(
        sum_or_zero("monthly_revenue").alias("total_revenue")
    )
    revenue_forecast = forecast.forecast_revenue(
        forecast.fit_revenue_trend(monthly_totals)
    )
    return {
        "overall_summary": grand_total.withColumn("position", F.lit(1)),
        "monthly_trend": monthly_totals.withColumnRenamed("time_index", "position"),
        "forecast": revenue_forecast.withColumnRenamed("step", "position"),
    }


def _build_product_sections(totals: DataFrame) -> Sections:
    catalog = materialize(products.build_product_catalog(totals))
    top_products = products.top_products(catalog.drop("position"))
    return {"top_products": top_products, "all_products": catalog}


def _build_customer_sections(totals: DataFrame) -> Sections:
    rfm = customers.with_recency(materialize(totals))
    frequencies = rfm.withColumnRenamed("frequency", "purchase_count")
    segments = customers.count_customers_by_segment(customers.assign_rfm_segments(rfm))
    return {
        "customer_frequency": customers.top_customers(frequencies),
        "rfm_analysis": customers.rfm_listing(rfm),
        "customer_segments": top_n(segments, ["segment"], _SEGMENT_COUNT),
    }


def _build_country_sections(totals: DataFrame) -> Sections:
    return {"geo_distribution": revenue.rank_countries(totals)}


def get_section_builders(
    sales: DataFrame, load_totals: Callable[[Aggregate], DataFrame] | None = None
) -> list[SectionBuilder]:
    """Return independent builders that together produce all summary sections.

    ``sales`` should be a stored table so that each builder reads only the columns it needs.
    Nine sections derive from four aggregates, which ``load_totals`` can supply without scanning
    lines. A fifth aggregate identifies candidate frequent products for association rule mining.
    """

    def build_from_totals(
        aggregate: Aggregate, build_sections: Callable[[DataFrame], Sections]
    ) -> Sections:
        return build_sections(
            load_totals(aggregate) if load_totals else aggregate.summarize(sales)
        )

    return [
        partial(
            build_from_totals, PRODUCT_LINES, partial(_build_basket_sections, sales)
        ),
        partial(_build_anomaly_sections, sales),
        partial(build_from_totals, MONTHS, _build_month_sections),
        partial(build_from_totals, PRODUCTS, _build_product_sections),
        partial(build_from_totals, CUSTOMERS, _build_customer_sections),
        partial(build_from_totals, COUNTRIES, _build_country_sections),
    ]
