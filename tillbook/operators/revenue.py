"""Revenue in total, by month and by country. All revenue is net of returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import month_number_label
from tillbook.functions.money import growth_pct, round_money, sum_or_zero, units
from tillbook.functions.times import month_number, year_and_month
from tillbook.operators.ranking import with_position

ROLLUP_GRAINS = {
    "country_month": ("country", "year", "month"),
    "country_year": ("country", "year"),
    "country": ("country",),
    "month": ("year", "month"),
    "year": ("year",),
    "total": (),
}


def aggregate_at_grains(
    df: DataFrame, grains: dict[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one pass, labelling each row with its ``grain``.

    The label also distinguishes a key that is null in the data from one outside the grouping set.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    grain_labels = []
    for name, grain in grains.items():
        grouping_mask = int("".join("0" if key in grain else "1" for key in keys), 2)
        grain_labels.append(F.when(F.grouping_id() == grouping_mask, name))
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *keys)
    result = grouped.agg(F.coalesce(*grain_labels).alias("grain"), *measures)
    return result.select("grain", *(name for name in result.columns if name != "grain"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return one row with total revenue (0 for empty input) and ``as_of``, the latest sale time."""
    return sales.agg(
        sum_or_zero("total_amount").alias("total_revenue"),
        F.max("invoice_ts").alias("as_of"),
    )


def get_latest_invoice_time(sales: DataFrame) -> DataFrame:
    """Return one row with ``as_of``, the latest sale time, used as the reference for recency."""
    return total_revenue(sales).select("as_of")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and line count per calendar month, omitting months with no lines."""
    return sales.groupBy(*year_and_month()).agg(
        F.sum("total_amount").alias("monthly_revenue"), F.count("*").alias("line_count")
    )


def with_month_index(monthly_totals: DataFrame) -> DataFrame:
    """Add a 1-based ``time_index`` to data with one row per month. Missing months are not counted.

    The calendar bounds the row count, so this window, like the others over months, is small.
    """
    row_number = F.row_number().over(Window.orderBy("year", "month"))
    return monthly_totals.withColumn("time_index", row_number.cast("double"))


def country_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue per country; lines with a null country form their own group."""
    return sales.groupBy("country").agg(F.sum("total_amount").alias("revenue"))


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and line count per hour of sale and country."""
    hour_start = F.col("invoice_ts") - F.make_dt_interval(mins=F.minute("invoice_ts"))
    return sales.groupBy(hour_start.alias("hour_start"), "country").agg(
        F.sum("total_amount").alias("revenue"), F.count("*").alias("line_count")
    )


def rank_countries(country_totals: DataFrame) -> DataFrame:
    """Add a ``position`` to each row of ``country_revenue``, ranked by revenue descending."""
    return with_position(
        country_totals, [F.desc("revenue"), F.asc_nulls_last("country")]
    )


def headline_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with total revenue, growth, invoice count and country count.

    Growth compares the last two months that have sales.
    """
    invoices = sales.groupBy(
        "invoice_no", "country", month_number().alias("month_no")
    ).agg(F.sum("total_amount").alias("revenue"))
    grains = {
        "invoice": ("invoice_no",),
        "country": ("country",),
        "month": ("month_no",),
    }
    # One row per month, plus one for the invoice count and one for the country count.
    grain_totals = (
        aggregate_at_grains(invoices, grains, F.sum("revenue").alias("revenue"))
        .groupBy("grain", "month_no")
        .agg(
            F.sum(F.when(F.col("grain") == "month", F.col("revenue"))).alias("revenue"),
            F.count("invoice_no").alias("invoices"),
            F.count("country").alias("countries"),
        )
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("grain").orderBy("month_no")
    )
    return grain_totals.withColumn(
        "growth", growth_pct(F.col("revenue"), previous_revenue)
    ).agg(
        round_money(sum_or_zero("revenue")).alias("total_revenue"),
        F.max_by("growth", "month_no").alias("growth_pct"),
        sum_or_zero("invoices").alias("transaction_count"),
        sum_or_zero("countries").alias("country_count"),
    )


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute headline KPIs per month, with month-over-month and year-over-year growth."""
    monthly_totals = (
        sales.groupBy(
            month_number().alias("month_no"), "invoice_no", "customer_id", "country"
        )
        .agg(F.sum("total_amount").alias("revenue"))
        .groupBy("month_no")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_distinct("invoice_no").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
        )
    )
    month_window = Window.orderBy("month_no")
    revenue = F.col("revenue")
    prior_year_revenue = F.max(revenue).over(month_window.rangeBetween(-12, -12))
    return monthly_totals.select(
        month_number_label(F.col("month_no")).alias("label"),
        revenue,
        F.sum(revenue).over(month_window).alias("running_revenue"),
        "transaction_count",
        "customer_count",
        "country_count",
        growth_pct(revenue, F.lag(revenue).over(month_window)).alias("growth_pct"),
        growth_pct(revenue, prior_year_revenue).alias("yearly_growth_pct"),
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Compute revenue, units and exact invoice and customer counts at each of ``ROLLUP_GRAINS``."""
    # Grouping sets replicate every row once per grain, so pre-aggregate lines by invoice.
    invoices = sales.groupBy(
        "country", *year_and_month(), "invoice_no", "customer_id"
    ).agg(F.sum("total_amount").alias("revenue"), F.sum(units()).alias("units"))
    return aggregate_at_grains(
        invoices,
        ROLLUP_GRAINS,
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("total_quantity"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def revenue_breakdowns(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units and line count in total and by product, month, country and customer.

    A single pass produces a long-format table keyed by ``breakdown`` and ``group_key``, whose
    measures are additive across batches.
    """
    grains = {
        "total": (),
        "product": ("description",),
        "month": ("month_no",),
        "country": ("country",),
        "customer": ("customer_id",),
    }
    group_key = F.coalesce(
        "description",
        month_number_label(F.col("month_no")),
        "country",
        F.col("customer_id").cast("string"),
    )
    return aggregate_at_grains(
        sales.withColumn("month_no", month_number()),
        grains,
        F.sum("total_amount").alias("revenue"),
        F.sum(units()).alias("total_quantity"),
        F.count("*").alias("line_count"),
    ).select(
        F.col("grain").alias("breakdown"),
        group_key.alias("group_key"),
        "revenue",
        "total_quantity",
        "line_count",
    )
