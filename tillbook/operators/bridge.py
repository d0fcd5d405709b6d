"""Revenue bridge: a price-volume decomposition of month-over-month revenue change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import month_number_label
from tillbook.functions.money import ratio, sum_or_zero, units
from tillbook.functions.times import month_number
from tillbook.scratch import stage

_METRICS = ("units", "sales", "returns")


def _with_base_metrics(monthly_metrics: DataFrame) -> DataFrame:
    """Pair each product's monthly metrics with the prior month's (``base_``), defaulting to 0."""
    month_window = Window.orderBy("month_no")
    months = (
        monthly_metrics.select("month_no")
        .distinct()
        .withColumns(
            {
                "itself": F.when(
                    F.row_number().over(month_window) > 1, F.col("month_no")
                ),
                "successor": F.lead("month_no").over(month_window),
            }
        )
    )
    stacked_periods = F.stack(
        F.lit(2), "itself", F.lit(""), "successor", F.lit("base_")
    )
    aggs = (
        sum_or_zero(F.when(F.col("role") == prefix, F.col(metric))).alias(
            prefix + metric
        )
        for prefix in ("", "base_")
        for metric in _METRICS
    )
    return (
        monthly_metrics.join(F.broadcast(months), "month_no")
        .select("description", *_METRICS, stacked_periods.alias("month_no", "role"))
        .dropna(subset="month_no")
        .groupBy("month_no", "description")
        .agg(*aggs)
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's revenue change from the previous month with sales into five effects.

    Products sold in both months contribute to ``volume_effect`` (at the base price) and
    ``price_effect``. Other products contribute to ``gained_effect`` or ``lost_effect``. Returns
    are reported separately as ``returns_effect``. The effects sum to the total change.
    """
    quantity = F.col("quantity")
    amount = F.col("total_amount")
    monthly_metrics = sales.groupBy(
        month_number().alias("month_no"), "description"
    ).agg(
        sum_or_zero(F.when(quantity > 0, units())).alias("units"),
        sum_or_zero(F.when(quantity > 0, amount)).alias("sales"),
        sum_or_zero(F.when(quantity < 0, amount)).alias("returns"),
    )

    def delta(metric: str) -> Column:
        return F.col(metric) - F.col(f"base_{metric}")

    sold_in_current = F.col("units") > 0
    sold_in_base = F.col("base_units") > 0
    volume_effect = delta("units") * ratio(F.col("base_sales"), F.col("base_units"))
    components = {
        "base_revenue": F.col("base_sales") + F.col("base_returns"),
        "revenue": F.col("sales") + F.col("returns"),
        "volume_effect": F.when(sold_in_current & sold_in_base, volume_effect),
        "price_effect": F.when(
            sold_in_current & sold_in_base, delta("sales") - volume_effect
        ),
        "gained_effect": F.when(~sold_in_base, F.col("sales")),
        "lost_effect": F.when(~sold_in_current, -F.col("base_sales")),
        "returns_effect": delta("returns"),
    }
    return (
        _with_base_metrics(stage(monthly_metrics))
        .groupBy(month_number_label(F.col("month_no")).alias("label"))
        .agg(*(sum_or_zero(expr).alias(name) for name, expr in components.items()))
    )
