"""Linear revenue forecasts (overall, per product and per country) and backtesting.

Trends are fitted by ordinary least squares using aggregations, so one job can fit millions of
series. A partial last month is treated as complete, and forecasts may be negative.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import forecast_label, month_label, month_number_label
from tillbook.functions.money import ratio
from tillbook.functions.statistics import (
    exact_mean,
    predict_linear_trend,
    snap_to_zero,
    fit_linear_trend,
)
from tillbook.functions.times import month_number, month_from_month_index
from tillbook.operators.frames import union_all
from tillbook.operators.joins import join_on
from tillbook.scratch import materialize

HORIZON = 3


def _explode_horizon(horizon: int) -> Column:
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    return F.explode(F.sequence(F.lit(1), F.lit(horizon).cast("bigint"))).alias("step")


def fit_revenue_trend(months: DataFrame) -> DataFrame:
    """Fit a trend to indexed monthly revenue, giving ``slope``, ``intercept`` and ``last_index``.

    A single month gives a flat trend, and empty input gives no rows.
    """
    index = F.col("time_index")
    fit = months.agg(
        *fit_linear_trend(F.col("monthly_revenue"), index),
        F.max(index).alias("last_index")
    )
    return fit.filter(F.col("last_index").isNotNull())


def forecast_revenue(fit: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Extrapolate the fitted trend to each of the next ``horizon`` time indices."""
    index = F.col("last_index") + F.col("step")
    return fit.select("*", _explode_horizon(horizon)).select(
        "step",
        index.alias("time_index"),
        forecast_label(F.col("step")).alias("label"),
        predict_linear_trend(index).alias("forecast_revenue"),
    )


def combine_actuals_and_forecast(months: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union the actual and forecast series. Both include the last actual month, so they connect."""
    index = F.col("time_index")
    actual = F.col("monthly_revenue").cast("double")
    history = months.select(
        index.cast("bigint"),
        month_label(F.col("year"), F.col("month")).alias("label"),
        actual.alias("actual"),
        F.when(index == F.max(index).over(Window.partitionBy()), actual).alias(
            "forecast"
        ),
    )
    future = forecast.select(
        index.cast("bigint"), "label", F.col("forecast_revenue").alias("forecast")
    )
    return union_all([history, future])


def trend_with_forecast(months: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit a trend to the indexed ``months`` and return the actuals with the forecast appended."""
    return combine_actuals_and_forecast(
        months, forecast_revenue(fit_revenue_trend(months), horizon)
    )


def backtest_forecast(months: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Run an expanding-window backtest, comparing each origin month's forecast with the actuals.

    ``naive_error`` is the error of a baseline that repeats the origin month's revenue.
    """
    index = F.col("time_index")
    revenue = F.col("monthly_revenue")
    actual = F.col("actual_revenue")
    window = Window.orderBy(index)
    origins = months.withColumns(
        {
            "slope": F.regr_slope(revenue, index).over(window),
            "intercept": F.regr_intercept(revenue, index).over(window),
            "next": F.array(
                *(F.lead(revenue, step + 1).over(window) for step in range(horizon))
            ),
        }
    )
    step = F.col("offset") + 1
    return (
        origins.select("*", F.posexplode("next").alias("offset", "actual_revenue"))
        .filter((index >= 2) & actual.isNotNull())
        .select(
            index.cast("bigint").alias("origin_index"),
            step.alias("step"),
            predict_linear_trend(index + step).alias("forecast_revenue"),
            actual,
            (predict_linear_trend(index + step) - actual).alias("forecast_error"),
            (revenue - actual).alias("naive_error"),
        )
    )


def _aggregate_monthly_revenue(
    sales: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return revenue per ``key`` and month, and a broadcast lookup of the months with sales."""
    monthly_revenue = materialize(
        sales.groupBy(key, month_number().alias("month_no")).agg(
            F.sum("total_amount").alias("revenue")
        )
    )
    global_window = Window.partitionBy()
    months = (
        monthly_revenue.select("month_no")
        .distinct()
        .withColumn(
            "index", F.row_number().over(Window.orderBy("month_no")).cast("bigint")
        )
        .withColumn("last_index", F.max("index").over(global_window))
        .withColumn("last_month_no", F.max("month_no").over(global_window))
    )
    # With at most one row per calendar month, the lookup is always small enough to broadcast.
    return monthly_revenue, F.broadcast(materialize(months))


def forecast_product_revenue(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each product with a linear trend fitted from its first month to the latest overall.

    Months in which a product did not sell count as 0. They add nothing to the sums of the
    closed-form fit, so no gap filling is needed.
    """
    monthly_revenue, months = _aggregate_monthly_revenue(sales, "description")
    sums = (
        monthly_revenue.join(months, "month_no")
        .groupBy("description", "last_index")
        .agg(
            F.min("index").alias("first_index"),
            F.sum("revenue").alias("sum_y"),
            F.sum(F.col("revenue") * F.col("index")).alias("sum_xy"),
        )
    )
    first_index = F.col("first_index")
    last_index = F.col("last_index")
    n = last_index - first_index + 1
    twice_comoment = 2 * F.col("sum_xy") - (first_index + last_index) * F.col("sum_y")
    slope = F.coalesce(6 * ratio(twice_comoment, n * (n * n - 1)), F.lit(0.0))
    centered_x = (n - 1) / 2 + F.col("step")
    return sums.select("*", _explode_horizon(horizon)).select(
        "description",
        "step",
        n.alias("month_count"),
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(ratio(F.col("sum_y"), n) + slope * centered_x).alias(
            "forecast_revenue"
        ),
    )


def forecast_seasonal_country_revenue(
    sales: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast monthly revenue with a linear trend and additive seasonality fitted per country.

    Time is measured in calendar months. The seasonal effect for a month of the year is its mean
    residual from the trend, or 0 if it has fewer than two observations.
    """
    monthly_revenue, months = _aggregate_monthly_revenue(sales, "country")
    month_spine = (
        monthly_revenue.groupBy("country")
        .agg(F.min("month_no").alias("month_no"))
        .join(months, "month_no")
        .select("country", F.explode(F.sequence("index", "last_index")).alias("index"))
        .join(months, "index")
    )
    observations = materialize(
        join_on(month_spine, monthly_revenue, ["country", "month_no"], "left").select(
            "country",
            "last_month_no",
            month_from_month_index(F.col("month_no")).alias("season"),
            (F.col("month_no") - F.col("last_month_no")).alias("x"),
            F.coalesce("revenue", F.lit(0)).alias("y"),
        )
    )
    seasonal_means = (
        observations.groupBy("country", "season")
        .agg(
            F.avg("x").alias("x"),
            exact_mean(F.col("y")).alias("y"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= 2)
    )
    target_month = F.col("last_month_no") + F.col("step")
    forecast_steps = (
        observations.groupBy("country", "last_month_no")
        .agg(*fit_linear_trend(F.col("y"), F.col("x")))
        .select("*", _explode_horizon(horizon))
        .withColumn("season", month_from_month_index(target_month))
    )
    trend = predict_linear_trend(F.col("step"))
    seasonal = F.coalesce(F.col("y") - predict_linear_trend(F.col("x")), F.lit(0.0))
    return join_on(
        forecast_steps, seasonal_means, ["country", "season"], "left"
    ).select(
        "country",
        month_number_label(target_month).alias("label"),
        snap_to_zero(trend).alias("trend"),
        snap_to_zero(seasonal).alias("seasonal"),
        snap_to_zero(trend + seasonal).alias("forecast_revenue"),
    )
