"""Revenue trends and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import forecast
from tillbook.operators.frames import to_report_types
from tillbook.operators.revenue import with_month_index, monthly_revenue
from tillbook.queries.inputs import sales
from tillbook.queries.revenue import WITH_MONTHS

_LINEAR_FIT_SQL = """if(count(*) > 1, regr_slope(y, x), 0) AS slope,
    if(count(*) > 1, regr_intercept(y, x), avg(y)) AS intercept"""

_WITH_FORECAST = f"""{WITH_MONTHS},
fit AS (SELECT {_LINEAR_FIT_SQL}, max(x)::DOUBLE AS last_index FROM months HAVING count(*) > 0),
forecast AS (
    SELECT step, last_index + step AS time_index, 'Next Month ' || step AS label,
        intercept + slope * time_index AS forecast_revenue
    FROM (SELECT *, unnest(range(1, 4)) AS step FROM fit))"""


def _snap_to_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) <= 1e-6, 0, {expr})"


def _load_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_month_index(monthly_revenue(sales(spark, data_dir)))


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly revenue for the forecast to extrapolate."""
    return forecast.fit_revenue_trend(_load_monthly_revenue(spark, data_dir))


REVENUE_TREND_FIT_SQL = f"{_WITH_FORECAST} SELECT * FROM fit"


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the next three months from the linear trend."""
    return forecast.forecast_revenue(revenue_trend_fit(spark, data_dir))


REVENUE_FORECAST_SQL = f"{_WITH_FORECAST} SELECT * FROM forecast"


def trend_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast monthly revenue as the two series of the trend chart."""
    return forecast.trend_with_forecast(_load_monthly_revenue(spark, data_dir))


TREND_WITH_FORECAST_SQL = f"""{_WITH_FORECAST}
SELECT x AS time_index, label, y::DOUBLE AS actual,
    if(x = max(x) OVER (), y, NULL)::DOUBLE AS forecast
FROM months
UNION ALL SELECT time_index::BIGINT, label, NULL, forecast_revenue FROM forecast"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the three-month forecast against actual revenue."""
    return to_report_types(
        forecast.backtest_forecast(_load_monthly_revenue(spark, data_dir))
    )


FORECAST_BACKTEST_SQL = f"""{WITH_MONTHS},
fits AS (
    SELECT origin_index, origin_revenue, {_LINEAR_FIT_SQL}
    FROM (SELECT x AS origin_index, y AS origin_revenue FROM months WHERE x >= 2)
    JOIN months ON x <= origin_index GROUP BY 1, 2)
SELECT origin_index, x - origin_index AS step, intercept + slope * x AS forecast_revenue,
    y::DOUBLE AS actual_revenue, forecast_revenue - y AS forecast_error,
    (origin_revenue - y)::DOUBLE AS naive_error
FROM fits JOIN months ON x - origin_index BETWEEN 1 AND 3"""


def product_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per product and forecast its revenue for the next three months."""
    return forecast.forecast_product_revenue(sales(spark, data_dir))


def _series_sql(key: str) -> str:
    """Build the ``series`` CTE: monthly revenue ``y`` per ``key``, from its first month onward."""
    return f"""{WITH_MONTHS},
cells AS (
    SELECT {key} AS key, strftime(invoice_ts, '%Y-%m') AS label, sum(total_amount) AS amount
    FROM sales GROUP BY ALL),
series AS (
    SELECT k.key, m.x AS number, m.year * 12 + m.month - 1 AS month_no, coalesce(amount, 0) AS y
    FROM (SELECT key, min(label) AS first_label FROM cells GROUP BY key) k
    JOIN months m ON m.label >= first_label
    LEFT JOIN cells c ON c.key IS NOT DISTINCT FROM k.key AND c.label = m.label)"""


PRODUCT_FORECASTS_SQL = f"""{_series_sql("description")},
fits AS (
    SELECT key, count(*) AS month_count, max(x) AS n, {_LINEAR_FIT_SQL}
    FROM (SELECT *, number AS x FROM series) GROUP BY key)
SELECT key AS description, step, month_count, {_snap_to_zero_sql("f.slope")} AS slope,
    {_snap_to_zero_sql("intercept + f.slope * (n + step)")} AS forecast_revenue
FROM (SELECT *, unnest(range(1, 4)) AS step FROM fits) f"""


def seasonal_country_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's revenue for the next three months from its trend and seasonality."""
    return forecast.forecast_seasonal_country_revenue(sales(spark, data_dir))


SEASONAL_COUNTRY_FORECASTS_SQL = f"""{_series_sql("country")},
fits AS (SELECT key, max(x) AS n, {_LINEAR_FIT_SQL} FROM (SELECT *, month_no AS x FROM series) GROUP BY key),
parts AS (
    SELECT key, target, intercept + slope * target AS line,
        (SELECT if(count(*) > 1, avg(y - (intercept + slope * month_no)), 0) FROM series s
         WHERE s.key IS NOT DISTINCT FROM f.key AND month_no % 12 = target % 12) AS effect
    FROM (SELECT *, unnest(range(n + 1, n + 4)) AS target FROM fits) f)
SELECT key AS country, printf('%04d-%02d', target // 12, target % 12 + 1) AS label,
    {_snap_to_zero_sql("line")} AS trend, {_snap_to_zero_sql("effect")} AS seasonal,
    {_snap_to_zero_sql("line + effect")} AS forecast_revenue
FROM parts"""
