"""Tests for trend fitting and revenue forecasts."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests.compare import assert_rows_equal
from tests.samples import line, create_sales_df
from tillbook.operators import forecast
from tillbook.operators.revenue import with_month_index, monthly_revenue


def make_monthly_lines(revenues: dict[str, int], **fields) -> list[dict]:
    return [
        line(invoice_date=f"{month}-15 12:00", quantity=revenue, **fields)
        for month, revenue in revenues.items()
    ]


def months(spark, revenues):
    return with_month_index(
        monthly_revenue(create_sales_df(spark, make_monthly_lines(revenues)))
    )


@pytest.mark.parametrize(
    "revenues, expected",
    [
        ({"2023-11": 100, "2023-12": 200, "2024-05": 300}, [400.0, 500.0, 600.0]),
        ({"2023-01": 100, "2023-02": 40}, [-20.0, -80.0, -140.0]),
        ({"2023-01": 70}, [70.0, 70.0, 70.0]),
        ({}, []),
    ],
    ids=["gaps take no number", "may be negative", "one month is flat", "no months"],
)
def test_forecast_extrapolates_linear_trend(spark, revenues, expected):
    result = forecast.forecast_revenue(
        forecast.fit_revenue_trend(months(spark, revenues))
    )
    assert_rows_equal(result.select("step", "forecast_revenue"), enumerate(expected, 1))


def test_trend_fit_matches_mllib_linear_regression(spark):
    series = months(spark, {f"2023-{n:02d}": n * n % 17 for n in range(1, 13)})
    training_df = VectorAssembler(
        inputCols=["time_index"], outputCol="features"
    ).transform(series)
    model = LinearRegression(labelCol="monthly_revenue").fit(training_df)
    expected = (model.coefficients[0], model.intercept, 12.0)
    assert_rows_equal(forecast.fit_revenue_trend(series), [expected])


def test_backtest_has_no_leakage_from_future_months(spark):
    series = months(spark, {"2023-01": 1, "2023-02": 2, "2023-03": 900, "2023-04": 0})
    assert_rows_equal(
        forecast.backtest_forecast(series).filter("origin_index = 2"),
        [(2, 1, 3.0, 900.0, -897.0, -898.0), (2, 2, 4.0, 0.0, 4.0, 2.0)],
    )


def test_product_series_starts_at_first_sale_and_zero_fills_later_months(spark):
    lines = make_monthly_lines({"2023-01": 6}, description=None) + make_monthly_lines(
        {"2023-04": 5}
    )
    assert_rows_equal(
        forecast.forecast_product_revenue(create_sales_df(spark, lines), horizon=1),
        [(None, 1, 2, -6.0, -6.0), ("MUG", 1, 1, 0.0, 5.0)],
    )


def test_seasonal_effect_requires_two_observations_of_calendar_month(spark):
    revenues = {
        "2021-01": 30,
        "2021-02": 10,
        "2021-12": 10,
        "2022-01": 30,
        "2022-12": 20,
    }
    result = forecast.forecast_seasonal_country_revenue(
        create_sales_df(spark, make_monthly_lines(revenues))
    )
    effects = {row.label: row.seasonal for row in result.collect()}
    assert effects == {"2023-01": pytest.approx(10), "2023-02": 0, "2023-03": 0}
