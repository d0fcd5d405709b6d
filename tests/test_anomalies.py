"""Tests for anomaly detection at threshold boundaries and on degenerate input."""

import statistics

import pytest

from tests.compare import assert_rows_equal
from tests.samples import at, line, create_sales_df
from tillbook.operators import anomalies


def create_amounts_df(spark, values):
    lines = [
        line(invoice_no=f"{n:04d}", unit_price=value) for n, value in enumerate(values)
    ]
    return create_sales_df(spark, lines).repartition(7)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([10.0] * 20 + [1000.0], [1000.0]),
        ([10.0] * 20 + [-1000.0], [-1000.0]),
        ([0.1] * 17 + [0.4, -0.2], []),
        ([0.1] * 50, []),
        ([5.0], []),
    ],
    ids=["high", "low", "exactly on both bounds", "all equal", "one line"],
)
def test_outliers_are_strictly_beyond_three_standard_deviations(
    spark, values, expected
):
    sales = create_amounts_df(spark, values)
    for detect in (anomalies.amount_anomalies, anomalies.product_amount_anomalies):
        assert_rows_equal(detect(sales).select("total_amount"), zip(expected))


def test_top_anomalies_breaks_symmetric_ties_by_invoice_and_excludes_inliers(spark):
    sales = create_amounts_df(spark, [-32.1, 32.3] + [0.1] * 40 + [32.3, -32.1])
    assert_rows_equal(
        anomalies.top_anomalies(sales).select("position", "invoice_no"),
        [(1, "0000"), (2, "0001"), (3, "0042"), (4, "0043")],
    )


def test_price_anomalies_use_product_modal_price_as_baseline(spark):
    result = anomalies.price_anomalies(
        create_amounts_df(spark, [2.0] * 5 + [10.0, 20.0, 0.4, 0.0])
    )
    assert_rows_equal(
        result.select("unit_price", "overcharge"), [(20.0, 18.0), (0.0, -2.0)]
    )


def test_iterative_bounds_match_python_reference_across_magnitudes(spark):
    values = [1 + n % 7 / 100 for n in range(60)] + [9e13, -3e9, 4e5, 70.0, 70.0, 2.0]
    expected, remaining = [], values
    while not expected or expected[-1][-1]:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        expected.append(
            (
                len(expected) + 1,
                len(remaining),
                mean,
                stddev,
                len(remaining) - len(inliers),
            )
        )
        remaining = inliers
    assert len(expected) > 4
    assert_rows_equal(
        anomalies.compute_iterative_anomaly_bounds(create_amounts_df(spark, values)),
        expected,
    )


def test_iterative_bounds_stop_on_single_line_or_zero_variance(spark):
    assert_rows_equal(
        anomalies.compute_iterative_anomaly_bounds(create_amounts_df(spark, [5.0])),
        [(1, 1, 5.0, None, 0)],
    )
    result = anomalies.compute_iterative_anomaly_bounds(
        create_amounts_df(spark, [0.1] * 30 + [99.0])
    )
    assert_rows_equal(result.filter("round_no > 1"), [(2, 30, 0.1, 0.0, 0)])


def test_invoice_baseline_uses_strictly_earlier_invoices_with_nonzero_variance(spark):
    past_totals = [1e9 + n % 2 / 100 for n in range(10)]
    days = [*range(0, 200, 20), 300, 300]

    def make_invoice_lines(customer_id, totals):
        return [
            line(
                customer_id=customer_id,
                invoice_no=str(n),
                invoice_date=at(day),
                unit_price=total,
            )
            for n, (day, total) in enumerate(zip(days, totals))
        ]

    lines = make_invoice_lines(
        1, [*past_totals, 1e9 + 1, 1e9 - 1]
    ) + make_invoice_lines(2, [0.1] * 10 + [50.0])
    lines += make_invoice_lines(3, [*past_totals[:9], 5.0])
    result = anomalies.customer_invoice_anomalies(create_sales_df(spark, lines))
    stddev = statistics.stdev([0, 0.01] * 5)
    assert_rows_equal(
        result.select("customer_id", "invoice_no", "past_count", "z_score"),
        [(1, "10", 10, 0.995 / stddev), (1, "11", 10, -1.005 / stddev)],
    )


def test_daily_baseline_uses_days_with_sales_in_previous_28_days(spark):
    def make_daily_lines(country, spike_day):
        baseline = [
            line(country=country, invoice_date=at(n), quantity=1 + n % 2)
            for n in range(7)
        ]
        return [
            *baseline,
            line(country=country, invoice_date=at(spike_day), quantity=99),
        ]

    result = anomalies.detect_daily_revenue_anomalies(
        create_sales_df(
            spark, make_daily_lines(None, 28) + make_daily_lines("late", 29)
        )
    )
    assert_rows_equal(
        result.select("country", "revenue", "baseline_days"), [(None, 99.0, 7)]
    )
