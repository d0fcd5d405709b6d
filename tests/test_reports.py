"""Edge-case tests for the revenue, product and customer reports."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import at, line, create_sales_df
from tillbook.operators import customers, lifecycle, products, returns, revenue
from tillbook.operators.frames import to_report_types


def test_products_rank_by_revenue_then_name_with_nulls_last(spark):
    lines = [line(description=name, quantity=2) for name in (None, "b", "B", "")]
    lines.append(line(description="many", quantity=9, unit_price=0.1))
    lines.append(line(description="z", quantity=3))
    totals_df = products.product_sales(create_sales_df(spark, lines))
    top_products_df = products.top_products(totals_df, 5).orderBy("position")
    assert [row.description for row in top_products_df.collect()] == [
        "z",
        "",
        "B",
        "b",
        None,
    ]


def test_product_starting_at_abc_threshold_gets_next_class(spark):
    quantities = {"a": 80, "b": 15, "c": 5, "free": 0, "returned": -4}
    sales_df = create_sales_df(
        spark, [line(description=name, quantity=n) for name, n in quantities.items()]
    )
    assert_rows_equal(
        products.assign_abc_classes(sales_df),
        [(1, "a", 80.0, 0.8, "A"), (2, "b", 15.0, 0.95, "B"), (3, "c", 5.0, 1.0, "C")],
    )


def test_blank_descriptions_do_not_link_stock_codes(spark):
    aliases = [
        ("3", "x"),
        ("2", "x"),
        ("2", "y"),
        ("1", "y"),
        ("1", " "),
        ("4", " "),
        (None, "x"),
    ]
    sales_df = create_sales_df(
        spark, [line(stock_code=code, description=name) for code, name in aliases]
    )
    assert_rows_equal(
        products.product_identity_groups(sales_df),
        [
            ("1", "1", 3, 5.0),
            ("2", "1", 3, 5.0),
            ("3", "1", 3, 5.0),
            ("4", "4", 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "moves, expected",
    [
        (
            [5, -5, -5, -5],
            [(5, 5, "matched"), (5, 10, "exceeds_sale"), (5, 15, "exceeds_sale")],
        ),
        ([5, 5, -10], [(10, 10, "matched")]),
        ([-1, 5, -2, 9], [(None, 1, "no_sale"), (5, 3, "matched")]),
    ],
    ids=[
        "a repeated refund",
        "two purchases returned together",
        "a return before any sale",
    ],
)
def test_returns_are_matched_against_cumulative_purchases(spark, moves, expected):
    lines = [
        line(invoice_date=at(day), quantity=quantity)
        for day, quantity in enumerate(moves)
    ]
    matches_df = returns.return_matches(create_sales_df(spark, lines))
    assert_rows_equal(
        to_report_types(matches_df, "bought_so_far", "returned_so_far", "status"),
        expected,
    )


def test_growth_compares_last_two_months_with_sales(spark):
    lines = [
        line(quantity=0, country=None),
        line(quantity=4, invoice_date=at(40), country=""),
    ]
    assert_rows_equal(
        revenue.headline_kpis(create_sales_df(spark, lines)), [(4.0, None, 1, 1)]
    )
    lines.append(line(invoice_no="CN1", quantity=5, invoice_date=at(400)))
    assert_rows_equal(
        revenue.headline_kpis(create_sales_df(spark, lines)), [(9.0, 25.0, 2, 2)]
    )


def test_segment_thresholds_are_exclusive(spark):
    cases = [
        (29, 11, "Champions"),
        (30, 11, "Loyal Customers"),
        (29, 10, "Loyal Customers"),
        (59, 6, "Loyal Customers"),
        (60, 6, "Potential Loyalists"),
        (59, 5, "Potential Loyalists"),
        (180, 1, "Potential Loyalists"),
        (181, 99, "At Risk"),
    ]
    rfm_df = spark.createDataFrame(
        [case[:2] for case in cases], ["recency", "frequency"]
    )
    assert_rows_equal(customers.assign_rfm_segments(rfm_df), cases)


def test_recency_is_in_calendar_days_and_frequency_in_lines_or_invoices(spark):
    lines = [line(invoice_date=at(0, 1439)), line(quantity=-3)]
    sales_df = create_sales_df(
        spark, [*lines, line(customer_id=2, invoice_date=at(1, 1))]
    )
    assert_rows_equal(
        customers.compute_rfm_metrics(sales_df), [(1, 1, 2, -2.0), (2, 0, 1, 1.0)]
    )
    as_of_date = datetime.date(2023, 1, 1)
    assert_rows_equal(
        customers.compute_rfm_metrics(sales_df, as_of=as_of_date, unit="invoices"),
        [(1, 0, 1, -2.0)],
    )


def test_tied_values_get_equal_rfm_scores(spark):
    rows = [(n, 5, frequency, n) for n, frequency in enumerate([1, 1, 1, 2, 2])]
    scores_df = customers.with_rfm_scores(
        spark.createDataFrame(rows, list(customers.RFM_COLUMNS))
    )
    assert_rows_equal(
        scores_df.select("r_score", "f_score", "m_score"),
        [(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 4, 4), (1, 4, 5)],
    )


def test_inactive_customer_is_counted_every_month_until_reactivation(spark):
    month_starts = [f"{2023 + n // 12}-{n % 12 + 1:02d}-01 00:00" for n in range(15)]
    lines = [line(customer_id=1, invoice_date=start) for start in month_starts]
    lines += [
        line(customer_id=2, invoice_date=day) for day in (at(30), month_starts[-1])
    ]
    migration_df = lifecycle.compute_segment_migration(create_sales_df(spark, lines))
    assert_rows_equal(migration_df.groupBy("label").sum().drop("label"), [(2,)] * 15)
    risk_status_changed = (F.col("from_segment") == "At Risk") != (
        F.col("to_segment") == "At Risk"
    )
    assert_rows_equal(
        migration_df.filter(risk_status_changed),
        [
            ("2023-08", "Potential Loyalists", "At Risk", 1),
            ("2024-03", "At Risk", "Potential Loyalists", 1),
        ],
    )
