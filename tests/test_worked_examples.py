"""Query tests against hand-computed results for a small synthetic sales dataset."""

import datetime

import pytest

from tests.compare import assert_rows_equal
from tests.samples import START, make_basket_lines, line, write_tables
from tillbook.queries.catalog import discover_queries

FIELDS = (
    "invoice_no customer_id country stock_code description quantity unit_price".split()
)
SALES = {
    "2023-01-10 09:00": [
        ("1", 1, "N", "S1", "MUG", 4, 2),
        ("1", 1, "N", "S2", "JUG", 1, 2),
    ],
    "2023-03-05 09:00": [
        ("2", 1, "S", "S1", "MUG", -1, 2),
        ("3", 2, "N", "S2", "JUG", 11, 2),
    ],
    "2024-01-05 09:00": [
        ("4", 2, "N", "S1", "MUG", 5, 3),
        ("4", 2, "N", "S1", "mug ", 5, 3),
    ],
}

EXPECTED = {
    "near_duplicate_lines": [
        ("4", "s1", "mug", 5, datetime.datetime(2024, 1, 5, 9), 3.0, 2, "n", 2, 15.0)
    ],
    "at_risk_winback": [(1, 306, 3, 8.0, "MUG", "S")],
    "cohort_retention": [
        ("2023-01", 0, 1, 1, 1.0, 10.0),
        ("2023-01", 2, 1, 1, 1.0, -2.0),
        ("2023-03", 0, 1, 1, 1.0, 22.0),
        ("2023-03", 10, 1, 1, 1.0, 30.0),
    ],
    "segment_top_products": [
        ("At Risk", 1, "MUG", 6.0, 1, 6 / 8),
        ("At Risk", 2, "JUG", 2.0, 1, 2 / 8),
        ("Potential Loyalists", 1, "JUG", 22.0, 1, 22 / 52),
        ("Potential Loyalists", 2, "MUG", 15.0, 1, 15 / 52),
        ("Potential Loyalists", 3, "mug ", 15.0, 1, 15 / 52),
    ],
    "revenue_rollup": [
        ("country_month", "N", 2023, 1, 10.0, 5, 1, 1),
        ("country_month", "N", 2023, 3, 22.0, 11, 1, 1),
        ("country_month", "N", 2024, 1, 30.0, 10, 1, 1),
        ("country_month", "S", 2023, 3, -2.0, -1, 1, 1),
        ("country_year", "N", 2023, None, 32.0, 16, 2, 2),
        ("country_year", "N", 2024, None, 30.0, 10, 1, 1),
        ("country_year", "S", 2023, None, -2.0, -1, 1, 1),
        ("country", "N", None, None, 62.0, 26, 3, 2),
        ("country", "S", None, None, -2.0, -1, 1, 1),
        ("month", None, 2023, 1, 10.0, 5, 1, 1),
        ("month", None, 2023, 3, 20.0, 10, 2, 2),
        ("month", None, 2024, 1, 30.0, 10, 1, 1),
        ("year", None, 2023, None, 30.0, 15, 3, 2),
        ("year", None, 2024, None, 30.0, 10, 1, 1),
        ("total", None, None, None, 60.0, 25, 4, 2),
    ],
    "monthly_kpis": [
        ("2023-01", 10.0, 10.0, 1, 1, 1, None, None),
        ("2023-03", 20.0, 30.0, 2, 2, 2, 100.0, None),
        ("2024-01", 30.0, 60.0, 1, 1, 1, 50.0, 200.0),
    ],
    "stock_code_sales": [("S1", "MUG", 2, 36.0, 13), ("S2", "JUG", 1, 24.0, 12)],
    "product_returns": [
        ("MUG", 9, 1, 23.0, 2.0, 21.0, 1 / 9),
        ("mug ", 5, 0, 15.0, 0.0, 15.0, 0.0),
        ("JUG", 12, 0, 24.0, 0.0, 24.0, 0.0),
    ],
    "trend_with_forecast": [
        (1, "2023-01", 10.0, None),
        (2, "2023-03", 20.0, None),
        (3, "2024-01", 30.0, 30.0),
        (4, "Next Month 1", None, 40.0),
        (5, "Next Month 2", None, 50.0),
        (6, "Next Month 3", None, 60.0),
    ],
    "top_customers": [(1, 1, 3), (2, 2, 3)],
    "rfm_listing": [(1, 2, 0, 3, 52.0), (2, 1, 306, 3, 8.0)],
    "revenue_bridge": [
        ("2023-03", 10.0, 20.0, 20.0, 0.0, 0.0, -8.0, -2.0),
        ("2024-01", 20.0, 30.0, 0.0, 0.0, 30.0, -22.0, 2.0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    lines = [
        line(invoice_date=timestamp, **dict(zip(FIELDS, sale)))
        for timestamp, sales in SALES.items()
        for sale in sales
    ]
    return write_tables(tmp_path_factory.mktemp("shop"), raw_invoice_lines=lines)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_rows_equal(discover_queries()[name](spark, shop), EXPECTED[name])


def test_rules_require_twenty_baskets_per_country(spark, tmp_path):
    lines = make_basket_lines(
        [["A", "B"]] * 20 + [["A"]] * 5 + [[None]] * 15, country="N"
    )
    lines += make_basket_lines([["A", "B"]] * 19, country="S")
    assert_rows_equal(
        discover_queries()["rules_by_country"](
            spark, write_tables(tmp_path, raw_invoice_lines=lines)
        ),
        [("N", "A", "B", 0.8, 1.6, 0.5), ("N", "B", "A", 1.0, 1.6, 0.5)],
    )


def test_rule_holdout_excludes_invoices_already_in_history(spark, tmp_path):
    landing = make_basket_lines(
        [["B"], ["A", "B"], ["A", "B"], ["A"], ["A", "C"]], arrived_at=START
    )
    history = make_basket_lines([["A", "B"], ["A"]])
    data_dir = write_tables(tmp_path, raw_invoice_lines=history, landing_lines=landing)
    assert_rows_equal(
        discover_queries()["rule_holdout_check"](spark, data_dir),
        [("A", "B", 0.5, 3, 1, 1 / 3), ("B", "A", 1.0, 1, 1, 1.0)],
    )
