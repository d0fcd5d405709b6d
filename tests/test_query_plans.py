"""Tests for physical plan structure, which determines query cost on large tables."""

import re

import pytest

from tillbook.operators import baskets, customers, forecast, products, quality, revenue
from tillbook.operators.cleaning import clean_sales
from tillbook.queries.catalog import discover_queries
from tillbook.queries.inputs import read_table, sales, create_store_with_history
from tillbook.sources.csv_exports import parse_exports
from tillbook.sources.json_feed import parse_responses


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return create_store_with_history(spark, odd_dir).clean.read()


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, odd_dir, plan):
    plan_text = plan(clean_sales(read_table(spark, odd_dir, "raw_invoice_lines")))
    assert "IsNotNull(customer_id)" in plan_text and "record_id" not in plan_text
    assert count_shuffles(plan_text) == 1 and plan_text.count("RLIKE(invoice_date") == 1


def test_basket_items_need_no_separate_deduplication(spark, odd_dir, plan):
    plan_text = plan(
        baskets.get_basket_items(
            clean_sales(read_table(spark, odd_dir, "raw_invoice_lines"))
        )
    )
    assert count_shuffles(plan_text) == 1 and "stock_code" not in plan_text


def test_top_n_prunes_columns_and_avoids_global_sort(stored, plan):
    plan_text = plan(products.top_products(products.product_sales(stored)))
    assert (
        "ReadSchema: struct<description:string,quantity:bigint,total_amount:"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text and count_shuffles(plan_text) == 1


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("top_anomalies", "In(total_amount"),
        ("amount_anomalies", "GreaterThanOrEqual(total_amount"),
        (
            "approx_product_fences",
            "ReadSchema: struct<description:string,total_amount:",
        ),
    ],
)
def test_multi_pass_query_pushes_down_filters_or_prunes_columns(
    spark, odd_dir, plan, name, pushed
):
    assert pushed in plan(discover_queries()[name](spark, odd_dir))


def test_small_table_is_repartitioned_without_extra_shuffle(spark, odd_dir, plan):
    assert count_shuffles(plan(sales(spark, odd_dir))) == 1


def test_top_n_per_group_applies_limit_before_shuffle(stored, plan):
    assert "row_number(), 10, Partial" in plan(
        products.get_top_products_by_market(stored)
    )


@pytest.mark.parametrize(
    "report",
    [
        revenue.headline_kpis,
        revenue.monthly_kpis,
        revenue.revenue_rollup,
        revenue.revenue_breakdowns,
        products.stock_code_sales,
        quality.invoice_conflicts,
    ],
)
def test_report_scans_input_once(stored, plan, report):
    assert plan(report(stored)).count("ReadSchema") == 1


def test_parsing_and_analysis_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, stored, plan
):
    monthly_df = revenue.with_month_index(revenue.monthly_revenue(stored))
    dfs = [
        parse_exports(read_table(spark, odd_dir, "csv_exports")),
        parse_responses(read_table(spark, odd_dir, "feed_responses")),
        customers.compute_rfm_metrics(stored),
        products.assign_abc_classes(stored),
        forecast.trend_with_forecast(monthly_df),
    ]
    for df in dfs:
        assert not re.search("Cartesian|NestedLoop|EvalPython|MapIn", plan(df))
