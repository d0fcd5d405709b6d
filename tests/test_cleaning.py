"""Tests for the cleaning rules and data quality reports."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import (
    START,
    at,
    create_input_df,
    line,
    create_raw_df,
    create_sales_df,
)
from tillbook.operators import quality, revenue
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.frames import to_report_types
from tillbook.schema import (
    CLEAN_SCHEMA,
    REQUIRED_FIELDS,
    SOURCE_COLUMN_NAMES,
    MissingFieldsError,
)

DIRTY_LINES = [
    line(),
    line(unit_price=1.00004),
    line(customer_id=None, unit_price=float("nan")),
    line(customer_id=None, unit_price=None),
    line(invoice_date="", quantity=10),
    line(invoice_date=None, quantity=100),
]


def test_clean_sales_matches_schema_and_computes_exact_amounts(spark):
    sales = clean_sales(create_raw_df(spark, [line(quantity=3, unit_price=0.1)]))
    assert sales.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CLEAN_SCHEMA
    ]
    assert sales.first().total_amount == Decimal("0.3")


def test_drops_only_lines_missing_required_fields(spark):
    invalid_lines = [line(**{name: None}) for name in REQUIRED_FIELDS]
    valid_lines = [
        line(stock_code=None),
        line(description=None),
        line(country=None),
        line(invoice_no=""),
    ]
    valid_lines += [
        line(quantity=0),
        line(quantity=-1),
        line(unit_price=0.0),
        line(unit_price=-1.0),
    ]
    assert clean_sales(
        create_raw_df(spark, invalid_lines + valid_lines)
    ).count() == len(valid_lines)


def test_deduplication_compares_strings_exactly_and_is_null_safe(spark):
    descriptions = [None, None, "", "mug", "MUG", "MUG ", "café", "cafe\u0301"]
    assert (
        clean_sales(
            create_raw_df(spark, [line(description=text) for text in descriptions])
        ).count()
        == 7
    )


def test_prices_are_rounded_from_their_decimal_representation(spark):
    prices = [
        2.67505,
        1.00005,
        -0.00005,
        1e-9,
        123456789012.5,
        1e14,
        float("inf"),
        float("nan"),
    ]
    sales = clean_sales(
        create_raw_df(spark, [line(unit_price=price) for price in prices])
    )
    expected = ["-0.0001", "0", "1.0001", "2.6751", "123456789012.5"]
    assert sorted(row.unit_price for row in sales.collect()) == list(
        map(Decimal, expected)
    )


def test_deduplication_uses_extra_columns_but_ignores_provenance_columns(spark):
    raw_df = create_raw_df(spark, [line()] * 3).withColumn(
        "till no.", F.least("record_id", F.lit(2))
    )
    sales = clean_sales(raw_df.withColumn("_id", F.col("record_id")))
    assert sorted(row["till no."] for row in sales.collect()) == [1, 2]


def test_source_column_names_and_types_are_conformed_to_schema(spark):
    schema = "invoice_no int, stock_code string, description string, quantity string, "
    schema += (
        "invoice_date string, unit_price string, customer_id double, country string"
    )
    rows = [
        (1, "S1", "MUG", " 1", at(), "1e0", customer_id, "Norland")
        for customer_id in (1.0, 1.5)
    ]
    raw_df = spark.createDataFrame(rows, schema).withColumnsRenamed(SOURCE_COLUMN_NAMES)
    assert_rows_equal(clean_sales(raw_df), create_sales_df(spark, [line()]))


def test_missing_sale_columns_fail_fast(spark):
    with pytest.raises(MissingFieldsError, match="stock_code, country"):
        clean_sales(create_raw_df(spark, [line()]).drop("stock_code", "country"))


def test_results_are_independent_of_session_time_zone(spark):
    raw_df = create_raw_df(
        spark, [line(invoice_date="2023-03-12 02:30"), line(invoice_date=at())]
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        timestamps = collect_rows(to_report_types(clean_sales(raw_df), "invoice_ts"))
        months = collect_rows(revenue.monthly_revenue(clean_sales(raw_df)))
        hours = collect_rows(
            to_report_types(revenue.hourly_revenue(clean_sales(raw_df)), "hour_start")
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows_equal(timestamps, [(START,), (datetime.datetime(2023, 3, 12, 2, 30),)])
    assert_rows_equal(months, [(2023, 1, 1.0, 1), (2023, 3, 1.0, 1)])
    assert_rows_equal(hours, [(START,), (datetime.datetime(2023, 3, 12, 2),)])


def test_rejected_lines_report_first_reason_and_preserve_raw_values(spark):
    rejected_df = quality.rejected_lines(create_raw_df(spark, DIRTY_LINES))
    assert_rows_equal(
        rejected_df.select("record_id", "reason", "duplicate_of", "missing_fields"),
        [
            (2, "duplicate", 1, ""),
            (3, "incomplete", None, "customer_id,unit_price"),
            (4, "duplicate", 3, "customer_id,unit_price"),
            (5, "undated", None, ""),
            (6, "incomplete", None, "invoice_date"),
        ],
    )
    assert rejected_df.filter("record_id = 2").first().unit_price == 1.00004


def test_cleaning_funnel_accounts_for_every_row(spark):
    assert_rows_equal(
        quality.compute_cleaning_funnel(create_raw_df(spark, DIRTY_LINES)),
        [
            (1, "raw", 6, 0, 112.0),
            (2, "distinct", 4, 2, 111.0),
            (3, "complete", 2, 2, 11.0),
            (4, "dated", 1, 1, 1.0),
        ],
    )


def test_invoice_conflicts_flag_differing_values_but_ignore_null_country(spark):
    lines = [
        line(),
        line(country=None),
        line(invoice_no="2"),
        line(invoice_no="2", country="x"),
    ]
    lines += [line(invoice_no="3"), line(invoice_no="3", invoice_date=at(365))]
    conflicts = quality.invoice_conflicts(create_sales_df(spark, lines))
    assert_rows_equal(
        conflicts.select("invoice_no", "country_count", "month_count"),
        [("2", 2, 1), ("3", 1, 2)],
    )


def test_delivery_audit_counts_only_first_occurrence_as_new_and_floors_delays(spark):
    before_start = START - datetime.timedelta(microseconds=1)
    deliveries = [
        (1, before_start, line()),
        (1, before_start, line(quantity=5)),
        (2, START + datetime.timedelta(seconds=119), line(quantity=5)),
        (3, START, line(quantity=None)),
    ]
    rows = [
        {"delivery_id": n, "arrived_at": time, **fields}
        for n, time, fields in deliveries
    ]
    landing_df = create_input_df(spark, "landing_lines", rows)
    assert_rows_equal(
        quality.delivery_audit(landing_df, create_sales_df(spark, [line()])),
        [(1, 2, 0, 1, 1, 5.0, -1), (2, 1, 0, 0, 1, 0.0, 1), (3, 1, 1, 0, 0, 0.0, None)],
    )
