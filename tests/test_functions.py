"""Tests for the parsing, money and label column functions."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_loaders
from tillbook.functions import labels, money, parsing


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    original_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", original_mode)


def test_parses_integers(either_mode):
    valid = dict.fromkeys(
        ["42", " 42 ", "+42", "042", "42.0", "42.", "4.2e1", "4200E-2"], 42
    )
    valid |= {"-0.0": 0, "0e999999999999": 0, "9007199254740993.0": 9007199254740993}
    valid |= {"9223372036854775807": 2**63 - 1, "-9223372036854775808.00": -(2**63)}
    invalid = [
        None,
        "",
        " ",
        ".",
        "1.5",
        "1e-1",
        "1." + "0" * 50 + "1",
        "9223372036854775808",
    ]
    invalid += [
        "1e999999999999",
        "NaN",
        "a dozen",
        "4,2",
        "0x10",
        "42d",
        "42\n",
        "\t42",
        "４２",
    ]
    assert_maps(either_mode, parsing.parse_whole, valid | dict.fromkeys(invalid))


def test_parses_prices(either_mode):
    valid = {
        "2.5": "2.5",
        " .5 ": "0.5",
        "2.67505": "2.6751",
        "-2.67505": "-2.6751",
        "2.675049999999999999999999999999999999999999": "2.6750",
        "5e-5": "0.0001",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "2,5",
        "1e14",
        "99999999999999.99995",
        "1e999999999",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(either_mode, parsing.parse_price, cases)


NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,21}\.?[05]{0,7}([eE][+-]?[0-9]{0,2})? ?", fullmatch=True
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMERIC_STRINGS, min_size=30, max_size=60, unique=True))
def test_numeric_parsing_matches_python_decimal(spark, texts):
    assert evaluate(spark, parsing.parse_whole, texts) == list(
        map(plain_loaders.whole, texts)
    )
    assert evaluate(spark, parsing.parse_price, texts) == list(
        map(plain_loaders.price, texts)
    )


def test_parse_sale_time_requires_exact_format_and_valid_date(either_mode):
    invalid = [
        None,
        "",
        "nan",
        "2023-02-29 10:00",
        "2023-01-01 24:00",
        "2023-01-01 10:60",
    ]
    invalid += [
        "2023-01-01 9:00",
        "2023-01-01 09:00:00",
        "2023-01-01T09:00",
        "2023-01-01",
    ]
    invalid += [
        " 2023-01-01 09:00",
        "2023-01-01 09:00\n",
        "01/02/2023 09:00",
        "0000-01-01 00:00",
    ]
    valid = {"2024-02-29 23:59": datetime.datetime(2024, 2, 29, 23, 59)}
    assert_maps(either_mode, parsing.parse_sale_time, valid | dict.fromkeys(invalid))


def test_parse_sale_time_supports_custom_format(spark):
    cases = {
        "26/03/2023 2:30": datetime.datetime(2023, 3, 26, 2, 30),
        "2023-03-26 02:30": None,
    }
    assert_maps(
        spark, lambda text: parsing.parse_sale_time(text, "dd/MM/yyyy H:mm"), cases
    )


def test_money_rounds_half_to_even(spark):
    cases = {"2.675": "2.68", "2.665": "2.66", "-2.665": "-2.66", "2.6651": "2.67"}
    decimal_cases = {
        Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()
    }
    assert_maps(spark, money.round_money, decimal_cases, "decimal(38,4)")


def test_product_labels_count_characters_not_bytes(spark):
    cases = {None: None, "": "", "x" * 20: "x" * 20, "🌿" * 21: "🌿" * 20 + "..."}
    assert_maps(spark, labels.product_label, cases)


def test_month_labels(spark):
    cases = {
        2023 * 12: "2023-01",
        2023 * 12 + 11: "2023-12",
        999 * 12: "0999-01",
        None: None,
    }
    assert_maps(spark, labels.month_number_label, cases, "int")


def test_percentages_round_half_to_even(spark):
    cases = {25: 12, 27: 14, 29: 14, 109: 54, 200: 100}
    assert_maps(
        spark,
        lambda numerator: labels.rounded_percent(numerator, F.lit(200)),
        cases,
        "bigint",
    )
