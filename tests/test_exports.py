"""Tests for table exports and the dashboard front page."""

import csv
import json
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.samples import at, line, create_raw_df, create_sales_df
from tillbook.plans.front_page import export_front_page, read_exported_panels
from tillbook.plans.refresh import publish_summary

EDGE_CASE_NAMES = [
    ' a, "b" ',
    "back\\slash\\",
    "one\r\ntwo\nthree\rfour",
    "#é🌿",
    None,
]


def test_front_page_uses_published_run_after_clean_table_changes(
    spark, store, tmp_path
):
    publish_summary(
        create_raw_df(spark, [line(), line(quantity=3, invoice_date=at(40))]), store
    )
    store.clean.replace(create_sales_df(spark, []))
    output_dir = str(tmp_path / "page")
    export_front_page(store, output_dir)
    tiles = (
        read_exported_panels(spark, output_dir)
        .filter("panel = 'tiles'")
        .select("position", "value")
    )
    assert_rows_equal(tiles, enumerate([4.0, 200.0, 1.0, 1.0], 1))
    [trend_file] = Path(output_dir, "trend").glob("*.json")
    assert json.loads(trend_file.read_text()) == {
        "label": ["2023-01", "2023-02", "Next Month 1", "Next Month 2", "Next Month 3"],
        "actual": [1, 3, None, None, None],
        "forecast": [None, 3, 5, 7, 9],
    }
    assert spark.read.json(f"{output_dir}/charts").count() == 5
