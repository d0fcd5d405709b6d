"""Tests for full refreshes, the summary store and dashboard exports."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, create_duckdb_connection
from tests.plain_loaders import parse_response, read_export
from tests.samples import HEADER, at, make_csv_text, line, create_raw_df
from tillbook.operators.frames import to_report_types
from tillbook.plans import dashboard
from tillbook.plans.refresh import (
    RefreshOutcome,
    run_full_refresh,
    publish_summary,
    republish,
)
from tillbook.queries import loading, publishing, streams
from tillbook.queries.inputs import (
    LINE_FIELDS_SQL,
    REPORTED_LINE_SQL,
    clean_sql,
    create_temp_store,
    read_raw_lines,
    typed_sql,
)
from tillbook.schema import SALE_FIELDS
from tillbook.sources.summaries import SECTION_SCHEMAS, SummaryStore, get_section_schema


@pytest.fixture(scope="module")
def loaded(any_dir):
    """Return a SQL runner over ``csv`` and ``feed`` views built by the Python reference loaders."""
    exports = pq.read_table(f"{any_dir}/csv_exports.parquet").to_pylist()
    responses = pq.read_table(f"{any_dir}/feed_responses.parquet").to_pylist()
    sources = {
        "csv": [read_export(file["content"]) for file in exports],
        "feed": [
            parse_response(response["http_status"], response["body"])
            for response in responses
        ],
    }
    connection = create_duckdb_connection(any_dir)
    for name, parsed in sources.items():
        records = [record for _, records in parsed for record in records]
        connection.register(name, pa.Table.from_pylist(records))
    return lambda sql: connection.sql(sql).fetchall()


def clean_with_extras_sql(source: str) -> str:
    return f"""(SELECT DISTINCT {LINE_FIELDS_SQL}, total_amount, extra_fields
                FROM {typed_sql(source)} WHERE usable)"""


@pytest.mark.parametrize(
    "query, source",
    [(publishing.full_refresh, "csv"), (publishing.feed_refresh, "feed")],
)
def test_refresh_publishes_source_summary(spark, any_dir, loaded, query, source):
    sql = publishing.SUMMARY_ENTRIES_SQL.replace(
        clean_sql("raw_invoice_lines"), clean_with_extras_sql(source)
    )
    assert_rows_equal(query(spark, any_dir), loaded(sql))


def test_streaming_csv_load_matches_full_load(spark, any_dir, loaded):
    expected = loaded(f"SELECT {REPORTED_LINE_SQL} FROM {clean_with_extras_sql('csv')}")
    assert_rows_equal(streams.stream_csv_folder(spark, any_dir), expected)


def test_deduplicates_sales_across_sources(spark, any_dir, loaded):
    expected = loaded(f"""
        SELECT {REPORTED_LINE_SQL}, in_csv, in_feed FROM (
            SELECT * EXCLUDE (is_csv), bool_or(is_csv) AS in_csv, bool_or(NOT is_csv) AS in_feed
            FROM (SELECT *, true AS is_csv FROM {clean_sql("csv")}
                  UNION ALL SELECT *, false FROM {clean_sql("feed")})
            GROUP BY ALL)""")
    assert any(row[-2:] == (True, True) for row in expected)
    assert_rows_equal(loading.combine_sources(spark, any_dir), expected)


def total(store) -> float:
    return store.summaries.open().section("overall_summary").first().total_revenue


def test_full_refresh_deduplicates_and_preserves_results_on_empty_input(store, folder):
    assert run_full_refresh(str(folder), store) == RefreshOutcome.SKIPPED
    lines = [line(quantity=2), line(quantity=3)]
    (folder / "a.csv").write_text(make_csv_text(lines))
    (folder / "b.csv").write_text(
        make_csv_text(lines, columns=["Till", *SALE_FIELDS[::-1]])
    )
    assert (
        run_full_refresh(str(folder), store) == RefreshOutcome.PUBLISHED
        and total(store) == 5
    )
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text(HEADER)
    assert run_full_refresh(str(folder), store) == RefreshOutcome.SKIPPED
    assert (total(store), store.raw.read().count(), store.clean.read().count()) == (
        5,
        4,
        2,
    )


def test_publish_is_atomic_and_recovers_after_failure(spark, store, monkeypatch):
    publish_summary(create_raw_df(spark, [line()]), store)
    initial_summary = store.summaries.open()
    write_section = SummaryStore.write_section

    def failing_write_section(self, folder, name, entries):
        if name == "monthly_trend":
            raise OSError("the disk is full")
        write_section(self, folder, name, entries)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        patch.setattr(SummaryStore, "write_section", failing_write_section)
        publish_summary(create_raw_df(spark, [line(quantity=7)]), store)
    assert total(store) == 1
    assert republish(store) == RefreshOutcome.PUBLISHED and total(store) == 7
    assert republish(store) == RefreshOutcome.SKIPPED
    assert_rows_equal(initial_summary.section("monthly_trend"), [(1, 2023, 1, 1.0)])


def test_publish_rejects_summary_with_missing_sections(store):
    partial_sections = {"forecast": store.summaries.open().section("forecast")}
    with pytest.raises(ValueError, match="lacks the sections"):
        store.summaries.publish([lambda: partial_sections])
    assert store.summaries.version == 0


def test_publishes_only_zero_total_when_all_rows_are_invalid(spark, store):
    publish_summary(create_raw_df(spark, [line(invoice_date="nan")]), store)
    entries_df = dashboard.get_summary_entries(store.summaries.open())
    assert_rows_equal(entries_df, [("overall_summary", 1, None, 0.0)])


def test_summary_handles_quantity_overflow(spark, store):
    lines = [
        line(quantity=2**63 - 1),
        line(quantity=2),
        line(description="JUG", quantity=-(2**63)),
    ]
    publish_summary(create_raw_df(spark, lines), store)
    assert total(store) == 1
    top_products_df = to_report_types(
        store.summaries.open().section("top_products"), "position", "total_quantity"
    )
    assert_rows_equal(top_products_df, [(1, None), (2, -(2**63))])


def test_missing_summary_has_empty_sections_and_zero_total(store):
    summary = store.summaries.open()
    assert total(store) == 0
    assert (
        summary.section("anomalies").columns
        == get_section_schema("anomalies").fieldNames()
    )
    assert_rows_equal(dashboard.summary_document(summary), [((0.0,), *[()] * 10)])
    series_df = dashboard.export_charts(store).read()
    assert_rows_equal(series_df, [(chart, "[]", "[]") for chart in dashboard.CHARTS])
    with pytest.raises(ValueError, match="unknown section"):
        summary.section("../raw")


def test_document_contains_all_sections_in_order(spark, odd_dir):
    store = create_temp_store(spark)
    publish_summary(read_raw_lines(spark, odd_dir), store)
    document_df = dashboard.export_document(store).read()
    document_df = document_df.withColumn("overall_summary", F.array("overall_summary"))
    for name in SECTION_SCHEMAS:
        section_df = to_report_types(store.summaries.open().section(name))
        exploded_df = document_df.select(F.posexplode(name)).select(
            F.col("pos") + 1, "col.*"
        )
        assert not section_df.isEmpty()
        assert_rows_equal(exploded_df, section_df)


def test_chart_arrays_are_aligned_and_preserve_nulls_and_duplicate_labels(spark, store):
    lines = [
        line(description="x" * 21, quantity=3, country=None),
        line(description="x" * 22, quantity=2, invoice_date=at(31)),
        line(description=None),
    ]
    publish_summary(create_raw_df(spark, lines), store)
    series = {
        row.chart: list(
            zip(json.loads(row.labels_json), json.loads(row.values_json), strict=True)
        )
        for row in dashboard.export_charts(store).read().collect()
    }
    assert series == {
        "products": [("x" * 20 + "...", 3), ("x" * 20 + "...", 2), (None, 1)],
        "trend": [("2023-01", 4), ("2023-02", 2)],
        "segments": [("Potential Loyalists", 1)],
        "countries": [("Norland", 3), (None, 3)],
        "forecast": [("Next Month 1", 0), ("Next Month 2", -2), ("Next Month 3", -4)],
    }
