"""Tests for appends, upserts and revisions: idempotency, order independence, minimal rewrites."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import START, at, create_input_df, line, create_sales_df
from tillbook.operators.customers import customer_totals
from tillbook.plans import increments
from tillbook.plans.refresh import rebuild_clean_table
from tillbook.plans.totals import CUSTOMERS, MONTHS, RunningTotals, find_restated_months

HISTORY = [
    line(country=None),
    line(invoice_no="2", customer_id=2, invoice_date=at(400)),
]


@pytest.fixture
def stocked(spark, store):
    store.clean.replace(create_sales_df(spark, HISTORY))
    return store


def create_revision_df(spark, revision_id, *lines):
    rows = [
        {"revision_id": revision_id, "arrived_at": START, **fields} for fields in lines
    ]
    return create_input_df(spark, "invoice_revisions", rows)


def test_append_is_idempotent_and_does_not_rewrite_other_partitions(spark, stocked):
    monthly_totals = RunningTotals(stocked, MONTHS)
    monthly_totals.catch_up()
    tables = (stocked.clean, monthly_totals.table)
    initial_files = [table.read([2023]).inputFiles() for table in tables]
    late_lines = [line(invoice_date=at(400), quantity=quantity) for quantity in (5, -5)]
    for expected_count in (2, 0):
        assert (
            increments.append_new_lines(
                create_sales_df(spark, HISTORY + late_lines), stocked.clean
            )
            == expected_count
        )
        monthly_totals.catch_up()
        assert [table.version for table in tables] == [2, 2]
    assert [table.read([2023]).inputFiles() for table in tables] == initial_files
    assert_rows_equal(find_restated_months(monthly_totals, 1), [(2024, 2, 2, 1.0, 1.0)])


def test_totals_catch_up_after_interrupted_run(spark, stocked):
    totals = RunningTotals(stocked, CUSTOMERS)
    totals.catch_up()
    for fields in (line(customer_id=2), line(customer_id=3)):
        increments.append_new_lines(create_sales_df(spark, [fields]), stocked.clean)
    totals.catch_up()
    assert_rows_equal(totals.read(), customer_totals(stocked.clean.read()))
    changes_df = totals.changes_since(1)
    assert_rows_equal(
        changes_df.select("customer_id", F.year("last_purchase"), "status"),
        [(1, 2023, "unchanged"), (2, 2024, "updated"), (3, 2023, "inserted")],
    )


def test_deduplication_treats_missing_extra_fields_as_null(spark, stocked):
    extra_fields = F.explode(F.array(F.lit(None), F.lit('{"Till":"T1"}')))
    batch_df = create_sales_df(spark, HISTORY[:1]).withColumn(
        "extra_fields", extra_fields
    )
    assert increments.append_new_lines(batch_df, stocked.clean) == 1
    assert (
        increments.append_new_lines(
            create_sales_df(spark, [*HISTORY, line()]), stocked.clean
        )
        == 1
    )
    assert stocked.clean.read().agg(F.count("*"), F.count("extra_fields")).first() == (
        4,
        1,
    )


def test_batches_append_partial_aggregates_until_compaction(
    spark, stocked, monkeypatch
):
    monkeypatch.setattr("tillbook.plans.totals.MOST_PARTS", 3)
    totals = RunningTotals(stocked, CUSTOMERS)
    row_counts = []
    totals.catch_up()
    initial_files = set(totals.table.read().inputFiles())
    for quantity in (2, 3, 4):
        assert initial_files <= set(totals.table.read().inputFiles())
        late_line = line(quantity=quantity, invoice_date=at(-900))
        increments.append_to_clean_table(create_sales_df(spark, [late_line]), stocked)
        totals.catch_up()
        assert_rows_equal(totals.read(), customer_totals(stocked.clean.read()))
        row_counts.append(totals.table.read().count())
    assert row_counts == [3, 4, 2]


def test_sparse_day_filter_skips_intermediate_days(spark, store, capsys):
    store.clean.replace(
        create_sales_df(spark, [line(invoice_date=at(day)) for day in range(300)])
    )
    first_day = (START - datetime.datetime(1970, 1, 1)).days
    filtered_df = store.clean.read(days=[first_day, first_day + 298, first_day + 299])
    filtered_df.explain("formatted")
    assert (
        filtered_df.count() == 3
        and f"LessThanOrEqual(_day,{first_day})" in capsys.readouterr().out
    )
    assert (
        150 <= store.clean.read(days=range(first_day, first_day + 300, 2)).count() < 300
    )


def test_append_deduplicates_batch_too_large_to_broadcast(spark, stocked, configure):
    configure(broadcastBytes=-1)
    assert (
        increments.append_new_lines(
            create_sales_df(spark, [*HISTORY, line()]), stocked.clean
        )
        == 1
    )


def test_appends_are_compacted_periodically_without_rewriting_history(
    spark, stocked, monkeypatch
):
    monkeypatch.setattr(increments, "APPENDS_PER_MERGE", 4)
    initial_folders = set(stocked.clean.snapshot().folders)
    for quantity in (2, 3, 4):
        increments.append_new_lines(
            create_sales_df(spark, [line(quantity=quantity)]), stocked.clean
        )
    assert len(initial_folders ^ set(stocked.clean.snapshot().folders)) == 1
    assert stocked.clean.read().count() == 5
    assert stocked.clean.added_between(1, stocked.clean.version).count() == 3
