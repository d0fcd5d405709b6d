"""Tests for atomic table commits and the scratch directory."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import at, line, create_raw_df, create_sales_df
from tillbook.plans.refresh import rebuild_clean_table
from tillbook.schema import CLEAN_FIELDS
from tillbook.scratch import materialize, stage
from tillbook.sources.tables import CommitLog, read_table_or_source

TWO_YEAR_LINES = [line(), line(invoice_date=at(400))]


def test_rebuild_drops_stale_partitions_and_allows_empty_result(spark, store):
    rebuild_clean_table(create_raw_df(spark, TWO_YEAR_LINES), store)
    partitions = {Path(file).parent.name for file in store.clean.read().inputFiles()}
    assert partitions == {"invoice_year=2023", "invoice_year=2024"}
    rebuild_clean_table(create_raw_df(spark, TWO_YEAR_LINES[1:]), store)
    assert_rows_equal(store.clean.read(), create_sales_df(spark, TWO_YEAR_LINES[1:]))
    assert rebuild_clean_table(create_raw_df(spark, [line(quantity=None)]), store) == 0
    assert (
        store.clean.read().isEmpty()
        and tuple(store.clean.read().columns) == CLEAN_FIELDS
    )


def test_failed_write_is_not_committed_and_snapshots_stay_readable(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    snapshot = table.read()
    fail_on_last_row = F.when(F.col("id") < 8, 1).otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(9).select(fail_on_last_row.alias("id")))
    assert table.version == 1 and table.read().count() == 3
    table.replace(spark.range(5))
    assert (snapshot.count(), table.read().count(), table.read(version=1).count()) == (
        3,
        5,
        3,
    )


def test_replace_partitions_preserves_files_of_other_partitions(spark, store):
    store.clean.replace(create_sales_df(spark, TWO_YEAR_LINES))
    untouched_files = store.clean.read([2023]).inputFiles()
    store.clean.replace_partitions(
        store.clean.read([2024]).limit(0), [2024], based_on=1
    )
    assert store.clean.read().inputFiles() == untouched_files


def test_added_between_returns_appended_rows_unless_rows_were_removed(spark, store):
    table = store.table("numbers")
    table.append(spark.range(2))
    table.append(spark.range(5, 7))
    assert table.append(spark.range(0)) == 0 and table.version == 2
    assert_rows_equal(table.added_between(1, 2), [(5,), (6,)])
    table.replace(spark.range(1))
    assert table.added_between(2, 3) is None


def test_compaction_merges_files_and_adds_no_rows(spark, store):
    for quantity in range(3):
        store.clean.append(create_sales_df(spark, [line(quantity=quantity)]))
    store.clean.compact([2023])
    assert len(store.clean.read().inputFiles()) == 1
    assert_rows_equal(store.clean.read(), store.clean.read(version=3))
    assert_rows_equal(store.clean.added_between(2, 4).select("quantity"), [(2,)])


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.add(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        log.add(1, {"writer": "second"})
    assert log.read(log.latest_version()) == {"writer": "first"}


def test_latest_version_is_found_for_any_log_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(20):
        assert log.latest_version() == version
        log.add(version + 1, {})


def test_commit_based_on_stale_version_is_rejected(spark, store):
    table = store.table("numbers")
    table.append(spark.range(2))
    with pytest.raises(FileExistsError):
        table.append(spark.range(2), based_on=0)
    assert table.read().count() == 2


def test_path_is_read_as_table_or_plain_files(spark, store, tmp_path):
    store.table("numbers", format="orc").replace(spark.range(3))
    spark.range(4).write.json(str(tmp_path / "plain"))
    assert read_table_or_source(spark, f"{store.root}/numbers").count() == 3
    assert read_table_or_source(spark, str(tmp_path / "plain"), "json").count() == 4
    with pytest.raises(FileNotFoundError):
        store.table("absent").read()


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materialize(session.range(3)).count() == 3 and list(
        tmp_path.glob("*/rdd-*/part-*")
    )
    staged_path = Path(urlsplit(stage(session.range(3)).inputFiles()[0]).path)
    assert staged_path.is_relative_to(tmp_path)
