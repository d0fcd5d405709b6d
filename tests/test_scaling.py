"""Scalability tests that simulate large tables by running small ones with lowered limits."""

import itertools
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    make_basket_lines,
    make_csv_text,
    line,
    create_raw_df,
    create_sales_df,
)
from tillbook.models import recommendations
from tillbook.operators import anomalies, cleaning, joins, pairs, quality, sketches
from tillbook.operators.cleaning import clean_sales
from tillbook.plans import increments
from tillbook.plans.increments import append_new_lines
from tillbook.plans.refresh import publish_summary, rebuild_clean_table
from tillbook.queries import inputs
from tillbook.queries.catalog import discover_queries
from tillbook.scratch import stage
from tillbook.session import SMALL_SPLIT_SETTINGS, with_defaults
from tillbook.streaming import ingest, replay


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a function and records each call's positional arguments."""

    def spy(target, name: str) -> list[tuple]:
        recorded_calls = []
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            recorded_calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return recorded_calls

    return spy


def test_clustering_model_size_is_bounded_for_large_catalog(spark, calls):
    fit_calls = calls(recommendations, "_taste_clusters")
    columns = ["id % 4 AS customer_id", "string(id) AS description", "1 AS quantity"]
    rows = recommendations.recommend(spark.range(20_000).selectExpr(*columns)).collect()
    [(_, num_clusters, num_features, _)] = fit_calls
    assert 8 * num_clusters * num_features <= 16 * 2**20
    assert len(rows) == 40 and all(
        int(row.description) % 4 != row.customer_id for row in rows
    )


def test_cleaning_large_table_uses_one_shuffle_and_bounded_partitions(
    spark, configure, capsys
):
    lines = [
        line(invoice_no=str(n % 2), description=str(n % 1200)) for n in range(1500)
    ]
    expected = create_sales_df(spark, lines)
    configure(taskRows=50)
    sales = clean_sales(create_raw_df(spark, lines).coalesce(1))
    sales.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        max(row[1] for row in sales.groupBy(F.spark_partition_id()).count().collect())
        <= 100
    )
    assert_rows_equal(sales, expected)


def test_heavily_duplicated_line_is_deduplicated_before_shuffle(
    spark, configure, capsys
):
    configure(taskRows=50)
    sales = clean_sales(create_raw_df(spark, [line()] * 200))
    sales.explain()
    assert "rangepartitioning" not in capsys.readouterr().out and sales.count() == 1


def test_pairs_are_pruned_per_partition_before_ranking(spark, configure, calls):
    baskets = [["BAG", *(f"P{(n + k) % 40}" for k in range(n % 7))] for n in range(60)]
    baskets.append([f"P{n}" for n in range(0, 40, 4)])
    sales = create_sales_df(spark, make_basket_lines(baskets))
    counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    ranked = sorted((a, -count, b) for (a, b), count in counts.items())
    top_pairs = [
        list(group)[:2] for _, group in itertools.groupby(ranked, lambda pair: pair[0])
    ]
    configure(taskRows=30, broadcastBytes=1000)
    rank_calls = calls(pairs, "_best_partners")
    actual = pairs.bought_together(sales, 2, 8).select(
        "description", "partner", "pair_count"
    )
    assert_rows_equal(
        actual, [(a, b, -count) for a, count, b in itertools.chain(*top_pairs)]
    )
    assert rank_calls[0][0].count() < len(counts) / 2


def test_affinity_pairs_are_filtered_before_product_join(spark, calls):
    baskets = [*itertools.combinations("ABCDEFGH", 2), *["XY"] * 3]
    sales = create_sales_df(spark, make_basket_lines(baskets))
    describe_calls = calls(pairs._EncodedBaskets, "describe")
    assert_rows_equal(pairs.build_affinity_edges(sales), [("X", "Y", 1), ("Y", "X", 1)])
    assert describe_calls[0][1].count() == 1


def test_small_csv_files_are_packed_into_fewer_tasks(spark, store, folder):
    for index in range(200):
        (folder / f"{index}.csv").write_text(
            make_csv_text([line(invoice_no=str(index))])
        )
    job = ingest.watch_csv_folder(str(folder), store)
    tracker = spark.sparkContext.statusTracker()
    original_conf, job_groups = spark.conf.getAll, []

    def apply_batch(batch, batch_id: int) -> None:
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        job.apply(batch, batch_id)

    replace(job, apply=apply_batch).drain()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_groups[0]))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 200
    assert store.clean.read().count() == 200 and spark.conf.getAll == original_conf


def test_large_batch_drops_duplicate_and_existing_lines_in_one_shuffle(
    spark, store, configure, calls, capsys
):
    lines = [line(invoice_no=str(n // 3), quantity=n, country=None) for n in range(120)]
    store.clean.replace(create_sales_df(spark, lines[:50]))
    batch = create_sales_df(spark, lines[20:])
    configure(taskRows=40, broadcastBytes=64)
    append_calls = calls(store.clean, "append")
    assert append_new_lines(batch.union(batch), store.clean) == 70
    append_calls[0][0].explain()
    assert capsys.readouterr().out.count("Exchange rangepartitioning") == 1
    assert_rows_equal(store.clean.read(), create_sales_df(spark, lines))


def test_anti_join_prefilters_history_when_keys_exceed_broadcast_limit(
    spark, configure, calls
):
    configure(broadcastBytes=8000)
    join_calls = calls(joins, "join_on")
    new_rows = joins.anti_join_large_table(
        spark.range(19_900, 20_900), spark.range(20_000), ["id"]
    )
    assert_rows_equal(new_rows, spark.range(20_000, 20_900))
    assert join_calls[-1][1].count() < 500


def test_rejected_lines_skips_join_for_valid_unique_records(spark, calls):
    lines = [line(quantity=n) for n in range(300)]
    lines += [
        lines[0],
        line(customer_id=None),
        line(invoice_date="soon"),
        line(customer_id=None),
    ]
    lookup_calls = calls(quality, "lookup")
    rejected = quality.rejected_lines(create_raw_df(spark, lines))
    assert_rows_equal(
        rejected.select("record_id", "reason", "duplicate_of"),
        [
            (301, "duplicate", 1),
            (302, "incomplete", None),
            (303, "undated", None),
            (304, "duplicate", 302),
        ],
    )
    assert lookup_calls[0][0].count() < 20


def test_rewrite_files_limits_files_per_task(spark, store):
    table = store.table("numbers")
    num_files = 5 * spark.sparkContext.defaultParallelism
    table.replace(spark.range(num_files, numPartitions=num_files))
    table.rewrite_files(table.read().inputFiles(), lambda df: df, table.version)
    assert len(table.read().inputFiles()) >= num_files / 2
    assert_rows_equal(table.read(), spark.range(num_files))


def test_large_key_set_shuffles_only_candidate_rows(spark, configure, calls):
    configure(broadcastBytes=8000)
    join_calls = calls(joins, "salted_join")
    keys = spark.range(0, 20_000, 40)
    assert_rows_equal(joins.KeySet(keys, "id").pick_from(spark.range(20_000)), keys)
    assert join_calls[0][0].count() < 1000


def test_replay_delivers_all_lines_without_partitioning_by_batch(spark, store, calls):
    lines = spark.range(90)
    partition_by_calls = calls(type(lines.write), "partitionBy")
    job = Mock()
    replay.replay_lines(lines, F.col("id"), job, store)
    assert job.return_value.drain.call_count == 3 and not partition_by_calls
    assert_rows_equal(spark.read.parquet(f"{store.root}/replayed/*"), lines)


def test_rebuild_colocates_lines_of_each_invoice(spark, store, configure):
    lines = [
        line(invoice_no=str(n % 40), quantity=n, invoice_date=at(n % 40))
        for n in range(400)
    ]
    configure(taskRows=50)
    assert rebuild_clean_table(create_raw_df(spark, lines), store) == 400
    stored = store.clean.read()
    assert len(stored.inputFiles()) >= 4
    assert stored.select("invoice_no", "_metadata.file_path").distinct().count() == 40


@pytest.mark.parametrize(
    "name",
    [
        "amount_stats",
        "approx_amount_percentiles",
        "approx_product_fences",
        "approx_reach_counts",
        "price_anomalies",
        "product_amount_anomalies",
    ],
)
def test_report_sizes_cleaning_partitions_by_row_count(
    spark, odd_dir, configure, calls, name
):
    raw = spark.read.parquet(f"{odd_dir}/raw_invoice_lines.parquet")
    configure(taskRows=200)
    repartition_calls = calls(type(raw), "repartitionByRange")
    discover_queries()[name](spark, odd_dir).collect()
    assert 200 * repartition_calls[0][1] >= raw.count()


@pytest.mark.parametrize("broadcast_bytes, most", [(2**20, 100), (-1, 420)])
def test_large_batch_shuffles_only_possibly_duplicate_or_existing_lines(
    spark, store, configure, calls, broadcast_bytes, most
):
    lines = [
        line(invoice_no=str(n // 4), description=[None, *"ABC"][n % 4])
        for n in range(400)
    ]
    lines.append(line(invoice_no="0", description=None, quantity=2))
    store.clean.replace(create_sales_df(spark, lines[:10]))
    expected = create_sales_df(spark, lines)
    original_conf_keys = set(spark.conf.getAll)
    batch = expected.union(create_sales_df(spark, lines[8:17]))
    configure(taskRows=100, broadcastBytes=broadcast_bytes)
    repartition_calls = calls(increments, "in_ranges")
    assert append_new_lines(batch, store.clean) == 391
    assert repartition_calls[0][0].count() < most
    assert_rows_equal(store.clean.read(), expected)
    assert all(".zstd." in path for path in store.clean.read().inputFiles())
    assert all("tillbook" in key for key in set(spark.conf.getAll) - original_conf_keys)


def test_refresh_shuffles_only_candidate_duplicates(spark, store, configure, calls):
    lines = [
        line(invoice_no=str(n // 4), description=[None, *"ABC"][n % 4])
        for n in range(400)
    ]
    lines += [
        lines[0],
        lines[1] | {"unit_price": 1.00001},
        lines[2] | {"country": None},
    ]
    lines += [line(invoice_no=None), line(invoice_date="soon")]
    expected = create_sales_df(spark, lines)
    configure(taskRows=100)
    dedup_calls = calls(cleaning, "drop_duplicate_lines")
    assert publish_summary(create_raw_df(spark, lines), store) == "published"
    assert sum(df.count() for (df,) in dedup_calls) < 40
    assert_rows_equal(store.clean.read(), expected)
    assert (
        store.summaries.open().section("overall_summary").first().total_revenue == 401
    )


@pytest.mark.parametrize("copies", [0, 5, 200])
def test_in_place_cleaning_matches_default_for_any_duplicate_count(
    spark, configure, copies
):
    lines = [line(invoice_no=str(n)) for n in range(200)]
    raw = create_raw_df(spark, lines + lines[:copies]).withColumn(
        "till.no", F.col("record_id") % 40
    )
    expected = clean_sales(raw)
    configure(taskRows=50)
    sales = clean_sales(raw, in_place=True)
    assert sales.dtypes == expected.dtypes and sales.count() == 200
    assert_rows_equal(sales, expected)


def get_max_codegen_method_size(df, capsys) -> int:
    """Return the bytecode size of the largest method that Spark generates for ``df``."""
    df.collect()
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_lookup_of_many_noncontiguous_dates_stays_under_jit_limit(
    spark, store, calls, capsys
):
    lines = [line(invoice_no=str(n), invoice_date=at(n)) for n in range(300)]
    store.clean.replace(create_sales_df(spark, lines))
    probe_calls = calls(joins.BloomFilter, "pick_from")
    assert increments.find_new_lines(
        create_sales_df(spark, lines[::2]), store.clean, 1
    ).isEmpty()
    [(bloom_filter, history)] = probe_calls
    assert get_max_codegen_method_size(bloom_filter.pick_from(history), capsys) < 8000


def test_ingest_of_many_noncontiguous_dates_stays_under_jit_limit(
    spark, store, calls, capsys
):
    lines = [line(invoice_no=str(n), invoice_date=at(n)) for n in range(300)]
    store.clean.replace(create_sales_df(spark, lines[:200]))
    probe_calls = calls(joins.BloomFilter, "pick_from")
    batch = create_raw_df(spark, lines[::2])
    replay.replay_lines(batch, F.lit(0), ingest.incremental_refresh, store, batches=1)
    [(bloom_filter, history)] = probe_calls
    assert get_max_codegen_method_size(bloom_filter.pick_from(history), capsys) < 8000
    assert (
        store.summaries.open().section("overall_summary").first().total_revenue == 250
    )


@pytest.mark.parametrize("hot", [line(), line(invoice_no=None, description=None)])
def test_partitions_of_other_keys_stay_bounded_with_hot_key(
    spark, configure, calls, hot
):
    lines = [line(invoice_no=f"other {n}") for n in range(600)] + [hot] * 200
    expected = create_sales_df(spark, lines)
    configure(taskRows=50)
    dedup_calls = calls(cleaning, "drop_duplicate_lines")
    assert_rows_equal(clean_sales(create_raw_df(spark, lines).coalesce(1)), expected)
    assert dedup_calls
    for (df,) in dedup_calls:
        partition_sizes = (
            df.filter("invoice_no != '1'").groupBy(F.spark_partition_id()).count()
        )
        assert all(row[1] <= 100 for row in partition_sizes.collect())


@pytest.mark.parametrize(
    "report", [sketches.amount_percentiles, sketches.reach_sketches]
)
def test_sketch_partitions_stay_bounded_with_hot_key(spark, configure, calls, report):
    raw = create_raw_df(
        spark, [line(invoice_no=f"other {n}") for n in range(600)] + [line()] * 200
    )
    configure(taskRows=50)
    repartition_calls = calls(type(raw), "repartitionByRange")
    assert report(clean_sales(raw)).first().line_count == 601
    assert 50 * repartition_calls[0][1] >= 600


def get_max_task_rows(recorded_calls: list[tuple]) -> int:
    """Return the row count of the largest partition among the DataFrames in ``recorded_calls``."""
    partition_sizes = (
        df.groupBy(F.spark_partition_id()).count() for (df,) in recorded_calls
    )
    return max(row[1] for counts in partition_sizes for row in counts.collect())


@pytest.mark.parametrize("others", [0, 100])
def test_percentiles_split_distinct_hot_key_lines_across_tasks(
    spark, configure, calls, others
):
    lines = [line(quantity=n % 500) for n in range(600)] + [line(unit_price=1.00001)]
    lines += [line(invoice_no=f"other {n}") for n in range(others)]
    expected = sketches.amount_percentiles(create_sales_df(spark, lines))
    configure(taskRows=50)
    dedup_calls = calls(cleaning, "drop_duplicate_lines")
    raw = create_raw_df(spark, lines).withColumn("till.no", F.lit(1)).coalesce(1)
    assert_rows_equal(sketches.amount_percentiles(clean_sales(raw)), expected)
    assert get_max_task_rows(dedup_calls) <= 100


def test_reach_counts_split_distinct_hot_key_lines_across_tasks(
    spark, configure, calls
):
    lines = [
        line(description=None, customer_id=n % 250, invoice_date=at(n))
        for n in range(500)
    ]
    lines += lines[:100]
    expected = sketches.estimate_reach(
        sketches.reach_sketches(create_sales_df(spark, lines))
    )
    configure(taskRows=50)
    dedup_calls = calls(cleaning, "drop_duplicate_lines")
    sales = clean_sales(create_raw_df(spark, lines).coalesce(1))
    assert_rows_equal(sketches.estimate_reach(sketches.reach_sketches(sales)), expected)
    assert get_max_task_rows(dedup_calls) <= 100


@pytest.fixture
def many_files(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Return a data directory and its rows per table. Each ten-row file fills one small split."""
    num_files = 4 * spark.sparkContext.defaultParallelism
    invoices = spark.range(10 * num_files, numPartitions=num_files).selectExpr(
        "string(id) AS invoice_no"
    )
    lines = invoices.crossJoin(
        F.broadcast(create_raw_df(spark, [line()]).drop("invoice_no"))
    )
    for name in ("raw_invoice_lines", "landing_lines"):
        lines.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setitem(
        SMALL_SPLIT_SETTINGS, "spark.sql.files.maxPartitionBytes", 10_000
    )
    return str(tmp_path), 10 * num_files


@pytest.mark.parametrize("name", ["approx_reach_counts", "approx_amount_percentiles"])
def test_cleaning_shuffle_reads_small_input_splits(
    spark, many_files, configure, calls, name
):
    data_dir, row_count = many_files
    configure(taskRows=20)
    original_conf = spark.conf.getAll
    repartition_calls = calls(type(spark.range(0)), "repartitionByRange")
    result = discover_queries()[name](spark, data_dir)
    assert {row.line_count for row in result.collect()} == {row_count}
    assert get_max_task_rows([args[:1] for args in repartition_calls]) == 10
    assert result.sparkSession is spark and spark.conf.getAll == original_conf


def test_landing_lines_use_small_splits_unless_session_overrides_size(
    spark, many_files
):
    data_dir, row_count = many_files
    with with_defaults(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert get_max_task_rows([(inputs.landing_lines(spark, data_dir),)]) == 10
        with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": 2**40}):
            assert (
                get_max_task_rows([(inputs.landing_lines(spark, data_dir),)])
                == row_count
            )


@pytest.mark.parametrize(
    "report",
    [
        sketches.product_fences,
        anomalies.price_anomalies,
        anomalies.product_amount_anomalies,
    ],
)
def test_product_statistics_are_aggregated_from_small_splits(
    spark, monkeypatch, report
):
    lines = [
        line(stock_code=str(n % 9), description=str(n % 9), quantity=n)
        for n in range(200)
    ]
    sales = stage(create_sales_df(spark, lines).repartition(4))
    split_counts = []
    original = joins.measured

    def record_split_count(*args, **metrics):
        split_counts.append(sales.select("quantity").rdd.getNumPartitions())
        return original(*args, **metrics)

    monkeypatch.setattr(joins, "measured", record_split_count)
    monkeypatch.setitem(SMALL_SPLIT_SETTINGS, "spark.sql.files.maxPartitionBytes", 3000)
    with with_defaults(spark, {"spark.sql.files.minPartitionNum": 1}):
        report(sales).collect()
        assert split_counts[0] >= 4 and sales.rdd.getNumPartitions() == 1
