"""Tests for the large-data code paths of joins, ranking and connected components."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, join_on, anti_join_large_table
from tillbook.operators.ranking import with_prefix_sums, with_position


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large shuffles."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which more than half of the rows have a null key."""
    return spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1200, F.col("id") % 300)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, configure, skewed, how):
    configure(broadcastBytes=100, hotKeyRows=50)
    lookup_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (7, "c")], "key bigint, name string"
    )
    lookup = Lookup(lookup_df)
    assert not lookup.is_small
    assert_rows_equal(
        lookup.join_to(skewed, ["key"], how), join_on(skewed, lookup_df, ["key"], how)
    )


def test_hot_key_is_distributed_across_partitions(configure, many_partitions, skewed):
    configure(broadcastBytes=100, hotKeyRows=50)
    joined = Lookup(skewed.groupBy("key").count()).join_to(skewed, ["key"])
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 800


def test_string_length_counts_towards_broadcast_threshold(spark, configure):
    configure(broadcastBytes=10_000)
    assert Lookup(spark.range(10).withColumn("name", F.lit("x"))).is_small
    assert not Lookup(spark.range(10).withColumn("name", F.lit("x" * 1000))).is_small


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_anti_join_is_null_safe(spark, configure, skewed, limit):
    configure(broadcastBytes=limit)
    incoming_df = spark.createDataFrame([(None,), (5,), (300,)], "key bigint")
    assert_rows_equal(anti_join_large_table(incoming_df, skewed, ["key"]), [(300,)])


def test_positions_and_prefix_sums_match_window_functions_across_partitions(
    many_partitions, skewed
):
    order = [F.desc(F.hash("id")), "id"]
    assert_rows_equal(
        with_position(skewed, order),
        skewed.select(F.row_number().over(Window.orderBy(*order)), "*"),
    )
    prefix_sum = F.sum("id").over(Window.partitionBy("key").orderBy(*order)) - F.col(
        "id"
    )
    assert_rows_equal(
        with_prefix_sums(skewed, order, by=["key"], before=F.col("id")),
        skewed.withColumn("before", prefix_sum),
    )


def test_connected_components_of_chain_star_and_random_graph(spark, many_partitions):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(600, leaf) for leaf in range(400, 600)] + [(700, 700)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )
