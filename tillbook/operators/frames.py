"""Shared DataFrame helpers for unions, partitioning and type conversion."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, TimestampNTZType

from tillbook.functions.times import utc_instant
from tillbook.schema import UNITS
from tillbook.session import get_setting

_SMALL_SCAN_SPLITS = 4

# Sample size for hot key detection: the expected sampled rows for a key that would fill one task.
_SAMPLES_PER_TASK = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with only a few input splits across all cores.

    Only small inputs are shuffled, so key skew is harmless. Larger inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > min(_SMALL_SCAN_SPLITS, cores // 2):
        return df
    return df.repartition(cores, *keys)


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count at ``taskRows`` rows each, rounded up to a multiple of the cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / get_setting(spark, "taskRows") / cores), 1)


def partition_with_skew_split(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Range-partition a large DataFrame to bound task size when grouping by ``keys`` or a superset.

    Spark otherwise partially aggregates each input split before the shuffle, which only fills
    memory and spills for mostly distinct rows. Ranges also co-locate similar rows for compression.

    Returns two lists, ``(bounded, skewed)``. Rows with hot keys go in the second and are not
    shuffled. The subsets share no keys, so each can be aggregated independently. Small or streaming
    input is returned as ``([df], [])``. ``df`` is read several times; persist it if expensive.
    """
    if df.isStreaming:
        return [df], []
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    task_rows = get_setting(spark, "taskRows")
    if row_count <= task_rows:
        return [df], []
    fraction = min(_SAMPLES_PER_TASK / task_rows, 1.0)
    key_hash = F.xxhash64(*keys)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(key_hash).count()
    # Safe to collect: each hot key fills a task, so there are no more hot keys than tasks.
    hot_hashes = [
        row[0] for row in counts.filter(F.col("count") > fraction * task_rows).collect()
    ]
    if not hot_hashes:
        return [df.repartitionByRange(compute_task_count(spark, row_count), *keys)], []
    non_skewed = df.filter(~key_hash.isin(hot_hashes))
    if (row_count := non_skewed.count()) <= task_rows:
        return [], [df]
    return [
        non_skewed.repartitionByRange(compute_task_count(spark, row_count), *keys)
    ], [df.filter(key_hash.isin(hot_hashes))]


def partition_for_aggregation(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> list[DataFrame]:
    """List all ``partition_with_skew_split`` subsets. Map-side aggregation reduces the hot keys."""
    bounded, skewed = partition_with_skew_split(df, keys, row_count)
    return bounded + skewed


def in_ranges(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Union the ``partition_for_aggregation`` subsets. With a hot key, grouping shuffles again."""
    return union_all(partition_for_aggregation(df, keys, row_count))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Apply ``withColumns`` while blocking predicate pushdown through expensive expressions.

    Catalyst inlines a projected expression into every filter on it, which would parse each
    value twice. It does not inline generator output, so a single-row generator acts as a barrier.
    """
    aliases = {name: f"_new_{name}" for name in columns}
    generated = df.select(
        "*", F.stack(F.lit(1), *columns.values()).alias(*aliases.values())
    )
    renamed = {name: F.col(alias) for name, alias in aliases.items()}
    return generated.withColumns(renamed).drop(*aliases.values())


def _to_report_column(field: StructField) -> Column:
    column = F.col(field.name)
    if field.dataType in (UNITS, IntegerType()):
        column = column.try_cast("bigint")
    elif isinstance(field.dataType, DecimalType):
        column = column.cast("double")
    elif isinstance(field.dataType, TimestampNTZType):
        column = utc_instant(column)
    return column.alias(field.name)


def to_report_types(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` (all by default) and cast them to the types that reporting tools expect.

    Money becomes double, and sale times are interpreted as UTC timestamps. Counts and units become
    bigint; a sum of units that overflows becomes null.
    """
    selected = df.select(*columns) if columns else df
    return selected.select(*map(_to_report_column, selected.schema))
