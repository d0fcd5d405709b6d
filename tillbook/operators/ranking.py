"""Top-N queries, row numbers and prefix sums that avoid sorting a whole table in one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on
from tillbook.scratch import materialize

SortOrder = Sequence[Column | str]


def _with_position_first(df: DataFrame, position: Column) -> DataFrame:
    return df.select(position.cast("bigint").alias("position"), "*")


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, with a 1-based ``position``."""
    top_rows = df.orderBy(*order).limit(n)
    return _with_position_first(top_rows, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so no task gets a large group in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = df.withColumn("_position", position).filter(F.col("_position") <= n)
    return _with_position_first(top_rows, F.col("_position")).drop("_position")


def with_chunked_prefix_sums(
    df: DataFrame, by: Sequence[str], chunk: str, order: SortOrder, **terms: Column
) -> DataFrame:
    """Add a column for each named term with its exclusive prefix sum within the group.

    The ``chunk`` column splits each group into contiguous ranges of ``order``. Each chunk is summed
    independently and then offset by the totals of the preceding chunks.
    """

    def sum_preceding(value: Column, window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    offset_window = Window.partitionBy(*by).orderBy(chunk)
    chunk_window = Window.partitionBy(*by, chunk).orderBy(*order)
    offsets = (
        df.groupBy(*by, chunk)
        .agg(*(F.sum(term).alias(f"_{name}") for name, term in terms.items()))
        .withColumns(
            {
                f"_{name}": sum_preceding(F.col(f"_{name}"), offset_window)
                for name in terms
            }
        )
    )
    prefix_sums = {
        name: F.col(f"_{name}") + sum_preceding(term, chunk_window)
        for name, term in terms.items()
    }
    with_offsets = join_on(df, offsets, [*by, chunk])
    return with_offsets.withColumns(prefix_sums).select(*df.columns, *terms)


def with_prefix_sums(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), **terms: Column
) -> DataFrame:
    """Apply ``with_chunked_prefix_sums`` to similar-sized chunks. ``order`` must have no ties."""
    # Range boundaries are resampled on every execution, so materialize to keep the chunks stable.
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return with_chunked_prefix_sums(
        materialize(partitioned), by, "_range", order, **terms
    ).drop("_range")


def with_position(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the 1-based row number within each group when sorted by ``order``."""
    with_counts = with_prefix_sums(df, order, by, rows_before=F.lit(1))
    return _with_position_first(with_counts, F.col("rows_before") + 1).drop(
        "rows_before"
    )
