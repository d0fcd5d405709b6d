"""Idempotent appends that write each line to a table exactly once.

Incoming lines are deduplicated against the target table itself. An append is therefore safe to
retry after a failure, and duplicates of any age are detected without unbounded executor state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import in_ranges, compute_task_count, union_all
from tillbook.operators.joins import (
    BloomFilter,
    split_duplicate_candidates,
    anti_join_large_table,
)
from tillbook.scratch import measured, stage_lines
from tillbook.sources.store import Store
from tillbook.sources.tables import Table

# Columns added by jobs. They are excluded from the deduplication key.
_DERIVED_FIELDS = ("total_amount", "revision_id", "z_score")

# All lines of a sale share this key, so a large batch has far fewer distinct keys than lines.
_SALE = ("invoice_ts", "invoice_no")

# This sort order gives each file a narrow time range, so later batches can skip most files.
_BY_TIME = (*_SALE, "description")
_LEAST_ROWS_PER_FILE = 50_000

# Compaction interval, which limits both the number of small files and the table's list of them.
APPENDS_PER_MERGE = 168


def find_new_lines(lines: DataFrame, table: Table, version: int) -> DataFrame:
    """Return the deduplicated ``lines`` that are not in the given version of ``table``.

    The scan is pruned to the days in the batch, so one late line does not trigger a full scan, and
    a Bloom filter keeps only probable matches. For a large batch, only potential duplicates (within
    the batch or of stored lines) are shuffled, once. The result has the columns of both inputs; a
    column missing from one side is treated as null there.
    """
    lines, batch_stats = measured(
        lines,
        stage_lines,
        rows=F.count("*"),
        sales=F.approx_count_distinct(F.xxhash64(*_SALE)),
        partitions=table.partitions_of_rows(),
        days=F.collect_set(table.partitioning.day()),
    )
    combined, row_count = lines.withColumn("_known", F.lit(False)), batch_stats["rows"]
    if version:
        existing = table.read(batch_stats["partitions"], version, batch_stats["days"])
        # Existing lines are never returned, so their derived columns can be pruned from the scan.
        derived_fields = (
            field for field in existing.schema if field.name in _DERIVED_FIELDS
        )
        null_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in derived_fields
        }
        probable_matches = BloomFilter(lines, _SALE, batch_stats["sales"]).pick_from(
            existing.withColumns(null_cols)
        )
        probable_matches, match_stats = measured(
            probable_matches, stage_lines, rows=F.count("*")
        )
        combined = union_all(
            [probable_matches.withColumn("_known", F.lit(True)), combined]
        )
        row_count += match_stats["rows"]
    non_key_cols = [
        name for name in combined.columns if name in (*_DERIVED_FIELDS, "_known")
    ]
    unique_lines, candidates, row_count = split_duplicate_candidates(
        combined, _BY_TIME, row_count
    )
    partitioned = in_ranges(candidates, _BY_TIME, row_count)
    new_lines = (
        partitioned.groupBy(
            *(f"`{name}`" for name in combined.columns if name not in non_key_cols)
        )
        .agg(*(F.max(name).alias(name) for name in non_key_cols))
        .filter(~F.col("_known"))
        .select(*(f"`{name}`" for name in combined.columns if name != "_known"))
    )
    num_files = min(
        compute_task_count(table.spark, row_count),
        min(row_count, batch_stats["rows"]) // _LEAST_ROWS_PER_FILE + 1,
    )
    if partitioned is candidates:
        new_lines = new_lines.repartitionByRange(num_files, *_BY_TIME)
    return new_lines.union(unique_lines.filter(~F.col("_known")).drop("_known"))


def append_new_lines(lines: DataFrame, table: Table) -> int:
    """Append the deduplicated ``lines`` not already in ``table`` and return the number appended."""
    version = table.version
    appended_count = table.append(
        find_new_lines(lines, table, version), based_on=version
    )
    if appended_count and table.version % APPENDS_PER_MERGE == 0:
        table.compact_recent(APPENDS_PER_MERGE)
    return appended_count


def append_to_clean_table(lines: DataFrame, store: Store) -> int:
    """Append new, deduplicated lines to the store's clean table and return the number appended.

    A revision fully supersedes its invoice, so lines of revised invoices are excluded.
    Otherwise, replaying an old line would undo a correction or restore a cancelled invoice.
    """
    if store.revisions.version:
        lines = anti_join_large_table(lines, store.revisions.read(), ["invoice_no"])
    return append_new_lines(lines, store.clean)
