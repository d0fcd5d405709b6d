"""Replay a stored table through an incremental job to backfill a store or do a trial run."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import epoch_seconds
from tillbook.scratch import COMPACT_PARQUET_OPTIONS, measured, create_scratch_folder
from tillbook.sources.archive import unpack_files
from tillbook.sources.files import Folder
from tillbook.sources.store import Store
from tillbook.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

JobFactory = Callable[[str, Store], StreamJob]


def arrival_order() -> Column:
    """Return ``arrived_at`` in epoch seconds, for use as the sort key when batching."""
    return epoch_seconds(F.col("arrived_at").cast("timestamp_ntz"))


def batch_number(
    df: DataFrame, sort_key: Column, batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return each row's zero-based batch ID, for similarly sized batches ordered by ``sort_key``.

    ``sort_key`` must be integer-valued. Ties are broken by row hash.
    """
    sort_key = sort_key + F.pmod(F.hash(*df.columns), F.lit(1024)) / 1024
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        df.select(sort_key.alias("order")).approxQuantile("order", quantiles, 0.01)
        if quantiles
        else []
    )
    return sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))


def split_into_batches(
    df: DataFrame, sort_key: Column, batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by ``sort_key``."""
    batch_id = batch_number(df, sort_key, batches)
    return [df.filter(batch_id == i) for i in range(batches)]


def _deliver_batches(
    staging_dir: str, batches: Sequence[str], job_factory: JobFactory, store: Store
) -> None:
    """Move staged batches into the landing folder one at a time, restarting the job for each."""
    landing = Folder(store.spark, f"{store.root}/replayed")
    landing.create()
    for name in batches:
        landing.move_in(f"{staging_dir}/{name}", uuid.uuid4().hex)
        job_factory(landing.path, store).drain()
    if not batches:
        job_factory(landing.path, store).drain()


def replay_lines(
    lines: DataFrame,
    sort_key: Column,
    job_factory: JobFactory,
    store: Store,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all raw ``lines`` through the job as batches of Parquet files."""
    staging_dir = create_scratch_folder(store.spark, "waiting")

    def stage_batch(batch_df: DataFrame, name: str) -> int:
        def write_parquet(df: DataFrame) -> None:
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{staging_dir}/{name}")

        return measured(batch_df, write_parquet, rows=F.count("*"))[1]["rows"]

    # Write batches separately: a single partitioned write would first sort all lines by batch.
    indexed_batches = enumerate(split_into_batches(lines, sort_key, batches))
    row_counts = {
        str(i): stage_batch(batch_df, str(i)) for i, batch_df in indexed_batches
    }
    _deliver_batches(
        staging_dir,
        [name for name, count in row_counts.items() if count],
        job_factory,
        store,
    )


def replay_exports(
    exports: DataFrame,
    job_factory: JobFactory,
    store: Store,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay archived ``(file_id, arrived_at, content)`` through the job as batches of files."""
    staging_dir = create_scratch_folder(store.spark, "waiting")
    batch_id = batch_number(exports, arrival_order(), batches)
    relative_path = F.format_string("%06d/%d.csv", batch_id, "file_id")
    unpack_files(exports, relative_path, F.col("content"), staging_dir)
    _deliver_batches(
        staging_dir, Folder(store.spark, staging_dir).names(), job_factory, store
    )
