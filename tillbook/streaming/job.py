"""File-source streaming jobs with a micro-batch handler, run once or on a schedule."""

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillbook.schema import LANDING_SCHEMA
from tillbook.scratch import create_scratch_folder
from tillbook.session import SMALL_SPLIT_SETTINGS, get_setting, with_defaults
from tillbook.sources.files import Folder

# On these file systems, looking up a file on the driver is faster than launching a listing task.
_LOW_LATENCY_SCHEMES = ("file", "hdfs", "viewfs")

_SMALL_FILE_BYTES = 2**16


def nothing() -> None:
    """No-op default for optional job callbacks."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` with each micro-batch of ``source`` and its batch ID.

    Interrupted batches are replayed, so ``apply`` must be idempotent for exactly-once results.
    ``finish`` runs once after the backlog is processed and must also be idempotent. Spark
    ``settings`` apply while batches run, unless they are already set on the session.
    """

    source: DataFrame
    apply: Callable[[DataFrame, int], None]
    checkpoint: str
    finish: Callable[[], object] = nothing
    settings: dict[str, int] = field(default_factory=dict)

    def drain(self) -> None:
        """Process all files that have arrived since the last run, in as many batches as needed."""
        writer = self.source.writeStream.foreachBatch(self.apply).trigger(
            availableNow=True
        )
        with with_defaults(
            self.source.sparkSession, SMALL_SPLIT_SETTINGS | self.settings
        ):
            writer.start(checkpointLocation=self.checkpoint).awaitTermination()
        self.finish()

    def start(self, every: str = "1 hour") -> StreamingQuery:
        """Start a long-running query that calls ``drain`` at the given interval.

        A processing-time trigger on the file source would run one batch per interval and might
        never catch up. Instead, a rate source acts as a timer and each tick drains the backlog.
        """
        spark = self.source.sparkSession
        ticks_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = ticks_df.writeStream.foreachBatch(lambda *_: self.drain())
        return writer.trigger(processingTime=every).start(
            checkpointLocation=create_scratch_folder(spark, "ticks")
        )


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, such as restored files.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=get_setting(spark, "filesPerBatch"),
        maxFileAge=f"{get_setting(spark, 'maxFileAgeDays')}d",
    )


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw sales lines from Parquet files in ``folder`` and its subfolders."""
    return _create_file_stream_reader(spark).schema(LANDING_SCHEMA).parquet(folder)


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that discovers new files under ``folder``; see ``list_batch_files``."""
    return _create_file_stream_reader(spark).text(folder)


def get_small_file_settings(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return Spark settings that scale a batch's task count with data size, not file count.

    By default Spark runs one listing task per file and one read task per 32 files, however small.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        "spark.sql.files.openCostInBytes": _SMALL_FILE_BYTES,
        f"{prefix}.parallelism": spark.sparkContext.defaultParallelism,
    }
    if urlsplit(Folder(spark, folder).path).scheme in _LOW_LATENCY_SCHEMES:
        settings[f"{prefix}.threshold"] = get_setting(spark, "filesPerBatch")
    return settings


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """List a batch's files (at most ``filesPerBatch``) from the checkpoint's file source log.

    The log includes zero-byte files, which produce no rows in the batch DataFrame.
    """
    log = Folder(spark, f"{checkpoint}/sources/0")
    name = str(batch_id) if log.holds(str(batch_id)) else f"{batch_id}.compact"
    entries_df = spark.read.json(f"{log.path}/{name}", "path string, batchId bigint")
    return [
        unquote(row.path)
        for row in entries_df.filter(F.col("batchId") == batch_id).collect()
    ]
