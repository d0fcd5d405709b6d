"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on an executor, so losing one never loses a finished step.
"""

import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.sources.files import Folder

# Parquet options for invoice lines: dictionary pages large enough for the product names, and
# row groups small enough to distribute across small input splits.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
    "parquet.block.size": str(16 * 2**20),
}

_local_scratch_folder: list[str] = []


def set_local_scratch_folder(folder: str) -> None:
    """Name the scratch folder for sessions on one machine that have no ``spark.checkpoint.dir``."""
    _local_scratch_folder[:] = [folder]


def _get_default_folder(spark: SparkSession) -> str:
    """Return the local scratch folder if applicable, else a folder in the shared warehouse."""
    if _local_scratch_folder and spark.sparkContext.master.split("[")[0] == "local":
        return _local_scratch_folder[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if urlsplit(
        warehouse
    ).scheme == "file" and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse}/tillbook-scratch"


def _get_app_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlsplit(configured_dir).path in current_dir
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or _get_default_folder(spark))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = Folder(spark, f"{_get_app_folder(spark)}/{purpose}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that downstream steps can reuse it without recomputation."""
    _get_app_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize ``frame`` as Parquet to enable column pruning and accurate size estimates."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_lines(lines: DataFrame) -> DataFrame:
    """Stage invoice lines using ``COMPACT_PARQUET_OPTIONS``."""
    return stage(lines, **COMPACT_PARQUET_OPTIONS)


def measured(
    frame: DataFrame, save: Callable[[DataFrame], Any] = materialize, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Return the result of ``save(frame)`` and the ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    result = save(frame.observe(observation, *metric_columns))
    return result, observation.get
