"""Spark session setup for the CLI, and library configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Maximum measured size of a table that can be broadcast.
    "broadcastBytes": 64 * 2**20,
    # Join keys with more rows than this are treated as skewed and split across tasks.
    "hotKeyRows": 1_000_000,
    # Target rows per task for steps that hold their rows in memory.
    "taskRows": 600_000,
    # CSV files larger than this are read by multiple tasks.
    "wholeFileBytes": 16 * 2**20,
    # Maximum files per micro-batch when a stream processes its backlog.
    "filesPerBatch": 10_000,
    # Streams ignore and stop tracking files modified this long before the newest file.
    "maxFileAgeDays": 36_500,
}

# For scans that sort or aggregate: Spark's default 128 MB split can hold ten million lines.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": 16 * 2**20}


def get_setting(spark: SparkSession, name: str) -> int:
    """The value of ``spark.tillbook.<name>`` in this session, or its default."""
    return int(spark.conf.get(f"spark.tillbook.{name}", str(_DEFAULTS[name])))


@contextmanager
def with_defaults(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, defaults: dict[str, int]) -> SparkSession:
    """Create a session with the configuration of ``spark``, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll).items():
        # Copy non-Spark keys too: they are passed to the file system and may hold credentials.
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def create_session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a builder configured for these jobs. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
