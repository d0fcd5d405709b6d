"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes existing data first, so a failed job would leave the table empty.
Instead, each write goes to a new folder and becomes visible only once a commit file lists it::

    <table>/write=<id>/[<partition>=<value>/]part-*
    <table>/_commits/<version>.json

Files are never deleted or modified in place. A table supports one writer at a time and any number
of readers. Read-modify-write operations use optimistic concurrency: they pass the version they
read as ``based_on``, and fail rather than overwrite or duplicate another writer's later commit.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.frames import union_all
from tillbook.scratch import COMPACT_PARQUET_OPTIONS, measured
from tillbook.session import SMALL_SPLIT_SETTINGS, with_defaults
from tillbook.sources.files import Folder

_DAY_COLUMN = "_day"
# Day filters are capped at this many ranges by merging across the smallest gaps. Many more would
# push the scan's generated method past the JVM's 8,000-byte limit for JIT compilation.
_MAX_DAY_RANGES = 12
# Maximum number of scans used when rewriting files.
_REWRITE_SCANS = 64


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


class CommitLog:
    """A log of sequentially numbered JSON commit records. The latest defines the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if the log is empty.

        Versions are contiguous, so a binary search avoids listing the entire commit history.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.holds(self._name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict:
        """Read the commit record for ``version``."""
        return json.loads(self._folder.read_text(self._name(version)))

    def add(self, version: int, record: dict) -> None:
        """Write a commit record. Fail if another writer has already committed ``version``."""
        self._folder.add_text(self._name(version), json.dumps(record))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec based on a low-cardinality integer column derived on write.

    If ``time`` is set, files are sorted by that column and also store a derived day column. This
    enables page skipping, since Spark does not push TIMESTAMP_NTZ filters down to Parquet.
    """

    name: str
    value: Callable[[], Column]
    time: str | None = None

    def day(self) -> Column:
        """Return the ``time`` column as days since the Unix epoch."""
        return F.unix_date(F.col(self.time).cast("date"))


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table.

    ``folders`` may also list individual files. ``added`` lists the entries with newly appended
    rows, or is None if rows may have been removed. ``replaced_in`` is the version of the last full
    overwrite, and ``source_version`` is the input version that this snapshot was derived from.
    """

    version: int = 0
    folders: Sequence[str] = ()
    added: Sequence[str] | None = None
    schema: dict | None = None
    format: str = "parquet"
    replaced_in: int = 0
    source_version: int = 0


class Table:
    """A versioned table at ``path``. Before the first write, it reads as empty with ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._schema = schema
        self._format = format
        self._options = options or {}
        self._log = CommitLog(spark, path)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. Version 0 precedes the first write."""
        version = self._log.latest_version() if version is None else version
        return Snapshot(**self._log.read(version)) if version else Snapshot()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if nothing has been committed."""
        return self._log.latest_version()

    def read(
        self,
        partitions: Iterable[int] | None = None,
        version: int | None = None,
        days: Sequence[int] = (),
    ) -> DataFrame:
        """Read a snapshot of the table or of selected ``partitions``, unaffected by later writes.

        ``days`` is a data-skipping hint: rows from other days may or may not be returned.
        """
        snapshot = self.snapshot(version)
        folders = (
            snapshot.folders
            if partitions is None
            else _prune_partition_folders(snapshot.folders, partitions)
        )
        return self._scan(snapshot, folders, days)

    def added_between(self, start_version: int, end_version: int) -> DataFrame | None:
        """Return rows appended between two versions, or None if rows may have been removed."""
        folders = []
        for version in range(start_version + 1, end_version + 1):
            added = self.snapshot(version).added
            if added is None:
                return None
            folders += added
        return self._scan(self.snapshot(end_version), folders)

    def partitions_of_rows(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.collect_set(self.partitioning.value())

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files; Spark still splits large partitions."""
        keyed_df = df.withColumn("_partition", self.partitioning.value())
        return keyed_df.hint("rebalance", "_partition").drop("_partition")

    def replace(
        self, df: DataFrame, unless_empty: bool = False, source_version: int = 0
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        base = self.snapshot()
        folders, row_count = self._write(df)
        if row_count or not unless_empty:
            metadata = {
                "replaced_in": base.version + 1,
                "source_version": source_version,
            }
            self._commit(base, df, folders, **metadata)
        return row_count

    def append(
        self, df: DataFrame, based_on: int | None = None, source_version: int = 0
    ) -> int:
        """Append ``df`` and return its row count. An empty append commits only to a new table."""
        base = self.snapshot(based_on)
        folders, row_count = self._write(df)
        if row_count or not base.version:
            metadata = {"added": folders, "source_version": source_version}
            self._commit(base, df, [*base.folders, *folders], **metadata)
        return row_count

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[int],
        based_on: int,
        source_version: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged."""
        base = self.snapshot(based_on)
        self._swap(
            base,
            df,
            _prune_partition_folders(base.folders, partitions),
            source_version=source_version,
        )

    def rewrite_files(
        self,
        files: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        based_on: int,
    ) -> None:
        """Rewrite the given ``files``, applying ``transform`` to their rows."""
        base, files = self.snapshot(based_on), set(map(_to_relative_path, files))
        affected_folders = {file.rpartition("/")[0] for file in files}.intersection(
            base.folders
        )
        paths = [path for path in base.folders if path not in affected_folders]
        for folder in sorted(affected_folders):
            names = Folder(self.spark, f"{self.path}/{folder}").names()
            paths += [f"{folder}/{name}" for name in names]
        # Each task sorts its rows on write; a single scan of all files would make those sorts large.
        files_per_scan = max(
            self.spark.sparkContext.defaultParallelism, len(files) // _REWRITE_SCANS + 1
        )
        file_groups = list(batched(sorted(files), files_per_scan)) or [()]
        df = transform(union_all(self._scan(base, group) for group in file_groups))
        new_folders, _ = self._write(df)
        self._commit(
            base, df, [*(path for path in paths if path not in files), *new_folders]
        )

    def compact(self, partitions: Sequence[int]) -> None:
        """Compact the small files left by appends in ``partitions`` without changing the data."""
        base = self.snapshot()
        df = self.clustered(self.read(partitions, base.version))
        folders = _prune_partition_folders(base.folders, partitions)
        self._swap(base, df, folders, added=[], source_version=base.source_version)

    def compact_recent(self, num_versions: int) -> None:
        """Compact only the files appended in the last ``num_versions`` versions."""
        base = self.snapshot()
        recent = map(
            self.snapshot,
            range(max(base.version - num_versions, 0) + 1, base.version + 1),
        )
        added = {folder for snapshot in recent for folder in snapshot.added or ()}
        folders = [folder for folder in base.folders if folder in added]
        df = self.clustered(self._scan(base, folders))
        self._swap(base, df, folders, added=[], source_version=base.source_version)

    def _swap(
        self, base: Snapshot, df: DataFrame, old_folders: Sequence[str], **metadata
    ) -> None:
        retained_folders = sorted(set(base.folders).difference(old_folders))
        new_folders, _ = self._write(df)
        self._commit(base, df, [*retained_folders, *new_folders], **metadata)

    def _scan(
        self, snapshot: Snapshot, folders: Sequence[str], days: Sequence[int] = ()
    ) -> DataFrame:
        schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.format(snapshot.format).options(**self._options)
        if not days:
            return reader.schema(schema).load(paths)
        with_day_df = reader.schema(
            StructType([*schema]).add(_DAY_COLUMN, "integer")
        ).load(paths)
        return with_day_df.filter(_build_day_filter(days)).drop(_DAY_COLUMN)

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        """Write ``df`` to a new folder and return the non-empty folders and the row count."""
        name = f"write={uuid.uuid4().hex}"
        spec = self.partitioning
        path, options, settings = f"{self.path}/{name}", self._options, {}
        if spec:
            df = df.withColumn(spec.name, spec.value())
        if spec and spec.time:
            df = df.withColumn(_DAY_COLUMN, spec.day())
            options = (
                COMPACT_PARQUET_OPTIONS | options
                if self._format == "parquet"
                else options
            )
            settings = SMALL_SPLIT_SETTINGS

        def save(output_df: DataFrame) -> None:
            if spec:
                output_df = output_df.sortWithinPartitions(
                    *filter(None, (spec.name, spec.time))
                )
            with with_defaults(output_df.sparkSession, settings):
                output_df.write.save(
                    path, self._format, partitionBy=spec and spec.name, **options
                )

        row_count = measured(df, save, rows=F.count("*"))[1]["rows"]
        if spec:
            return [
                f"{name}/{partition}" for partition in Folder(self.spark, path).names()
            ], row_count
        return [name] if row_count else [], row_count

    def _commit(
        self, base: Snapshot, df: DataFrame, folders: list[str], **metadata
    ) -> None:
        metadata.setdefault("replaced_in", base.replaced_in)
        schema = df.schema.jsonValue()
        snapshot = Snapshot(
            base.version + 1, folders, schema=schema, format=self._format, **metadata
        )
        self._log.add(snapshot.version, asdict(snapshot))


def _prune_partition_folders(
    folders: Sequence[str], partitions: Iterable[int]
) -> list[str]:
    values = {str(value) for value in partitions}
    return [
        folder for folder in folders if folder.split("/")[1].partition("=")[2] in values
    ]


def _build_day_filter(days: Sequence[int]) -> Column:
    """Build a predicate matching at least ``days``, plus rows whose day is null or missing."""
    days = sorted(days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    bounds = [days[0], *(day for gap in largest_gaps for day in gap), days[-1]]
    ranges = (
        f"{_DAY_COLUMN} >= {start} AND {_DAY_COLUMN} <= {end}"
        for start, end in batched(bounds, 2)
    )
    return F.expr(" OR ".join([f"{_DAY_COLUMN} IS NULL", *ranges]))


def _to_relative_path(address: str) -> str:
    return address[address.rindex("/write=") + 1 :]


def read_table_or_source(
    spark: SparkSession, path: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read ``path`` as a ``Table`` if it has commits, otherwise as a plain ``format`` source."""
    table = Table(spark, path, options=options)
    return table.read() if table.version else spark.read.load(path, format, **options)
