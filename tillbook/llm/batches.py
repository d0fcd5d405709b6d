"""Apply NumPy functions to Arrow batches, in slices sized independently of the session config."""

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.scratch import create_scratch_folder
from tillbook.sources.files import Folder

SLICE_BYTES = 2**20

# A task holds about five off-heap copies of an Arrow batch, and Spark allows 64 MB per batch.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Columns = Sequence[Any]

_contexts_with_library = weakref.WeakSet()

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files("tillbook"), "tillbook")
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.add_bytes(name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(sc)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and set the Arrow batch size, preserving any size set by the caller."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


@contextmanager
def _managed_worker_memory() -> Iterator[None]:
    """Make Arrow share NumPy's allocator, and release freed memory to the OS on entry and exit.

    Spark reuses Python workers, and each allocator retains freed memory. A worker would otherwise
    hold the peak memory of both allocators, on top of the executor heap, through all later stages.
    """
    _release_memory()
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        _release_memory()


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, materializing at most ``step`` as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def iter_column_batches(rows: Iterable[tuple], step: int = 4096) -> Iterator[Columns]:
    """Transpose rows into columnar batches of up to ``step`` rows. Inverse of ``iter_rows``."""
    return (list(zip(*batch)) for batch in batched(rows, step))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to match ``schema``."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _managed_worker_memory():
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def flat_map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row to zero or more rows, passing through all columns not in ``input_cols``.

    ``func`` receives a slice of each input column, with the text column first. It returns each
    result's source row index within the slice, followed by the columns of ``schema``.
    """
    passthrough_schema = df.drop(*input_cols).schema
    passthrough_cols = passthrough_schema.names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_slices(batch[input_cols[0]], size):
                indices, *columns = func(*(batch[name][chunk] for name in input_cols))
                indices = np.asarray(indices, np.int64)
                yield [
                    *(batch[name][chunk].take(indices) for name in passthrough_cols),
                    *columns,
                ]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def with_text_results(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns of ``schema`` by applying ``func`` as an Arrow UDF.

    Only ``input_cols`` are sent to Python. The text column must come first.
    """
    _prepare_session(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        with _managed_worker_memory():
            batches = [
                _to_record_batch(
                    func(*(column[chunk] for column in columns)), arrow_schema
                )
                for chunk in iter_slices(columns[0], size)
            ]
            return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    result_col = unique_column_name(df, "results")
    fields = {field: F.col(result_col)[field] for field in return_type.names}
    return (
        df.withColumn(result_col, udf(*input_cols)).withColumns(fields).drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
