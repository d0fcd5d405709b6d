"""Comparing results with what SQL or plain Python says they should be."""

import datetime
import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.samples import SCHEMAS


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(frame: DataFrame) -> list[tuple]:
    """A frame's rows as plain tuples, with money as floats and times in UTC."""
    return [_normalize_value(row) for row in frame.toArrow().to_pylist()]


def _sort_key(row: tuple) -> tuple:
    others = [repr(value) for value in row if not isinstance(value, float)]
    return others, [float(f"{value:.9g}") for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Both sides hold the same rows, repeats included, in any order; floats to nine digits."""
    got, wanted = (
        sorted(
            (
                collect_rows(side)
                if isinstance(side, DataFrame)
                else map(_normalize_value, side)
            ),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    differing = [pair for pair in zip(got, wanted) if not _values_equal(*pair)]
    assert (
        not differing
    ), f"{len(differing)} of {len(got)}/{len(wanted)} differ: {differing[:2]}"
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """``result`` has the columns and the rows of ``sql`` over the tables in ``data_dir``."""
    expected = create_duckdb_connection(data_dir).sql(sql)
    assert result.column_names == expected.columns
    assert_rows_equal(result.to_pylist(), expected.fetchall())
