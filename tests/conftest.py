"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory of generated tables."""

import os
from pathlib import Path

import pytest

from tests.samples import make_edge_case_tables, write_tables
from tillbook.session import create_session_builder
from tillbook.sources.store import Store

# The tests run thousands of tiny jobs, too short to amortize the cost of the C2 JIT compiler.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("tillbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of generated tables with about 50,000 raw lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables with nulls, duplicates and edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the generated and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def folder(tmp_path) -> Path:
    """Empty directory for input files."""
    path = tmp_path / "input"
    path.mkdir()
    return path


@pytest.fixture
def configure(spark):
    """Override ``spark.tillbook.*`` settings for the duration of one test."""
    overridden_keys = []

    def set_config(**settings: int) -> None:
        for name, value in settings.items():
            overridden_keys.append(f"spark.tillbook.{name}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)
