"""Shared fixtures, including the Spark session and the sample tables under ``TEST_DATA_DIR``."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from ledgerhawk.session import build_session
from ledgerhawk.sources import stores

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start Spark outside the repo so Python workers cannot import the library, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture
def out(tmp_path) -> Path:
    """Return the path of a job output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record the delays between write retries instead of sleeping."""
    delays = []
    monkeypatch.setattr(stores, "sleep", delays.append)
    return delays


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts rows read from Parquet tables, including staged ones."""
    accumulator = spark.sparkContext.accumulator(0)
    original_read = DataFrameReader.parquet

    @udf("boolean")
    def count_row():
        accumulator.add(1)
        return True

    def read_and_count(reader, *paths):
        return original_read(reader, *paths).filter(count_row.asNondeterministic()())

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return accumulator


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
