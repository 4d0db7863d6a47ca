"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["shops", "receipt_lines", "door_events", "file_listing", "text_lines", "sheet_cells"]


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck_views():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(
                    f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')"
                )
            cache[folder] = con
        return cache[folder]

    return connect


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tillroll-test-")
