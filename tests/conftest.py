"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import collections
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linemart.schemas import INPUT_TABLES


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linemart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


class DuckChecker:
    """Runs reference SQL over the raw inputs of one folder, registered under their names."""

    def __init__(self, folder: Path):
        import duckdb

        self.con = duckdb.connect()
        for t in INPUT_TABLES:
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")

    def rows(self, sql: str):
        return self.con.execute(sql).fetchall()

    def assert_same(self, df, sql: str) -> None:
        got, want = bag(df.collect()), bag(self.rows(sql))
        assert got == want, (
            f"spark-only {list((got - want).items())[:3]} / sql-only {list((want - got).items())[:3]}"
        )


@pytest.fixture(scope="session")
def duck_sf001(data_dir) -> DuckChecker:
    return DuckChecker(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def duck_odd(data_dir) -> DuckChecker:
    return DuckChecker(data_dir / "odd")
