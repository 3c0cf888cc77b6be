"""Shared fixtures: a local session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from gridcase.session import build_session

TABLES = ["hourly_load", "scenario_facts", "portfolios", "mapping_rules", "tech_shares",
          "tech_dimension", "regional_shares", "demand_shares", "end_use_targets", "flex_index",
          "model_exports", "capacity_sheets", "capacity_contributions", "max_capacity"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "gridcase-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridcase-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(data_dir("odd")) else data_dir("odd")


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    exact = tuple((v is None, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 3) for v in row if isinstance(v, float))
    return exact + approx


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6)
    if isinstance(y, float) and isinstance(x, (float, int)) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, oracle_rows, rel=1e-9):
    """Order-insensitive comparison with a relative tolerance on floats."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
