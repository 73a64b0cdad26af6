"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["cycle_readings", "raw_telemetry_lines", "subset_catalog", "deployed_models", "scaling_stats"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleetcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _close(a, b, rel, abs_tol):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _normal(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                     rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None):
    """Rows must match one to one; floats within tolerance, NULL only against NULL."""
    if columns is not None:
        assert list(actual.columns) == columns, (list(actual.columns), columns)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    sort_cols = key or cols
    a = actual.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in cols:
            x, y = _normal(a.at[i, c]), _normal(e.at[i, c])
            if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            if hasattr(y, "tzinfo") and getattr(y, "tzinfo", None) is not None:
                y = y.replace(tzinfo=None)
            if not _close(x, y, rel, abs_tol):
                bad.append((i, c, x, y))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"
