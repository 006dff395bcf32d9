"""Shared fixtures: one local Spark session, the test-data folder, and a
DuckDB connection with every landed table registered as a view."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from gridlens.session import build_session

    session = build_session("gridlens-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        work = tempfile.mkdtemp(prefix="gridlens-tests-")
        session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_equal(a_rows, b_rows, ordered=False, rel=1e-9, abs_tol=1e-9):
    a = [tuple(_norm(v) for v in r) for r in a_rows]
    b = [tuple(_norm(v) for v in r) for r in b_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
