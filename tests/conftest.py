"""Shared fixtures: one local Spark session, table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shelfwise.session import build_session

TABLES = ("book_reviews", "books", "review_logits", "reader_activity", "signup_picks",
          "user_factors", "book_factors")


def data_root(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, "shelfwise-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, duck_result, float_tol: float = 1e-6):
    """Compare a Spark result with DuckDB rows as multisets, floats within tolerance."""
    cols, expected = duck_result
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_sorted = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e_sorted = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for a, e in zip(a_sorted, e_sorted):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol, (a, e)
            else:
                assert x == y, (a, e)
