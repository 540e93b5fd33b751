"""Shared fixtures: one local Spark session, the test tables and a
comparison of query results with the same results stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("access_log", "phone_sales", "movie_ratings", "text_files")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linestats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linestats-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, (dt.date,)):
        return (1, v.isoformat())
    return (1, v)


def rows_of(df: DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def assert_same(df: DataFrame, sql: str, tables: str, float_tol: float = 1e-9) -> None:
    """The query's rows equal the SQL's rows as multisets."""
    con = duck(tables)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert sorted(df.columns) == sorted(names), (df.columns, names)
    expected = sorted(tuple(_norm(dict(zip(names, r))[c]) for c in df.columns) for r in cur.fetchall())
    got = rows_of(df, df.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a[1], float) and isinstance(b[1], float):
                assert abs(a[1] - b[1]) <= float_tol * max(1.0, abs(b[1])), (g, e)
            else:
                assert a == b, (g, e)
