"""Shared fixtures: one local Spark session, the table folders, and a DuckDB
comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from hirelens.session import build_session
from hirelens.sources.schemas import ALL_SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        master="local[4]", app_name="hirelens-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": str(ckpt),
               "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
               "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(str(ckpt))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every operational table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def with_as_of(sql: str, as_of: dt.date | None) -> str:
    """Pin the run date of reference SQL for a test."""
    if as_of is None:
        return sql
    return sql.replace("current_date", f"DATE '{as_of.isoformat()}'")


def assert_holds(df, con, sql: str, as_of: dt.date | None = None):
    """As :func:`assert_same`, for the columns that the reference SQL returns."""
    names = [d[0] for d in con.execute(with_as_of(sql, as_of)).description]
    assert_same(df.select(names), con, sql, as_of)


def table(spark, name: str, *rows: dict):
    """A table with its declared columns from rows that name only some of them."""
    schema = ALL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def assert_same(df, con, sql: str, as_of: dt.date | None = None):
    """The Spark result equals the reference SQL's, as a bag of rows, column by column."""
    got = spark_rows(df)
    cur = con.execute(with_as_of(sql, as_of))
    names = [d[0] for d in cur.description]
    want = normalize(cur.fetchall())
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
