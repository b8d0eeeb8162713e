"""Helpers of all tests: the data folders, an independent SQL engine, and comparisons of results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one data set under TEST_DATA_DIR ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(DATA_ROOT, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``tables_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def norm(v):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted_rows(df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted_rows(cur.fetchall())


def assert_same(df, con, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
