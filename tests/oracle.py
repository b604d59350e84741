"""Compare a Spark result with the same question answered by DuckDB."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "people", "purchases", "graph_lines", "name_lines", "zones"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(value, Decimal):
            return float(value)
    except ImportError:
        pass
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return float(value)
    return value


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9, ordered=False):
    expected_df = con.sql(sql)
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in expected_df.columns], (
        cols, expected_df.columns)
    got = _rows(spark_df.collect())
    want = _rows(expected_df.fetchall())
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
