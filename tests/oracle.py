"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("ledger", "wire_reports", "bank_connections", "country_risk", "case_vertices", "case_edges")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if isinstance(x, tuple) else (1, str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    out = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in out.columns]
    assert not missing, f"SQL lacks columns {missing}"
    return [tuple(_norm(v) for v in row) for row in out[columns].itertuples(index=False, name=None)]


def same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same_rows(spark_df, con, sql, ordered=False, rel=1e-6):
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert same(g, w, rel), f"row differs:\n spark {g}\n sql   {w}"
