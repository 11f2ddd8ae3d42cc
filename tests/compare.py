"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "user_activity",
    "user_daily_activity",
    "router_messages",
    "subscriber_lines",
    "person_messages",
    "user_profiles",
    "active_day_ops",
    "known_tables",
)


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


def norm(v):
    """A hashable, comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with the folder's tables as views; return columns and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def multiset(columns: list[str], rows, order: list[str]) -> Counter:
    idx = [columns.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str:
    """Empty string when Spark and DuckDB agree, else a short description."""
    cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return f"reference lacks columns {missing}"
    a = multiset(cols, s_rows, cols)
    b = multiset(d_cols, d_rows, cols)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"only in spark: {only_s}\nonly in reference: {only_d}"
    )
