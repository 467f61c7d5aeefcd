"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df, digits):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, digits):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, sql: str, tables_dir: str, digits: int = 6, show: int = 5):
    """Empty string when both sides hold the same multiset of rows."""
    a = collections.Counter(rows_of_spark(spark_df, digits))
    con = duck(tables_dir)
    cols = [d[0] for d in con.execute(sql).description]
    b = collections.Counter(rows_of_duck(con, sql, digits))
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} duck={cols}"
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"rows spark={sum(a.values())} duck={sum(b.values())}\n only spark: {only_a}\n"
            f" only duck: {only_b}")
