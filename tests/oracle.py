"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["fetch_requests", "archive_files", "kline_lines", "api_pages", "bar_history", "bar_feed"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_matches(df, folder: str, sql: str, rel: float = 1e-9):
    cols = df.columns
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    dcols, drows = duck_rows(folder, sql)
    index = [dcols.index(c) for c in cols]
    duck = [tuple(_norm(row[i]) for i in index) for row in drows]
    assert len(spark_rows) == len(duck), f"row count {len(spark_rows)} != {len(duck)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck, key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"
