"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "file_uploads", "folders", "questions_inbox", "endpoint_log", "feedback", "eval_set",
    "documents", "benchmark", "embeddings", "user_groups",
]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols, coerce_float=False)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=_sort_key)


def _key_value(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return tuple(_key_value(e) for e in x)
    return x


def _sort_key(r):
    return tuple((x is None, str(_key_value(x))) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, digits: int) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = []
    for r in rows:
        vals = []
        for x in r:
            if hasattr(x, "asDict"):
                x = tuple(_norm(v, digits) for v in x)
            elif isinstance(x, list):
                x = tuple(tuple(_norm(v, digits) for v in e) if hasattr(e, "asDict") else _norm(e, digits) for e in x)
            vals.append(_norm(x, digits))
        out.append(tuple(vals))
    return cols, sorted(out, key=_sort_key)


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 9) -> None:
    cols, got = spark_rows(spark_df, digits)
    assert list(duck_df.columns) == cols, f"columns differ: {cols} vs {list(duck_df.columns)}"
    want = rows_of(duck_df, cols, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first differing row:\n spark  {g}\n duckdb {w}"
