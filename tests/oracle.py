"""Helpers that compare a Spark result with an independent DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = [
    "call_transcripts",
    "call_metadata",
    "file_landings",
    "call_insights",
    "coach_analyses",
    "component_logs",
    "kb_files",
    "phrase_rules",
    "retrieval_log",
    "golden_cases",
    "eval_outputs",
    "expert_reviews",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    res = con.sql(sql)
    names = res.columns
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, key=None):
    """Same multiset of rows; floats equal up to a relative 1e-9."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    k = sorted(got, key=lambda r: repr(_coarse(r)))
    w = sorted(want, key=lambda r: repr(_coarse(r)))
    if len(k) != len(w) or not all(_close(a, b) for a, b in zip(k, w)):
        gs = {repr(_coarse(r)) for r in got}
        ws = {repr(_coarse(r)) for r in want}
        only_g = sorted(gs - ws)[:5]
        only_w = sorted(ws - gs)[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} oracle rows\nonly spark: {only_g}\nonly oracle: {only_w}\ncolumns: {cols}"
        )
