"""Helpers to compare query results as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if x[0] == "f" and y[0] == "f":
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_rows(data_dir: str, sql: str, tables=("raw_metrics", "host_counters", "metric_messages", "raw_metrics_text", "producer_configs")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
