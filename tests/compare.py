"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["reading_msgs", "tag_msgs", "limit_msgs", "limit_changes", "sensor_dim", "person_msgs",
          "score_msgs", "text_lines", "pair_msgs", "mixed_msgs"]


def duck(root: str, sql: str):
    """Run reference SQL on DuckDB with one view per raw table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return float("inf") if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _has_float(x) -> bool:
    return isinstance(x, float) or (isinstance(x, tuple) and any(_has_float(y) for y in x))


def _key(row):
    """Sort on exact columns first, then on float columns, so near-equal floats cannot reorder rows."""
    exact = [x for x in row if not _has_float(x)]
    floats = [x for x in row if _has_float(x)]
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in exact + floats)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, root: str, sql: str, max_show: int = 5):
    """Equal column names and equal multisets of rows (floats to a relative 1e-9, times in UTC)."""
    cols, ref = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize(spark_df.collect())
    exp = normalize(ref)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    if len(got) != len(exp) or bad:
        gs, es = set(got), set(exp)
        extra = sorted(gs - es, key=_key)[:max_show]
        missing = sorted(es - gs, key=_key)[:max_show]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; first differences {bad[:max_show]}; "
                             f"extra {extra}; missing {missing}")
