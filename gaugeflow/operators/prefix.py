"""Ordered prefix aggregates ("so far" values) that stay distributed under key skew.

A running value per key in arrival order is naturally a window function over
``partitionBy(key).orderBy(order)``, but that sends every row of a key to one task:
a sensor holding a third of all readings would be processed by a single core. Here
each key is cut into *chunks*, ranges of the order (for example one-second buckets of
arrival time). The scan then runs in three distributed steps:

1. the prefix inside each ``(key, chunk)`` with a window partitioned by both;
2. one total per ``(key, chunk)`` by a partial (map-side) aggregate, and the exclusive
   prefix of those totals over the chunks of each key; that table has one row per
   chunk, so even a hot key contributes only ``time span / chunk width`` rows;
3. an equi-join of the two on ``(key, chunk)`` combines them. The join keys equal the
   window's partitioning, so the large side is not shuffled again.

Supported kinds are associative: ``sum``, ``count``, ``max``, ``min``, ``first`` (value
at the key's first row) and ``last`` (exclusive scans only: the previous row's value).
``max``/``min`` also work on structs, which gives arg-max style "latest by" values.
Results do not depend on the chunk width; it only bounds the work per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "first", "last")


def time_chunk(ts: Column | str, every_ms: int) -> Column:
    """Chunk number of a timestamp: ``floor(epoch microseconds / width)``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(every_ms * 1000)).cast("bigint")


def _win(cols: list[str]):
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[str], chunks: list[str],
                     aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
                     totals_from: DataFrame | None = None) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its prefix value.

    df: input rows; keys: grouping columns (may be empty for a global scan);
    order: columns giving a total order within a key; chunks: columns of ``df`` that
    are constant within runs of ``order`` and non-decreasing along it (lexicographic);
    key and chunk values must not be null;
    aggs: ``name -> (kind, expression)``; inclusive: include the current row;
    totals_from: where to compute the per-chunk totals, if not ``df``: the same rows
    plus possibly exact copies, for aggregates that copies cannot change (``max``,
    ``min``, ``first``, ``last``, or counts only tested for being non-zero). It lets
    the totals combine map-side from a plain scan instead of re-reading ``df``.
    """
    for name, (kind, _) in aggs.items():
        if kind not in KINDS:
            raise ValueError(f"unknown kind {kind!r} for {name}")
        if kind == "last" and inclusive:
            raise ValueError("'last' is only defined for exclusive scans")
    part = keys + chunks
    end = 0 if inclusive else -1
    w_local = _win(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    w_lag = _win(part).orderBy(*order)

    local_exprs = []
    for name, (kind, e) in aggs.items():
        if kind == "sum":
            x = F.sum(e).over(w_local)
        elif kind == "count":
            x = F.count(e).over(w_local)
        elif kind == "max":
            x = F.max(e).over(w_local)
        elif kind == "min":
            x = F.min(e).over(w_local)
        elif kind == "first":
            x = F.first(e).over(w_local)
        else:  # last, exclusive
            x = F.lag(e, 1).over(w_lag)
        local_exprs.append(x.alias(f"__l_{name}"))
    local = df.select("*", *local_exprs, F.count(F.lit(1)).over(w_local).alias("__l_rows"))

    order_struct = F.struct(*[F.col(c) for c in order])
    tot_exprs = []
    for name, (kind, e) in aggs.items():
        if kind == "sum":
            t = F.sum(e)
        elif kind == "count":
            t = F.count(e)
        elif kind == "max":
            t = F.max(e)
        elif kind == "min":
            t = F.min(e)
        elif kind == "first":
            t = F.min_by(e, order_struct)
        else:
            t = F.max_by(e, order_struct)
        tot_exprs.append(t.alias(f"__t_{name}"))
    source = df if totals_from is None else totals_from
    totals = source.groupBy(*part).agg(*tot_exprs, F.count(F.lit(1)).alias("__t_rows"))

    w_carry = _win(keys).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1)
    w_prev = _win(keys).orderBy(*chunks)
    carry_exprs = []
    for name, (kind, _) in aggs.items():
        t = F.col(f"__t_{name}")
        if kind in ("sum", "count"):
            c = F.sum(t).over(w_carry)
        elif kind == "max":
            c = F.max(t).over(w_carry)
        elif kind == "min":
            c = F.min(t).over(w_carry)
        elif kind == "first":
            c = F.first(t).over(w_carry)
        else:
            c = F.lag(t, 1).over(w_prev)
        carry_exprs.append(c.alias(f"__c_{name}"))
    carry = totals.select(*[F.col(c).alias(f"__k_{c}") for c in part], *carry_exprs,
                          F.sum("__t_rows").over(w_carry).alias("__c_rows"))

    # Plain equality keeps the join keys equal to the window's partitioning, so a
    # sort-merge join reuses it; keys and chunks must therefore not be null.
    cond = reduce(lambda a, b: a & b, [local[c] == carry[f"__k_{c}"] for c in part]) if part else F.lit(True)
    joined = local.join(carry, cond, "inner")

    out = []
    for name, (kind, _) in aggs.items():
        lo, ca = F.col(f"__l_{name}"), F.col(f"__c_{name}")
        if kind == "sum":
            v = F.coalesce(lo + ca, lo, ca)
        elif kind == "count":
            v = lo + F.coalesce(ca, F.lit(0))
        elif kind == "max":
            v = F.greatest(lo, ca)
        elif kind == "min":
            v = F.least(lo, ca)
        elif kind == "first":
            v = F.when(F.coalesce(F.col("__c_rows"), F.lit(0)) > 0, ca).otherwise(lo)
        else:
            v = F.when(F.col("__l_rows") > 0, lo).otherwise(ca)
        out.append(v.alias(name))
    return joined.select(*[F.col(c) for c in df.columns], *out)
