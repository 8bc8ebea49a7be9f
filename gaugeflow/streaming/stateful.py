"""Stateful streaming operators: per-key running values that survive restarts.

Spark's window functions are not available on streams, so "one output row per input
row" operators keep per-key state with ``applyInPandasWithState``. Within a micro-batch
a key's rows arrive as chunks; they are concatenated (bounded by the batch) and
sorted by the order columns before folding. Across micro-batches the source must
deliver each key's rows in order (true for files replayed in order and for keyed
topic partitions). State lives in the checkpoint, so a restarted query continues.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugeflow._shipping import ship_package


def running_count_stream(df: DataFrame, key: str, order: list[str], keep: list[str],
                         out_schema: str, name: str = "count") -> DataFrame:
    """For every row, the number of rows with the same ``key`` so far (this one included).

    ``keep`` lists the columns passed through; ``out_schema`` is their schema plus
    ``name bigint``. State per key: the count so far.
    """
    ship_package()

    def fold(k, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n = state.get[0] if state.exists else 0
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        counts = n + pd.Series(range(1, len(pdf) + 1), index=pdf.index)
        state.update((int(counts.iloc[-1]) if len(pdf) else n,))
        out = pdf[keep].copy()
        out[name] = counts.astype("int64").to_numpy()
        yield out

    return df.groupBy(key).applyInPandasWithState(
        fold, out_schema, "n long", "append", GroupStateTimeout.NoTimeout)


STREAM_KINDS = ("sum", "count", "max", "min", "first")


def running_values_stream(df: DataFrame, key: str, order: list[str], aggs: dict[str, tuple[str, str]],
                          keep: list[str], out_schema: str) -> DataFrame:
    """Per-row running aggregates per key across micro-batches (the stream form of the prefix scans).

    ``aggs`` maps an output name to ``(kind, input column)`` with kinds ``sum``, ``count``,
    ``max``, ``min`` and ``first``. State per key is one number per aggregate plus the row
    count; each micro-batch's rows of a key are sorted by ``order`` and folded with
    numpy cumulative functions seeded from the state.
    """
    ship_package()
    items = list(aggs.items())
    for name, (kind, _) in items:
        if kind not in STREAM_KINDS:
            raise ValueError(f"unknown kind {kind!r} for {name}")
    state_schema = ", ".join([f"s{i} double" for i in range(len(items))] + ["n long"])

    def fold(k, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        prev = list(state.get) if state.exists else [None] * len(items) + [0]
        n0 = int(prev[-1])
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        out = pdf[keep].copy()
        new_state = []
        m = len(pdf)
        for i, (name, (kind, col)) in enumerate(items):
            x = pdf[col].to_numpy(dtype="float64")
            carry = prev[i]
            if kind == "sum":
                v = (0.0 if carry is None else carry) + np.cumsum(x)
            elif kind == "count":
                v = n0 + np.arange(1, m + 1, dtype="float64")
            elif kind == "max":
                v = np.maximum.accumulate(x if carry is None else np.concatenate([[carry], x]))
                v = v if carry is None else v[1:]
            elif kind == "min":
                v = np.minimum.accumulate(x if carry is None else np.concatenate([[carry], x]))
                v = v if carry is None else v[1:]
            else:
                v = np.full(m, x[0] if carry is None else carry)
            out[name] = v
            new_state.append(float(v[-1]) if m else carry)
        state.update(tuple(new_state) + (n0 + m,))
        yield out

    return df.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                  GroupStateTimeout.NoTimeout)


def dedup_route_stream(readings: DataFrame, key: str = "id", order: tuple[str, ...] = ("arrival_ts", "kafka_partition",
                                                                                     "kafka_offset")) -> DataFrame:
    """Route each reading ``first`` (its sensor's earliest) or ``repeat``, across micro-batches.

    State per sensor is one flag: whether its first reading has been seen. Within a
    micro-batch a sensor's rows are sorted by arrival, so the earliest one is ``first``
    when the flag is unset. Rows: ``kafka_partition, kafka_offset, id, ts, vc, route``.
    """
    ship_package()
    cols = ["kafka_partition", "kafka_offset", key, "ts", "vc"]

    def route(k, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = bool(state.get[0]) if state.exists else False
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
        out = pdf[cols].copy()
        routes = ["repeat"] * len(out)
        if len(out) and not seen:
            routes[0] = "first"
        out["route"] = routes
        state.update((True,))
        yield out

    return readings.select(*cols, *[c for c in order if c not in cols]).groupBy(key).applyInPandasWithState(
        route, "kafka_partition int, kafka_offset bigint, id string, ts bigint, vc double, route string",
        "seen boolean", "append", GroupStateTimeout.NoTimeout)
