"""Alerts, top levels, count windows and changelogs of each sensor on a stream of readings.

Each class goes with :func:`gaugeflow.streaming.process.keyed_process_stream` and gives the rows of the
batch operator that it names. What a sensor keeps is a few numbers, however long the stream runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from gaugeflow.operators.topk import _insert
from gaugeflow.streaming.process import KeyedFunction, Outcome

RECORD = ["kafka_partition", "kafka_offset", "id"]
RECORD_SCHEMA = "kafka_partition int, kafka_offset bigint, id string"


class PreviousReading(KeyedFunction):
    """Base of alerts that compare a reading with the one before. ``ttl_ms``: how long that one counts."""

    state = "vc double, at_us bigint"
    output = f"{RECORD_SCHEMA}, prev_vc double, vc double, gap_ms bigint"
    ttl_ms: int | None = None

    def alert(self, before: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Whether each reading raises an alert. The first of a sensor has no level before it and never does."""
        raise NotImplementedError

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        level = rows["vc"].to_numpy()
        at_us = rows["arrival_ts"].to_numpy("datetime64[us]").astype(np.int64)
        vc, at = state or (np.nan, at_us[0])
        before, gap_us = np.append(vc, level[:-1]), np.diff(at_us, prepend=at)
        raised = ~np.isnan(before) & self.alert(before, level)
        if self.ttl_ms is not None:
            raised &= gap_us < self.ttl_ms * 1000
        out = rows[RECORD].assign(prev_vc=before, vc=level, gap_ms=gap_us // 1000)[raised]
        due = None if self.ttl_ms is None else int(at_us[-1]) // 1000 + self.ttl_ms + 1
        return out, (float(level[-1]), int(at_us[-1])), due

    def wake(self, key: str, state: tuple) -> Outcome:
        # The remembered reading has expired: later ones cannot be compared with it, so its state is freed.
        return pd.DataFrame(columns=[*RECORD, "prev_vc", "vc", "gap_ms"]), None, None


class LevelChanges(PreviousReading):
    """Readings that differ from the one before by more than ``delta`` (:func:`running.change_alert`)."""

    def __init__(self, delta: float = 0.0) -> None:
        self.delta = delta

    def alert(self, before: np.ndarray, level: np.ndarray) -> np.ndarray:
        return np.abs(before - level) > self.delta


class ConsecutiveHighs(PreviousReading):
    """Readings at or above ``limit`` right after another such reading (:func:`running.consecutive_high`).

    With ``ttl_ms``, the one before counts only for that time and is then forgotten, also if the sensor
    never reports again (:func:`running.consecutive_high_ttl`).
    """

    def __init__(self, limit: float = 10.0, ttl_ms: int | None = None) -> None:
        self.limit, self.ttl_ms = limit, ttl_ms

    def alert(self, before: np.ndarray, level: np.ndarray) -> np.ndarray:
        return (before >= self.limit) & (level >= self.limit)


class TopLevels(KeyedFunction):
    """After each reading, the ``k`` highest levels so far (:func:`topk.running_top_k`)."""

    state = "top array<double>"
    output = f"{RECORD_SCHEMA}, top array<double>"

    def __init__(self, k: int = 3) -> None:
        self.k = k

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        top = list(state[0]) if state else []
        tops = []
        for level in rows["vc"].tolist():
            _insert(top, level, self.k)
            tops.append(list(top))
        return rows[RECORD].assign(top=tops), (top,), None


class MeanChangelog(KeyedFunction):
    """The running mean as inserts and update pairs (:func:`running.running_avg_changelog`).

    The last mean sent is kept, so what an update takes back is exactly what was sent before.
    """

    state = "total double, readings bigint, sent double"
    output = "kafka_partition int, kafka_offset bigint, seq int, id string, kind string, avg double"

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        total, readings, sent = state or (0.0, 0, np.nan)
        totals = np.cumsum(np.append(total, rows["vc"].to_numpy()))[1:]
        counts = readings + np.arange(1, len(rows) + 1)
        means = totals / counts
        first = counts == 1
        new = rows[RECORD].assign(seq=np.where(first, 0, 1), kind=np.where(first, "+I", "+U"), avg=means)
        old = rows[RECORD].assign(seq=0, kind="-U", avg=np.append(sent, means[:-1]))[~first]
        out = pd.concat([old, new])[["kafka_partition", "kafka_offset", "seq", "id", "kind", "avg"]]
        return out, (float(totals[-1]), int(counts[-1]), float(means[-1])), None


class CountWindows(KeyedFunction):
    """Every ``slide`` readings, the highest of the last ``size`` levels (:func:`count_windows.count_sliding_max`).

    ``n`` is the number of readings so far and ``ts`` that of the window's first reading. With ``size`` equal
    to ``slide`` these are the blocks of :func:`count_windows.count_tumbling_max`.
    """

    state = "readings bigint, times array<bigint>, levels array<double>"
    output = "id string, n bigint, ts bigint, vc double"

    def __init__(self, size: int = 6, slide: int = 3) -> None:
        self.size, self.slide = size, slide

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        before, times, levels = state or (0, [], [])
        times = np.append(np.array(times, np.int64), rows["ts"].to_numpy())
        levels = np.append(np.array(levels, np.float64), rows["vc"].to_numpy())
        count = before + len(rows)
        ends = np.arange(before // self.slide + 1, count // self.slide + 1) * self.slide
        # Places in the kept and new readings, the last of which is reading number ``count``.
        stop = ends - (count - len(levels))
        start = np.maximum(stop - self.size, 0)
        out = pd.DataFrame({"id": key, "n": ends, "ts": times[start],
                            "vc": [levels[a:b].max() for a, b in zip(start, stop)]})
        return out, (int(count), times[-self.size:].tolist(), levels[-self.size:].tolist()), None


class Outages(KeyedFunction):
    """Stretches of more than ``silence_ms`` without contact, reported while they last.

    A contact is any row of the stream, so readings and tag events can be united, and so can a first row for
    each sensor that is awaited. An outage is sent once its time has passed, with ``down_to`` null, and again
    with its end when the sensor returns: a table keyed by ``id`` and ``down_from`` that keeps the greater
    ``down_to`` shows each once (:func:`gaugeflow.operators.outages.silent_stretches`). A sensor's contacts must
    come in order from one batch to the next; older ones don't undo an outage that was sent.
    """

    state = "last_us bigint"
    output = "id string, down_from timestamp, down_to timestamp"

    def __init__(self, silence_ms: int = 300_000) -> None:
        self.silence_ms = silence_ms

    def _stretches(self, key: str, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"id": key, "down_from": start.astype("datetime64[us]"),
                             "down_to": end.astype("datetime64[us]")})

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        at_us = rows["arrival_ts"].to_numpy("datetime64[us]").astype(np.int64)
        newest = np.maximum.accumulate(np.append(state[0] if state else at_us[0], at_us))
        start, last = newest[:-1], int(newest[-1])
        silent = at_us - start > self.silence_ms * 1000
        return self._stretches(key, start[silent], at_us[silent]), (last,), last // 1000 + self.silence_ms + 1

    def wake(self, key: str, state: tuple) -> Outcome:
        start = np.array([state[0]])
        return self._stretches(key, start, np.array(["NaT"], "datetime64[us]")), state, None
