"""The user's own logic per key on a stream, with state and a wake-up time that Spark keeps.

State and wake-up times lie in the stream's checkpoint, so they outlast restarts. Time is the arrival time
of the rows: a key wakes when the watermark passes its time, also if no more rows of that key come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gaugeflow._shipping import ship_package
from gaugeflow.sources.topics import ARRIVAL_ORDER

#: What a call returns: output rows, the new state (None frees it), and when to wake in epoch milliseconds.
Outcome = tuple[pd.DataFrame, tuple | None, int | None]


class KeyedFunction:
    """Base class of user logic. ``state`` and ``output`` are the schemas of a key's state and of the rows."""

    state: str
    output: str

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        """Handle a key's next rows, which are in arrival order and have their time in ``ms``."""
        raise NotImplementedError

    def wake(self, key: str, state: tuple) -> Outcome:
        """Handle the time that the last call asked for."""
        raise NotImplementedError


def keyed_process_stream(stream: DataFrame, function: KeyedFunction, key: str = "id",
                         patience: str = "10 minutes") -> DataFrame:
    """Rows that ``function`` returns for each key of a stream of topic records or readings.

    Rows that arrive more than ``patience`` behind the newest are dropped, so it should exceed the time by
    which one topic partition can lag behind the others.
    """
    ship_package()

    def fold(keys: tuple, chunks: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
        state = tuple(group.get) if group.exists else None
        if group.hasTimedOut:
            out, state, due = function.wake(keys[0], state)
        else:
            rows = pd.concat(list(chunks), ignore_index=True).sort_values(ARRIVAL_ORDER, ignore_index=True)
            rows["ms"] = rows["arrival_ts"].to_numpy("datetime64[ms]").astype(np.int64)
            out, state, due = function.rows(keys[0], state, rows)
        if state is None:
            group.remove()
        else:
            group.update(state)
            if due is not None:
                # What is overdue is handled as soon as the watermark moves on.
                group.setTimeoutTimestamp(max(due, group.getCurrentWatermarkMs() + 1))
        yield out

    return stream.withWatermark("arrival_ts", patience).groupBy(key).applyInPandasWithState(
        fold, function.output, function.state, "append", GroupStateTimeout.EventTimeTimeout)


class SilenceCounter(KeyedFunction):
    """A running count of each sensor's readings, and a notice when it stays silent for ``delay_ms``."""

    state = "readings bigint, due bigint"
    output = "id string, kind string, at timestamp, count bigint"

    def __init__(self, delay_ms: int = 5000) -> None:
        self.delay_ms = delay_ms

    def _notices(self, key: str, kind: str, at: np.ndarray, count: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"id": key, "kind": kind, "at": at, "count": count})

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        before, due = state or (0, None)
        count = before + np.arange(1, len(rows) + 1)
        own = rows["ms"].to_numpy() + self.delay_ms
        waiting = np.append(due if due is not None else np.iinfo(np.int64).max, own[:-1])
        silent = waiting <= rows["ms"].to_numpy()
        out = pd.concat([self._notices(key, "reading", rows["arrival_ts"], count),
                         self._notices(key, "timer", waiting[silent].astype("datetime64[ms]"), count[silent] - 1)])
        return out, (int(count[-1]), int(own[-1])), int(own[-1])

    def wake(self, key: str, state: tuple) -> Outcome:
        count, due = state
        return self._notices(key, "timer", np.array([due], "datetime64[ms]"), np.array([count])), (count, None), None


class Followups(KeyedFunction):
    """A message ``delay_ms`` after each reading, sent when it is due. Those of one millisecond are one."""

    state = "pending array<bigint>"
    output = "id string, fire_ts timestamp"

    def __init__(self, delay_ms: int = 5000) -> None:
        self.delay_ms = delay_ms

    def _send(self, key: str, pending: np.ndarray, now: int) -> Outcome:
        sent, left = pending[pending <= now], pending[pending > now]
        out = pd.DataFrame({"id": key, "fire_ts": sent.astype("datetime64[ms]")})
        return out, (left.tolist(),) if len(left) else None, int(left[0]) if len(left) else None

    def rows(self, key: str, state: tuple | None, rows: pd.DataFrame) -> Outcome:
        due = rows["ms"].to_numpy() + self.delay_ms
        pending = np.unique(np.append(np.array(state[0] if state else [], np.int64), due))
        # A message at the time of the newest reading may still get company from a later one.
        return self._send(key, pending, int(rows["ms"].iloc[-1]))

    def wake(self, key: str, state: tuple) -> Outcome:
        # All messages up to the one that was asked for are due.
        return self._send(key, np.array(state[0], np.int64), state[0][0])
