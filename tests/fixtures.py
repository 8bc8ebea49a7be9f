"""Small input tables built by the tests.

All values here are made up for the tests: sensor ids such as ``a`` and ``1001``, levels,
times and payload lines are invented to hit boundaries (values of exactly 30, window
edges, interval ends, TTL expiry, ties, deletes and malformed lines).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RECORDS = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string"
EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float) -> dt.datetime:
    """A naive UTC timestamp ``seconds`` after the epoch."""
    return EPOCH + dt.timedelta(seconds=seconds)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Topic records from ``(partition, offset, arrival seconds, value)`` tuples."""
    return spark.createDataFrame([(p, o, at(t), v) for p, o, t, v in rows], RECORDS)


# seq, id, ts (s), vc: readings of two sensors, arriving in seq order at their ts.
READINGS_31 = [
    (1, "a", 1, 12.0), (2, "a", 2, 30.0), (3, "b", 3, 5.0), (4, "a", 4, 30.0), (5, "a", 9, 8.0),
    (6, "b", 10, 40.0), (7, "a", 12, 10.0), (8, "a", 17, 35.0), (9, "a", 18, 11.0),
]

# seq, id, ts (s), vc: arrival order differs from event time (10 s windows, 2 s delay, 2 s lateness).
READINGS_32 = [
    (1, "a", 1, 1.0), (2, "a", 11, 2.0), (3, "a", 9, 4.0), (4, "b", 12, 8.0), (5, "a", 5, 16.0),
    (6, "b", 14, 32.0), (7, "a", 3, 64.0),
]


def reading_records(spark: SparkSession, rows, clock: str = "ts") -> DataFrame:
    """Reading records; arrival time is ``ts`` seconds (``clock='ts'``) or ``seq`` seconds."""
    out = []
    for seq, sid, ts, vc in rows:
        arrival = ts if clock == "ts" else seq
        out.append((0, seq, arrival, f"{sid},{ts * 1000},{vc}"))
    return records(spark, out)
