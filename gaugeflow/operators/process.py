"""A running count per key with notices of silence, in arrival order.

This is the batch form of :class:`gaugeflow.streaming.process.SilenceCounter`. What a timer would find
when it fires follows from the reading before each one, so both outputs come from one prefix scan and a
hot sensor is split into chunks of arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.running import keyed_scan


def counts_and_silences(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Rows ``id, kind, at, count`` for every reading, and for every silence after one.

    A ``reading`` row has the arrival time and the sensor's readings so far. A ``timer`` row says that
    the sensor was silent for ``delay_ms`` after a reading (by the millisecond), or that its readings end.
    """
    due = F.timestamp_millis(F.unix_millis("arrival_ts") + delay_ms)
    scanned = keyed_scan(readings, {"before": ("count", F.lit(1)), "due": ("max", due)}, inclusive=False)
    counted = scanned.select("id", F.lit("reading").alias("kind"), F.col("arrival_ts").alias("at"),
                             (F.col("before") + 1).alias("count"))
    silent = scanned.where("due <= arrival_ts").select(
        "id", F.lit("timer").alias("kind"), F.col("due").alias("at"), F.col("before").alias("count"))
    final = readings.groupBy("id").agg(F.lit("timer").alias("kind"), F.max(due).alias("at"),
                                       F.count("*").alias("count"))
    return counted.union(silent).union(final)
