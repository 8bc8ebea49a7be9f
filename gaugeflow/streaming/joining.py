"""Joins of two streams. Spark keeps both sides until their watermarks rule out further pairs.

Each side may lag behind by ``patience`` in event time. Rows that are later than that find no partner, and
what is kept in the checkpoint covers about that time on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.sinks.table import append_batch
from gaugeflow.sources.parsing import epoch_ms_to_time
from gaugeflow.streaming.jobs import start_job


def _timed(stream: DataFrame, name: str, patience: str) -> DataFrame:
    return stream.withColumn(name, epoch_ms_to_time(F.col("ts"))).withWatermark(name, patience)


def window_join_stream(readings: DataFrame, tags: DataFrame, size_ms: int = 10_000, patience: str = "1 hour"
                       ) -> DataFrame:
    """Pairs of a reading and a tag of the same sensor in the same event-time window.

    The stream form of :func:`gaugeflow.operators.joins.window_join`, with its columns.
    """
    size = f"{size_ms} milliseconds"
    left = _timed(readings, "reading_time", patience).select(
        "id", F.window("reading_time", size).alias("w"), F.col("ts").alias("reading_ts"), "vc")
    right = _timed(tags, "tag_time", patience).select(
        "id", F.window("tag_time", size).alias("w"), F.col("ts").alias("tag_ts"), "tag")
    return left.join(right, ["id", "w"]).select(
        "id", F.col("w.start").alias("window_start"), "reading_ts", "tag_ts", "tag", "vc")


def interval_join_stream(readings: DataFrame, tags: DataFrame, lower_ms: int = -5000, upper_ms: int = 5000,
                         patience: str = "1 hour") -> DataFrame:
    """Pairs of a sensor's reading and a tag whose time is ``lower_ms`` to ``upper_ms`` from the reading's.

    The stream form of :func:`gaugeflow.operators.joins.interval_join`, with its columns. A bucket of time is
    part of the key, so a hot sensor's state is spread over many partitions.
    """
    width = max(1, upper_ms - lower_ms)

    def bucket(shift: int) -> F.Column:
        return F.floor((F.col("ts") + shift) / width)

    left = _timed(readings, "reading_time", patience).select(
        "id", "reading_time", F.col("ts").alias("reading_ts"), "vc",
        F.explode(F.sequence(bucket(lower_ms), bucket(upper_ms))).alias("bucket"))
    right = _timed(tags, "tag_time", patience).select(
        "id", "tag_time", F.col("ts").alias("tag_ts"), "tag", bucket(0).alias("bucket"))
    near = F.expr(f"tag_time >= reading_time + interval {lower_ms} milliseconds"
                  f" AND tag_time <= reading_time + interval {upper_ms} milliseconds")
    return left.join(right, ["id", "bucket"]).where(near).select("id", "reading_ts", "tag_ts", "tag", "vc")


def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the rows of a stream, such as a join's, to a table that is safe to replay."""
    return start_job(rows, lambda batch, number: append_batch(batch, path, number), checkpoint, trigger)
