"""Time-window aggregates per sensor, or across all sensors.

Windows are ``[start, start + size)`` aligned to the epoch in UTC. Every operator is a
single ``groupBy`` on the key and the window, so Spark combines rows map-side before
the shuffle and a hot sensor costs one partial row per task and window. The same
functions run on streaming DataFrames once a watermark is set on ``time_col``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.running import CHUNK, with_chunk
from gaugeflow.sources.topics import ARRIVAL_ORDER, arrival_struct

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Width of the time chunks in which sessions are found first.
SESSION_CHUNK_MS = 60_000


def first_in_arrival(col: str) -> Column:
    """Value of ``col`` at the group's first reading in arrival order."""
    return F.min_by(F.col(col), arrival_struct())


def level_sum(col: str = "vc") -> Column:
    """Sum of a column of levels, which may be of any size."""
    return F.sum(F.col(col))


def level_avg(col: str = "vc") -> Column:
    """Mean of a column of levels."""
    return F.sum(F.col(col)) / F.count(F.col(col))


def window_max_first_ts(readings: DataFrame, time_col: str, size: str, slide: str | None = None,
                        tasks: int | None = None) -> DataFrame:
    """Per sensor and time window: max level and the ts of the window's first reading.

    With short windows hardly any readings combine before the shuffle, and sorting them
    for it takes much memory. ``tasks`` deals the windows over so many tasks instead, and
    each is worked out where its readings arrive.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    rows = readings.select("id", w.alias("w"), *ARRIVAL_ORDER, "ts", "vc")
    if tasks:
        rows = rows.repartition(tasks, "id", "w")
    return (rows.groupBy("id", "w")
            .agg(first_in_arrival("ts").alias("ts"), F.max("vc").alias("vc"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts", "vc"))


def session_max(readings: DataFrame, time_col: str = "arrival_ts", gap: str = "3 seconds",
                tasks: int | None = None, chunk_ms: int = SESSION_CHUNK_MS) -> DataFrame:
    """Per sensor and activity session: max level and the ts of the session's first reading.

    A session ends ``gap`` after its last reading; readings exactly ``gap`` apart join.
    Spark brings all readings of a sensor to one task for this. With ``tasks``, sessions are
    first found within chunks of time, dealt over so many tasks, and then only those
    sessions are brought together by sensor: no more than fit in the time, however many readings.
    """
    if not tasks:
        return _sessions(readings.withColumn("first", arrival_struct()), ["id"], time_col, gap).select(
            "id", "window_start", "window_end", "ts", "vc")
    chunks = with_chunk(readings, chunk_ms, time_col).withColumn("first", arrival_struct())
    parts = _sessions(chunks.select("id", CHUNK, time_col, "first", "ts", "vc").repartition(tasks, "id", CHUNK),
                      ["id", CHUNK], time_col, gap)
    length = F.concat((F.unix_micros("window_end") - F.unix_micros("window_start")).cast("string"),
                      F.lit(" microseconds"))
    parts = parts.withColumn("length", length).drop(CHUNK, "window_end").repartition(tasks, "id")
    return _sessions(parts, ["id"], "window_start", F.col("length")).select(
        "id", "window_start", "window_end", "ts", "vc")


def _sessions(rows: DataFrame, keys: list[str], time_col: str, gap: str | Column) -> DataFrame:
    """Sessions of ``rows``, each with its ``first`` arrival, the ts of that and the max level."""
    return (rows.groupBy(*keys, F.session_window(time_col, gap).alias("w"))
            .agg(F.min("first").alias("first"), F.min_by("ts", "first").alias("ts"), F.max("vc").alias("vc"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "first", "ts", "vc"))


def window_reduce(readings: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds",
                  ts_agg: str = "max", vc_agg: str = "min") -> DataFrame:
    """Per sensor and window: an incremental reduce of ts and vc (each independently)."""
    aggs = {"max": F.max, "min": F.min}
    return (readings.groupBy("id", F.window(time_col, size).alias("w"))
            .agg(aggs[ts_agg]("ts").alias("ts"), aggs[vc_agg]("vc").alias("vc"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts", "vc"))


def label_with_start_ms(df: DataFrame) -> DataFrame:
    """Relabel a window result as ``id_<window start in epoch ms>``."""
    label = F.concat(F.col("id"), F.lit("_"), F.unix_millis(F.col("window_start")).cast("string"))
    return df.select(label.alias("label"), "ts", "vc")


def with_text_bounds(df: DataFrame) -> DataFrame:
    """Add ``stt`` and ``edt``: window bounds as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC)."""
    return (df.withColumn("stt", F.date_format("window_start", TIME_FORMAT))
              .withColumn("edt", F.date_format("window_end", TIME_FORMAT)))


def window_avg(readings: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds") -> DataFrame:
    """Per sensor and window: mean level (from an exact sum) and reading count."""
    return (readings.groupBy("id", F.window(time_col, size).alias("w"))
            .agg(level_avg("vc").alias("vc"), F.count(F.lit(1)).alias("n"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc", "n"))


def window_apply_sum(readings: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds") -> DataFrame:
    """Whole-window result per sensor: sum of levels, labelled with both bounds.

    ``label`` = id, ``_``, four spaces, start, three spaces, end; ``ts`` = window end
    in epoch ms. The sum is associative, so it is computed incrementally rather
    than by buffering the window's rows.
    """
    agg = (readings.groupBy("id", F.window(time_col, size).alias("w"))
           .agg(level_sum("vc").alias("vc")))
    label = F.concat(F.col("id"), F.lit("_    "), F.date_format("w.start", TIME_FORMAT),
                     F.lit("   "), F.date_format("w.end", TIME_FORMAT))
    return agg.select(label.alias("label"), F.unix_millis("w.end").alias("ts"), "vc")


def distinct_per_window(readings: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds") -> DataFrame:
    """Exact number of distinct sensors per window, across all sensors.

    First reduced to one row per ``(window, id)`` (map-side), then counted per
    window, so no task ever sees all readings of a window.
    """
    per_sensor = readings.select(F.window(time_col, size).alias("w"), "id").dropDuplicates(["w", "id"])
    return (per_sensor.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def approx_distinct_per_window(readings: DataFrame, time_col: str = "arrival_ts", size: str = "1 minute",
                               rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct sensors per window with HyperLogLog++.

    Each task keeps a fixed-size sketch per window, whatever the input size; with
    ``rsd=0.01`` the relative standard error is about 1%.
    """
    return (readings.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_approx"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_approx"))


def hourly_summary(readings: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per sensor and hour of event time: count, min, max and mean level."""
    return (readings.where(F.col(time_col).isNotNull())
            .groupBy("id", F.date_trunc("hour", time_col).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
                 level_avg("vc").alias("vc_avg")))


READINGS_VIEW = "readings"

# Highest level per sensor and 10-second event-time window, over the readings view.
SQL_WINDOW_MAX = """
SELECT id, w.start AS window_start, w.end AS window_end, vc
FROM (
  SELECT id, window(event_time, '10 seconds') AS w, max(vc) AS vc
  FROM {view}
  WHERE event_time IS NOT NULL
  GROUP BY id, window(event_time, '10 seconds')
)
"""


def sql_window_max(spark, readings: DataFrame, view: str = READINGS_VIEW) -> DataFrame:
    """Window max through SQL: the readings are registered as a view and queried by name."""
    readings.createOrReplaceTempView(view)
    return spark.sql(SQL_WINDOW_MAX.format(view=view))
