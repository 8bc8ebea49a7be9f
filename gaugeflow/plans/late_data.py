"""Jobs over event-time windows with a shared watermark, allowed lateness and late corrections.

All use 10-second windows of ``ts``, a 2-second delay and 2 seconds of allowed lateness
(see :mod:`gaugeflow.operators.lateness` for the classes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators import lateness
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import ARRIVAL, floor_to, with_readings
from gaugeflow.sources.parsing import epoch_ms_to_time

SIZE_MS, DELAY_MS, LATENESS_MS = 10_000, 2000, 2000
BATCH_MINUTES = 30
TABLE_KEY = ["id", "stt", "edt"]


def classified(spark: SparkSession, root: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Readings with their window and lateness class."""
    return lateness.classify_lateness(inputs.readings_by_chunk(spark, root, lateness.WATERMARK_CHUNK_MS),
                                      SIZE_MS, DELAY_MS, lateness_ms,
                                      copies=inputs.readings_with_copies(spark, root))


def lateness_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every reading classified on_time, late_update or too_late."""
    return lateness.lateness_classes(classified(spark, root))


def allowed_lateness_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Every result of the window sum: first firing and one re-emission per late update."""
    return lateness.allowed_lateness_emissions(classified(spark, root))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Side output of too-late readings."""
    return lateness.too_late_rows(classified(spark, root)).select("kafka_partition", "kafka_offset", "id", "ts", "vc")


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Each too-late reading as a correction row for its own window."""
    return lateness.late_corrections(classified(spark, root))


def event_time_window_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Window sums of on-time readings only, each window published once."""
    return lateness.on_time_window_sums(classified(spark, root))


def lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: counts of on-time, late-update and too-late readings."""
    return lateness.lateness_summary(classified(spark, root))


def idle_window_close(spark: SparkSession, root: str) -> DataFrame:
    """Window sums firing on the watermark or 32 s after the window end, whichever is first."""
    copies = lateness.with_windows(inputs.readings_with_copies(spark, root), SIZE_MS)
    return lateness.idle_window_close(classified(spark, root, 0), DELAY_MS, 32_000, copies)


def late_safe_sum_table(c: DataFrame) -> DataFrame:
    """The window-sum table after both upserts: window sums overwrite, too-late rows add.

    Both parts of a window come from one pass over the classified readings.
    """
    late = F.col("class") == "too_late"
    sums = c.groupBy("id", "window_start", "window_end").agg(
        F.sum(F.when(~late, F.col("vc"))).alias("result"), F.sum(F.when(late, F.col("vc"))).alias("added"))
    vc = F.coalesce(F.col("result") + F.col("added"), "result", "added")
    return sums.select("id", vc.alias("vc"), F.date_format("window_start", lateness.TIME_FORMAT).alias("stt"),
                       F.date_format("window_end", lateness.TIME_FORMAT).alias("edt"))


def late_safe_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Final table of window sums with too-late readings added: every reading counted once."""
    return late_safe_sum_table(classified(spark, root))


def late_update_table_states(spark: SparkSession, root: str) -> DataFrame:
    """The window-sum table after each half hour of a replay: every reading so far, counted once.

    A window is in the table once the watermark passed its end, and at the replay's end.
    Levels are summed per window and batch first; only those sums are carried on.
    """
    r = inputs.readings(spark, root)
    batch = F.floor(F.unix_micros("arrival_ts") / (BATCH_MINUTES * 60_000_000))
    start = lateness.window_start_ms(F.col("ts"), SIZE_MS)
    sums = r.groupBy("id", start.alias("start"), batch.alias("batch")).agg(F.sum("vc").alias("vc"))
    # One row per batch: the highest event time up to it, and whether it is the last.
    ends = r.groupBy(batch.alias("state")).agg(F.max("ts").alias("top"))
    by_time = Window.partitionBy().orderBy("state")
    ends = ends.select("state", F.max("top").over(by_time).alias("top"),
                       F.lead("state").over(by_time).isNull().alias("final"))
    last = ends.agg(F.max("state").alias("state")).scalar()
    window = Window.partitionBy("id", "start").orderBy("batch")
    sums = sums.select("id", "start", "batch", F.sum("vc").over(window).alias("vc"),
                       F.coalesce(F.lead("batch").over(window) - 1, last).alias("until"))
    states = sums.withColumn("state", F.explode(F.sequence("batch", "until"))).join(ends, "state")
    states = states.where(F.col("final") | (F.col("start") + SIZE_MS + DELAY_MS <= F.col("top")))
    return states.select(
        F.timestamp_micros(F.col("state") * (BATCH_MINUTES * 60_000_000)).alias("batch_start"), "id", "vc",
        *(F.date_format(epoch_ms_to_time(F.col("start") + add), lateness.TIME_FORMAT).alias(name)
          for name, add in (("stt", 0), ("edt", SIZE_MS))))


def late_safe_max_table(c: DataFrame) -> DataFrame:
    """Window maxima and per-row corrections united and merged keep-the-greater."""
    results = lateness.window_results(c, "max")
    corrections = lateness.late_corrections(c).select("id", "stt", "edt", "vc")
    updates = results.unionByName(corrections)
    return updates.groupBy(TABLE_KEY).agg(F.max("vc").alias("vc")).select("id", "vc", "stt", "edt")


def late_safe_window_max(spark: SparkSession, root: str) -> DataFrame:
    """Final table of window maxima with too-late readings merged keep-the-greater."""
    return late_safe_max_table(classified(spark, root))


_WS = floor_to("ts", SIZE_MS)
_C = f"""C AS (
  SELECT *, CASE WHEN M IS NULL OR M < we + {DELAY_MS} THEN 'on_time'
                 WHEN M < we + {DELAY_MS + LATENESS_MS} THEN 'late_update' ELSE 'too_late' END AS class
  FROM (SELECT R.*, {_WS} AS ws, {_WS} + {SIZE_MS} AS we,
               max(ts) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS M
        FROM R))"""
_FMT = "'%Y-%m-%d %H:%M:%S'"

# Reference SQL (DuckDB) of each job above.
LATENESS_CLASSES_SQL = with_readings("""
SELECT kafka_partition, kafka_offset, id, ts, make_timestamp(ws * 1000) AS window_start, class FROM C
""", _C)

ALLOWED_LATENESS_EMISSIONS_SQL = with_readings(f"""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       0 AS emission, sum(vc) AS vc
FROM C WHERE class = 'on_time' GROUP BY id, ws, we
UNION ALL
SELECT L.id, make_timestamp(L.ws * 1000), make_timestamp(L.we * 1000),
       CAST(CASE WHEN B.s IS NULL THEN L.k - 1 ELSE L.k END AS INTEGER), coalesce(B.s, 0) + L.run
FROM (SELECT id, ws, we, row_number() OVER (PARTITION BY id, ws ORDER BY {ARRIVAL}) AS k,
             sum(vc) OVER (PARTITION BY id, ws ORDER BY {ARRIVAL} ROWS UNBOUNDED PRECEDING) AS run
      FROM C WHERE class = 'late_update') L
LEFT JOIN (SELECT id, ws, sum(vc) AS s FROM C WHERE class = 'on_time' GROUP BY id, ws) B
  ON L.id = B.id AND L.ws = B.ws
""", _C)

LATE_ROWS_SQL = with_readings("SELECT kafka_partition, kafka_offset, id, ts, vc FROM C WHERE class = 'too_late'", _C)

LATE_CORRECTIONS_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, vc, strftime(make_timestamp(ws * 1000), {_FMT}) AS stt,
       strftime(make_timestamp(we * 1000), {_FMT}) AS edt
FROM C WHERE class = 'too_late'
""", _C)

EVENT_TIME_WINDOW_TO_TOPIC_SQL = with_readings("""
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end, sum(vc) AS vc
FROM C WHERE class = 'on_time' GROUP BY id, ws, we
""", _C)

LATENESS_SUMMARY_SQL = with_readings("""
SELECT id, count(*) FILTER (WHERE class = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE class = 'late_update') AS n_late_update,
       count(*) FILTER (WHERE class = 'too_late') AS n_too_late
FROM C GROUP BY id
""", _C)

LATE_SAFE_WINDOW_SUM_SQL = with_readings(f"""
SELECT id, sum(vc) AS vc, strftime(make_timestamp(ws * 1000), {_FMT}) AS stt,
       strftime(make_timestamp((ws + {SIZE_MS}) * 1000), {_FMT}) AS edt
FROM (SELECT R.*, {_WS} AS ws FROM R) GROUP BY id, ws
""")

LATE_SAFE_WINDOW_MAX_SQL = with_readings(f"""
SELECT id, max(vc) AS vc, strftime(make_timestamp(ws * 1000), {_FMT}) AS stt,
       strftime(make_timestamp((ws + {SIZE_MS}) * 1000), {_FMT}) AS edt
FROM (SELECT R.*, {_WS} AS ws FROM R) GROUP BY id, ws
""")

LATE_UPDATE_TABLE_STATES_SQL = with_readings(f"""
SELECT make_timestamp(B.b * 1800000000) AS batch_start, id, sum(vc) AS vc,
       strftime(make_timestamp(ws * 1000), {_FMT}) AS stt,
       strftime(make_timestamp((ws + {SIZE_MS}) * 1000), {_FMT}) AS edt
FROM (SELECT b, max(top) OVER (ORDER BY b) AS top, b = max(b) OVER () AS final
      FROM (SELECT epoch_us(arrival_ts) // 1800000000 AS b, max(ts) AS top FROM R GROUP BY ALL)) B
JOIN (SELECT R.*, {_WS} AS ws, epoch_us(arrival_ts) // 1800000000 AS b FROM R) X ON X.b <= B.b
WHERE final OR ws + {SIZE_MS + DELAY_MS} <= top GROUP BY B.b, id, ws
""")
