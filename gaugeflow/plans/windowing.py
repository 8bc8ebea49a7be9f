"""Jobs over time windows of the readings (processing time = ``arrival_ts``).

Jobs whose aggregates a redelivered copy cannot change (max, min, the value at the first
arrival, distinct counts) read the valid rows without the dedup and combine map-side;
jobs that sum or count read the deduplicated readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import topk, windows
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import ARRIVAL, floor_to, with_readings


def tumbling_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest level per sensor and 3-second tumbling window of arrival time."""
    return windows.window_max_first_ts(inputs.readings_with_copies(spark, root), "arrival_ts", "3 seconds",
                                       tasks=inputs.reading_tasks(spark, root))


def sliding_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest level per sensor in 6-second windows of arrival time sliding every 3 seconds."""
    return windows.window_max_first_ts(inputs.readings_with_copies(spark, root), "arrival_ts", "6 seconds", "3 seconds",
                                       tasks=inputs.reading_tasks(spark, root))


def session_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest level per sensor and activity session (3-second gap of arrival time)."""
    return windows.session_max(inputs.readings_with_copies(spark, root), "arrival_ts", "3 seconds",
                               tasks=inputs.reading_tasks(spark, root))


def window_min_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10-second window: latest event time and lowest level."""
    return windows.window_reduce(inputs.readings_with_copies(spark, root), "arrival_ts", "10 seconds", "max", "min")


def window_min_labelled(spark: SparkSession, root: str) -> DataFrame:
    """As window_min_reduce, labelled ``id_<window start ms>``."""
    return windows.label_with_start_ms(window_min_reduce(spark, root))


def window_max_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10-second window: latest event time, highest level and text bounds.

    These are the rows of the window table that ``streaming.jobs`` keeps.
    """
    r = windows.window_reduce(inputs.readings_with_copies(spark, root), "arrival_ts", "10 seconds", "max", "max")
    return windows.with_text_bounds(r).select("id", "ts", "vc", "stt", "edt")


def window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean level and reading count per sensor and 10-second window."""
    return windows.window_avg(inputs.readings(spark, root), "arrival_ts", "10 seconds")


def window_apply_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of levels per sensor and 10-second window, labelled with both bounds."""
    return windows.window_apply_sum(inputs.readings(spark, root), "arrival_ts", "10 seconds")


def top2_values_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The two most frequent levels across sensors in 10-second windows sliding every 5 seconds."""
    return topk.top_frequent_per_window(inputs.readings(spark, root), "vc", "arrival_ts",
                                        "10 seconds", "5 seconds", 2)


def distinct_sensors_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct sensors per 10-second window."""
    return windows.distinct_per_window(inputs.readings_with_copies(spark, root), "arrival_ts", "10 seconds")


def distinct_sensors_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct sensors per minute, reduced per sensor before the global count."""
    return windows.distinct_per_window(inputs.readings_with_copies(spark, root), "arrival_ts", "1 minute")


def window_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sensors per minute (HyperLogLog++, about 1% error)."""
    return windows.approx_distinct_per_window(inputs.readings_with_copies(spark, root), "arrival_ts", "1 minute")


def sql_window_max(spark: SparkSession, root: str) -> DataFrame:
    """Window max per sensor and 10-second event-time window, through SQL over a view."""
    return windows.sql_window_max(spark, inputs.readings_with_copies(spark, root))


def hourly_sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and event-time hour: count, min, max and mean level."""
    return windows.hourly_summary(inputs.readings(spark, root))


def _us(col: str = "arrival_ts") -> str:
    return f"epoch_us({col})"


def _win(width_us: int) -> str:
    return floor_to(_us(), width_us)


# Reference SQL (DuckDB) of each job above.
TUMBLING_MAX_SQL = with_readings(f"""
SELECT id, make_timestamp({_win(3_000_000)}) AS window_start,
       make_timestamp({_win(3_000_000)} + 3000000) AS window_end,
       arg_min(ts, ({ARRIVAL})) AS ts, max(vc) AS vc
FROM R GROUP BY id, {_win(3_000_000)}
""")

SLIDING_MAX_SQL = with_readings(f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end,
       arg_min(ts, ({ARRIVAL})) AS ts, max(vc) AS vc
FROM (SELECT R.*, {_win(3_000_000)} - k * 3000000 AS ws FROM R, (VALUES (0), (1)) s(k))
GROUP BY id, ws
""")

SESSION_MAX_SQL = with_readings(f"""
SELECT id, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 3000000) AS window_end,
       arg_min(ts, ({ARRIVAL})) AS ts, max(vc) AS vc
FROM (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY {ARRIVAL} ROWS UNBOUNDED PRECEDING) AS sess
  FROM (
    SELECT R.*, epoch_us(arrival_ts) AS us,
           CASE WHEN epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY id ORDER BY {ARRIVAL})
                     <= 3000000 THEN 0 ELSE 1 END AS brk
    FROM R))
GROUP BY id, sess
""")

TOP2_VALUES_PER_WINDOW_SQL = with_readings(f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, vc, count
FROM (
  SELECT ws, vc, count, row_number() OVER (PARTITION BY ws ORDER BY count DESC, vc ASC) AS rnk
  FROM (SELECT ws, vc, count(*) AS count
        FROM (SELECT R.*, {_win(5_000_000)} - k * 5000000 AS ws FROM R, (VALUES (0), (1)) s(k))
        GROUP BY ws, vc))
WHERE rnk <= 2
""")

WINDOW_MIN_REDUCE_SQL = with_readings(f"""
SELECT id, make_timestamp({_win(10_000_000)}) AS window_start,
       make_timestamp({_win(10_000_000)} + 10000000) AS window_end, max(ts) AS ts, min(vc) AS vc
FROM R GROUP BY id, {_win(10_000_000)}
""")

WINDOW_MIN_LABELLED_SQL = with_readings(f"""
SELECT id || '_' || CAST({_win(10_000_000)} // 1000 AS VARCHAR) AS label, max(ts) AS ts, min(vc) AS vc
FROM R GROUP BY id, {_win(10_000_000)}
""")

WINDOW_MAX_TO_TABLE_SQL = with_readings(f"""
SELECT id, max(ts) AS ts, max(vc) AS vc,
       strftime(make_timestamp({_win(10_000_000)}), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp({_win(10_000_000)} + 10000000), '%Y-%m-%d %H:%M:%S') AS edt
FROM R GROUP BY id, {_win(10_000_000)}
""")

WINDOW_AVG_SQL = with_readings(f"""
SELECT id, make_timestamp({_win(10_000_000)}) AS window_start,
       make_timestamp({_win(10_000_000)} + 10000000) AS window_end, avg(vc) AS vc, count(*) AS n
FROM R GROUP BY id, {_win(10_000_000)}
""")

WINDOW_APPLY_SUM_SQL = with_readings(f"""
SELECT id || '_    ' || strftime(make_timestamp({_win(10_000_000)}), '%Y-%m-%d %H:%M:%S') || '   '
          || strftime(make_timestamp({_win(10_000_000)} + 10000000), '%Y-%m-%d %H:%M:%S') AS label,
       ({_win(10_000_000)} + 10000000) // 1000 AS ts, sum(vc) AS vc
FROM R GROUP BY id, {_win(10_000_000)}
""")

DISTINCT_SENSORS_PER_WINDOW_SQL = with_readings(f"""
SELECT make_timestamp({_win(10_000_000)}) AS window_start,
       make_timestamp({_win(10_000_000)} + 10000000) AS window_end, count(DISTINCT id) AS n
FROM R GROUP BY {_win(10_000_000)}
""")

DISTINCT_SENSORS_PER_MINUTE_SQL = with_readings(f"""
SELECT make_timestamp({_win(60_000_000)}) AS window_start,
       make_timestamp({_win(60_000_000)} + 60000000) AS window_end, count(DISTINCT id) AS n
FROM R GROUP BY {_win(60_000_000)}
""")

SQL_WINDOW_MAX_SQL = with_readings(f"""
SELECT id, make_timestamp({floor_to('ts', 10000)} * 1000) AS window_start,
       make_timestamp(({floor_to('ts', 10000)} + 10000) * 1000) AS window_end, max(vc) AS vc
FROM R WHERE event_time IS NOT NULL GROUP BY id, {floor_to('ts', 10000)}
""")

HOURLY_SENSOR_SUMMARY_SQL = with_readings("""
SELECT id, date_trunc('hour', event_time) AS hour_start, count(*) AS n, min(vc) AS vc_min,
       max(vc) AS vc_max, avg(vc) AS vc_avg
FROM R WHERE event_time IS NOT NULL GROUP BY id, date_trunc('hour', event_time)
""")
