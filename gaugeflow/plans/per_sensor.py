"""Jobs over each sensor's readings in arrival order: running values, alerts, dedup, count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.sql import UDAF_MEAN_SQL, register_functions
from gaugeflow.operators import count_windows, running, topk
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import ARRIVAL, with_readings

ALERT_COLS = ["kafka_partition", "kafka_offset", "id", "prev_vc", "vc"]


def running_max(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's highest level so far with the ts of its first reading."""
    return running.running_max(inputs.readings_by_sensor_chunk(spark, root),
                               copies=inputs.readings_with_copies(spark, root))


def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's latest event time and highest level so far."""
    return running.running_reduce(inputs.readings_by_sensor_chunk(spark, root),
                                  copies=inputs.readings_with_copies(spark, root))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its level replaced by the sensor's sum so far."""
    return running.running_sum(inputs.readings_by_sensor_chunk(spark, root))


def running_avg(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its level replaced by the sensor's mean so far."""
    return running.running_avg(inputs.readings_by_sensor_chunk(spark, root))


def running_histogram(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, how many times the sensor has reported that level so far."""
    return running.running_histogram(inputs.readings_by_sensor_chunk(spark, root))


def running_distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """For each sensor's first reading, the number of distinct sensors so far."""
    return running.running_distinct_sensors(inputs.readings_with_copies(spark, root))


def running_top3(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    return topk.running_top_k(inputs.readings_by_sensor_chunk(spark, root), 3)


def running_avg_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The per-sensor mean as a changelog of ``+I`` and ``-U``/``+U`` rows."""
    return running.running_avg_changelog(inputs.readings_by_sensor_chunk(spark, root))


def udaf_mean_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Final mean per sensor through the user-defined aggregate ``udaf_avg`` in SQL."""
    register_functions(spark)
    inputs.readings(spark, root).createOrReplaceTempView("readings")
    return spark.sql(UDAF_MEAN_SQL.format(view="readings"))


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """The first reading of each sensor."""
    return running.dedup_first(inputs.readings_with_copies(spark, root))


def dedup_with_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Every reading routed ``first`` or ``repeat``."""
    return running.dedup_with_route(inputs.readings(spark, root))


def change_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when a level differs from the sensor's previous one by more than 0."""
    return running.alerts_only(running.change_alert(inputs.readings_by_sensor_chunk(spark, root), 0.0,
                                                     copies=inputs.readings_with_copies(spark, root)), ALERT_COLS)


def consecutive_high(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when a reading and the sensor's previous one are both at or above 10."""
    return running.alerts_only(running.consecutive_high(inputs.readings_by_sensor_chunk(spark, root), 10.0,
                                                         copies=inputs.readings_with_copies(spark, root)), ALERT_COLS)


def consecutive_high_ttl(spark: SparkSession, root: str) -> DataFrame:
    """As consecutive_high, but the previous reading expires after 5 s of arrival time."""
    out = running.consecutive_high_ttl(inputs.readings_by_sensor_chunk(spark, root), 10.0, 5000,
                                      copies=inputs.readings_with_copies(spark, root))
    return running.alerts_only(out, ALERT_COLS + ["gap_ms"])


def count_tumbling_max(spark: SparkSession, root: str) -> DataFrame:
    """Max level of every complete block of 3 consecutive readings of a sensor."""
    return count_windows.count_tumbling_max(inputs.readings_by_sensor_chunk(spark, root), 3)


def count_sliding_max(spark: SparkSession, root: str) -> DataFrame:
    """Every 3rd reading of a sensor, the max of its last 6 readings or fewer."""
    return count_windows.count_sliding_max(inputs.readings_by_sensor_chunk(spark, root), 6, 3)


_W = f"(PARTITION BY id ORDER BY {ARRIVAL})"
_RUN = f"(PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

# Reference SQL (DuckDB) of each job above.
RUNNING_MAX_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, first_value(ts) OVER {_W} AS ts, max(vc) OVER {_RUN} AS vc FROM R
""")

RUNNING_REDUCE_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, max(ts) OVER {_RUN} AS ts, max(vc) OVER {_RUN} AS vc FROM R
""")

RUNNING_SUM_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, ts, sum(vc) OVER {_RUN} AS vc FROM R
""")

RUNNING_AVG_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, ts, avg(vc) OVER {_RUN} AS vc FROM R
""")

RUNNING_HISTOGRAM_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, vc,
       count(*) OVER (PARTITION BY id, vc ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM R
""")

RUNNING_DISTINCT_SENSORS_SQL = with_readings(f"""
SELECT id, kafka_partition, kafka_offset, row_number() OVER (ORDER BY {ARRIVAL}) AS n
FROM (SELECT * FROM R QUALIFY row_number() OVER {_W} = 1)
""")

RUNNING_TOP3_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id,
       list_slice(list_sort(list(vc) OVER {_RUN}, 'DESC'), 1, 3) AS top
FROM R
""")

RUNNING_AVG_CHANGELOG_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, seq, id, kind, avg FROM (
  SELECT kafka_partition, kafka_offset, 0 AS seq, id, CASE WHEN n = 1 THEN '+I' ELSE '-U' END AS kind,
         CASE WHEN n = 1 THEN s / n ELSE (s - vc) / (n - 1) END AS avg FROM X
  UNION ALL
  SELECT kafka_partition, kafka_offset, 1 AS seq, id, '+U' AS kind, s / n AS avg FROM X WHERE n > 1)
""", f"X AS (SELECT R.*, sum(vc) OVER {_RUN} AS s, count(*) OVER {_RUN} AS n FROM R)")

UDAF_MEAN_PER_SENSOR_SQL = with_readings("SELECT id, avg(vc) AS avg FROM R GROUP BY id")

DEDUP_FIRST_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, ts, vc FROM R QUALIFY row_number() OVER {_W} = 1
""")

DEDUP_WITH_SIDE_OUTPUT_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, ts, vc,
       CASE WHEN row_number() OVER {_W} = 1 THEN 'first' ELSE 'repeat' END AS route
FROM R
""")

CHANGE_ALERT_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, prev_vc, vc FROM (
  SELECT R.*, lag(vc) OVER {_W} AS prev_vc, row_number() OVER {_W} AS rn FROM R)
WHERE rn > 1 AND abs(prev_vc - vc) > 0
""")

CONSECUTIVE_HIGH_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, prev_vc, vc FROM (
  SELECT R.*, lag(vc) OVER {_W} AS prev_vc, row_number() OVER {_W} AS rn FROM R)
WHERE rn > 1 AND vc >= 10 AND prev_vc >= 10
""")

CONSECUTIVE_HIGH_TTL_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, prev_vc, vc, (epoch_us(arrival_ts) - epoch_us(prev_at)) // 1000 AS gap_ms FROM (
  SELECT R.*, lag(vc) OVER {_W} AS prev_vc, lag(arrival_ts) OVER {_W} AS prev_at, row_number() OVER {_W} AS rn FROM R)
WHERE rn > 1 AND vc >= 10 AND prev_vc >= 10 AND epoch_us(arrival_ts) - epoch_us(prev_at) < 5000000
""")

COUNT_TUMBLING_MAX_SQL = with_readings(f"""
SELECT id, (n - 1) // 3 AS block, arg_min(ts, n) AS ts, max(vc) AS vc
FROM (SELECT R.*, row_number() OVER {_W} AS n FROM R)
GROUP BY id, (n - 1) // 3 HAVING count(*) = 3
""")

COUNT_SLIDING_MAX_SQL = with_readings(f"""
SELECT id, n, ts, vc FROM (
  SELECT id, n, first_value(ts) OVER w6 AS ts, max(vc) OVER w6 AS vc
  FROM (SELECT R.*, row_number() OVER {_W} AS n FROM R)
  WINDOW w6 AS (PARTITION BY id ORDER BY n ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
WHERE n % 3 = 0
""")
