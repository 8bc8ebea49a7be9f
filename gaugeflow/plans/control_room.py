"""Reports for the people who watch the water: incidents, pumps, silent sensors, faulty levels, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import forecast, outages, pumps, screening, thresholds
from gaugeflow.operators.latest import with_latest
from gaugeflow.plans import inputs
from gaugeflow.plans.ingesting import INGEST_READINGS_SQL, INGEST_TAGS_SQL
from gaugeflow.plans.joining import PERSONS_SQL
from gaugeflow.plans.monitoring import ALERT_INCIDENTS_SQL
from gaugeflow.plans.reference_sql import ARRIVAL, TAGS_CTE, with_readings
from gaugeflow.sinks.outputs import write_routed
from gaugeflow.sources import parsing
from gaugeflow.sources.topics import ARRIVAL_ORDER, load_table

FORECAST_FROM = dt.datetime(2026, 5, 4, 5, tzinfo=dt.timezone.utc)


def incident_response(spark: SparkSession, root: str) -> DataFrame:
    """Who was on duty at each alert incident, and how long it took until someone acknowledged the alarm.

    The first acknowledgement at or after an incident's start counts, also for earlier incidents of the sensor
    that nobody answered. On duty is the last person entered for the sensor when its first reading arrived.
    """
    changes, _ = inputs.changes(spark, root)
    routed = thresholds.cdc_threshold(inputs.readings(spark, root), changes, keep_arrival=True)
    back, at = F.bitwise_not("ts").alias("back"), F.unix_micros("arrival_ts").alias("at")
    incidents = thresholds.alert_incidents(routed, keep_arrival=True).withColumn("ts", F.col("start_ts")).select(
        *ARRIVAL_ORDER, "id", "start_ts", back, at)
    # Every incident starts at a reading, so the readings' places include those of all incidents.
    places = inputs.readings_with_copies(spark, root).select("id", back, at)
    # Counted back from the end of time, the first acknowledgement after a start is the latest one before it.
    acks = inputs.tags(spark, root).where(pumps.has_tag("alarm_ack")).withColumn("back", back)
    answered = with_latest(incidents, acks, "back", F.col("back"), "ack", pumps.CHUNK_MS, places)
    people = parsing.persons(inputs.topic(spark, root, "person_msgs")).withColumn("at", at)
    staffed = with_latest(answered, people, "at", F.struct(*ARRIVAL_ORDER, "name"), "person", pumps.CHUNK_MS * 1000,
                          places)
    ack_ts = F.bitwise_not("ack")
    return staffed.select("kafka_partition", "kafka_offset", "id", "start_ts", ack_ts.alias("ack_ts"),
                          F.try_subtract(ack_ts, F.col("start_ts")).alias("response_ms"),
                          F.col("person.name").alias("on_duty"))


def pump_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every pump run with the water level at its start and end."""
    return pumps.with_levels(pumps.pump_runs(inputs.tags(spark, root)), inputs.readings_with_copies(spark, root))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of more than 5 minutes without a reading or tag event of a sensor.

    :class:`gaugeflow.streaming.per_sensor.Outages` reports them while they last.
    """
    tags, _ = parsing.split_valid(parsing.parse_tags(load_table(spark, root, "tag_msgs")), parsing.TAG_COLUMNS)
    contacts = inputs.readings_with_copies(spark, root).select("id", "arrival_ts").union(tags.select("id", "arrival_ts"))
    return outages.silent_stretches(contacts, inputs.sensor_dim(spark, root))


def spike_screening(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the usual level around it, and whether it jumps away from that by more than 10."""
    return screening.screen_spikes(inputs.readings(spark, root))


def store_screened(screened: DataFrame, path: str) -> None:
    """Write clean readings and spikes apart, to the folders ``route=main`` and ``route=spike`` of ``path``."""
    route = F.when(F.col("is_spike"), "spike").otherwise("main")
    write_routed(screened.withColumn("route", route).drop("is_spike"), path)


def level_forecast(spark: SparkSession, root: str, now: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Each sensor's expected mean level in the six 10-minute slots of the hour from ``now`` on.

    Only readings that had arrived by then, with an event time before it, are used.
    """
    known = inputs.readings_with_copies(spark, root).where(
        (F.col("arrival_ts") < F.lit(now)) & (F.col("event_time") < F.lit(now)))
    return forecast.forecast_levels(known.select("kafka_partition", "kafka_offset", "id", "ts", "vc").distinct(),
                                    int(now.timestamp() * 1000))


# Reference SQL (DuckDB) of each job above.
INCIDENT_RESPONSE_SQL = f"""
WITH I AS ({ALERT_INCIDENTS_SQL}), T AS ({INGEST_TAGS_SQL}), R AS ({INGEST_READINGS_SQL}), P AS ({PERSONS_SQL})
SELECT kafka_partition, kafka_offset, id, start_ts, ack_ts,
       CASE WHEN ack_ts - start_ts::HUGEINT < 9223372036854775808 THEN (ack_ts - start_ts::HUGEINT)::BIGINT END
         AS response_ms, on_duty
FROM (SELECT I.*, (SELECT min(ts) FROM T WHERE T.id = I.id AND T.ts >= I.start_ts
                     AND lower(trim(tag, ' ')) = 'alarm_ack') AS ack_ts,
             (SELECT arg_max(name, ({ARRIVAL})) FROM P WHERE P.id = I.id AND P.arrival_ts <= R.arrival_ts) AS on_duty
      FROM I JOIN R USING (kafka_partition, kafka_offset))
"""

PUMP_RUNS_SQL = with_readings(f"""
, E AS (
  SELECT *, lower(trim(tag, ' ')) = 'pump_on' AS is_on, row_number() OVER (PARTITION BY id ORDER BY ts, {ARRIVAL}) AS n
  FROM T WHERE lower(trim(tag, ' ')) IN ('pump_on', 'pump_off')
), S AS (
  SELECT A.*, (SELECT arg_min(ts, n) FROM E C WHERE C.id = A.id AND C.n > A.n AND NOT C.is_on) AS end_ts
  FROM E A LEFT JOIN E B ON A.id = B.id AND B.n = A.n - 1 WHERE A.is_on AND (B.n IS NULL OR NOT B.is_on)
)
SELECT kafka_partition, kafka_offset, id, ts AS start_ts, end_ts,
       (SELECT arg_max(vc, (ts, {ARRIVAL})) FROM R WHERE R.id = S.id AND R.ts <= S.ts) AS start_vc,
       (SELECT arg_max(vc, (ts, {ARRIVAL})) FROM R WHERE R.id = S.id AND R.ts <= S.end_ts) AS end_vc
FROM S
""", TAGS_CTE)

SENSOR_OUTAGES_SQL = with_readings("""
, C AS (SELECT id, arrival_ts FROM R UNION SELECT id, arrival_ts FROM T),
A AS (SELECT * FROM C UNION SELECT id, (SELECT min(arrival_ts) FROM C) FROM sensor_dim WHERE id IS NOT NULL)
SELECT id, arrival_ts AS down_from, next_ts AS down_to
FROM (SELECT *, lead(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts) AS next_ts FROM A)
WHERE coalesce(next_ts, (SELECT max(arrival_ts) FROM C)) - arrival_ts > INTERVAL 5 MINUTES
""", TAGS_CTE)

SPIKE_SCREENING_SQL = with_readings(f"""
SELECT kafka_partition, kafka_offset, id, ts, vc, usual_vc, abs(vc - usual_vc) > 10 AS is_spike
FROM (SELECT *, quantile_disc(vc, 0.5) OVER (PARTITION BY id ORDER BY ts, {ARRIVAL}
                                             ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS usual_vc FROM R)
""")
