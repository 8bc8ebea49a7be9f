"""Jobs that ingest topics, route readings to outputs and load tables.

The functions here return the rows each job produces (or the final state of the
table it maintains); :mod:`gaugeflow.streaming.jobs` runs the same logic as
restartable streams writing to tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import process
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import ARRIVAL, TAGS_CTE, with_readings
from gaugeflow.sinks import formats
from gaugeflow.sources import parsing
from gaugeflow.sources.topics import ARRIVAL_ORDER, arrival_struct, distinct_records

READING_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, ts bigint, vc double"
DIM_SCHEMA = "id string, ts bigint, vc double"


def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings: distinct valid records of the readings topic."""
    return inputs.readings(spark, root)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records of the readings topic that are no valid reading, as received."""
    _, bad = parsing.split_valid(parsing.parse_readings(inputs.topic(spark, root, "reading_msgs")),
                                 parsing.READING_COLUMNS)
    return bad.select("kafka_partition", "kafka_offset", "arrival_ts", "value")


def ingest_tags(spark: SparkSession, root: str) -> DataFrame:
    """Typed tag events: distinct valid records of the tag topic."""
    return inputs.tags(spark, root)


def threshold_split(spark: SparkSession, root: str, limit: float = 30.0) -> DataFrame:
    """Every reading with ``at_most`` (vc <= limit) and ``at_least`` (vc >= limit)."""
    return inputs.readings(spark, root).select(
        "kafka_partition", "kafka_offset", "id", "vc",
        (F.col("vc") <= limit).alias("at_most"), (F.col("vc") >= limit).alias("at_least"))


def running_max_table(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """Final state of the table of running maxima of readings at or above ``limit``.

    The first such reading of a sensor inserts ``(id, ts, vc)``; later ones replace only
    ``vc`` by the running maximum, so ``ts`` stays that of the first one.
    """
    high = readings.where(F.col("vc") >= limit)
    return high.groupBy("id").agg(F.min_by("ts", arrival_struct()).alias("ts"), F.max("vc").alias("vc"))


def low_readings_topic(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """Topic records (JSON ``{id, ts, vc}``) of readings below ``limit``."""
    return formats.to_json_value(readings.where(F.col("vc") < limit), ["id", "ts", "vc"])


def route_and_store(spark: SparkSession, root: str) -> DataFrame:
    """Final table of per-sensor running maxima of readings at or above 30."""
    return running_max_table(inputs.readings_with_copies(spark, root), 30.0)


def warehouse_rows(readings: DataFrame) -> DataFrame:
    """The warehouse table after a load of delimited lines: one row per record id.

    Rows travel as delimited lines and are parsed back on load; the load keeps one
    row per ``(kafka_partition, kafka_offset)``, so a retried or replayed batch adds nothing.
    """
    lines = formats.to_delimited(readings, ["kafka_partition", "kafka_offset", "id", "ts", "vc"])
    loaded = formats.from_delimited(lines, READING_SCHEMA)
    return distinct_records(loaded)


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Readings bulk-loaded into the warehouse table (append only, replay-safe).

    The load keeps one row per record id, so it also absorbs redelivered copies.
    """
    return warehouse_rows(inputs.readings_with_copies(spark, root))


def warehouse_scan(spark: SparkSession, root: str) -> DataFrame:
    """Bounded scan of the sensor dimension with its declared schema."""
    return spark.read.schema(DIM_SCHEMA).parquet(f"{root.rstrip('/')}/sensor_dim.parquet")


def delayed_followup(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """Follow-up messages: one per sensor and fire time (arrival truncated to ms + delay)."""
    r = inputs.readings_with_copies(spark, root)
    fire = F.timestamp_micros(F.floor(F.unix_micros("arrival_ts") / 1000).cast("bigint") * 1000 + delay_ms * 1000)
    return r.select("id", fire.alias("fire_ts")).dropDuplicates(["id", "fire_ts"])


def keyed_process(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's running count, with a notice whenever it stayed silent for 5 seconds."""
    return process.counts_and_silences(inputs.readings(spark, root).select("id", *ARRIVAL_ORDER), 5000)


# Reference SQL (DuckDB) of each job above.
INGEST_READINGS_SQL = with_readings("""
SELECT kafka_partition, kafka_offset, arrival_ts, id, ts, vc, event_time FROM R
""")

INGEST_QUARANTINE_SQL = with_readings("""
SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, value FROM reading_msgs
WHERE (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM R)
""")

INGEST_TAGS_SQL = with_readings("SELECT kafka_partition, kafka_offset, arrival_ts, id, ts, tag FROM T", TAGS_CTE)

THRESHOLD_SPLIT_SQL = with_readings("""
SELECT kafka_partition, kafka_offset, id, vc, vc <= 30 AS at_most, vc >= 30 AS at_least FROM R
""")

ROUTE_AND_STORE_SQL = with_readings(f"""
SELECT id, arg_min(ts, ({ARRIVAL})) AS ts, max(vc) AS vc FROM R WHERE vc >= 30 GROUP BY id
""")

WAREHOUSE_LOAD_SQL = with_readings("SELECT kafka_partition, kafka_offset, id, ts, vc FROM R")

WAREHOUSE_SCAN_SQL = "SELECT id, ts, vc FROM sensor_dim"

DELAYED_FOLLOWUP_SQL = with_readings("""
SELECT DISTINCT id, make_timestamp((epoch_us(arrival_ts) // 1000) * 1000 + 5000000) AS fire_ts FROM R
""")

KEYED_PROCESS_SQL = with_readings(f"""
, O AS (
  SELECT id, arrival_ts, row_number() OVER w AS n, lead(arrival_ts) OVER w AS next_ts,
         make_timestamp((epoch_us(arrival_ts) // 1000 + 5000) * 1000) AS due
  FROM R WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL})
)
SELECT id, 'reading' AS kind, arrival_ts AS at, n AS count FROM O
UNION ALL SELECT id, 'timer', due, n FROM O WHERE next_ts IS NULL OR due <= next_ts
""")
