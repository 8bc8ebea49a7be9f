"""Typed inputs of the telemetry jobs, read from a folder of parquet tables.

Each function takes the session and the folder holding the raw tables
(``reading_msgs``, ``tag_msgs``, ``limit_msgs``, ``limit_changes``, ``sensor_dim``,
``person_msgs``, ``score_msgs``, ``text_lines``, ``pair_msgs``, ``mixed_msgs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.running import CHUNK, DEFAULT_CHUNK_MS, with_chunk
from gaugeflow.session import prepare
from gaugeflow.sources import parsing
from gaugeflow.sources.topics import distinct_records, load_table

#: Readings that one task sorts at once, where their number sets the number of tasks.
TASK_ROWS = 500_000


def readings(spark: SparkSession, root: str) -> DataFrame:
    """R: distinct, valid readings ``(kafka_partition, kafka_offset, arrival_ts, id, ts, vc, event_time)``."""
    prepare(spark)
    return parsing.readings(load_table(spark, root, "reading_msgs"))


def readings_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings without removing redelivered copies.

    For aggregates that an exact copy of a record cannot change (max, min, the value
    at the first arrival, distinct counts): they combine map-side straight from the
    scan and skip the dedup's full shuffle.
    """
    prepare(spark)
    good, _ = parsing.split_valid(parsing.parse_readings(load_table(spark, root, "reading_msgs")),
                                  parsing.READING_COLUMNS)
    return good


def reading_tasks(spark: SparkSession, root: str, rows: int = TASK_ROWS) -> int:
    """Number of tasks that gives each about ``rows`` readings, and every core one at least."""
    # The count comes from the files' metadata.
    return max(spark.sparkContext.defaultParallelism, -(-load_table(spark, root, "reading_msgs").count() // rows))


def readings_by_sensor_chunk(spark: SparkSession, root: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """R clustered by ``(id, arrival chunk)`` for the per-sensor ordered scans.

    Records are hash-partitioned by ``(id, chunk)`` (the id is the payload's first
    field, a cheap split) and deduplicated and parsed after that exchange, so the
    dedup, the per-chunk window and the chunk totals of :mod:`gaugeflow.operators.prefix`
    share one shuffle of the data instead of two. A hot sensor is spread over its chunks.
    """
    prepare(spark)
    raw = load_table(spark, root, "reading_msgs")
    keyed = with_chunk(raw.withColumn("id", F.split(F.col("value"), ",", 2).getItem(0)), chunk_ms)
    clustered = keyed.repartition("id", CHUNK).distinct()
    good, _ = parsing.split_valid(parsing.parse_readings(clustered), parsing.READING_COLUMNS + [CHUNK])
    return good


def readings_by_chunk(spark: SparkSession, root: str, chunk_ms: int) -> DataFrame:
    """R clustered by arrival chunk, for scans over all sensors; dedup and scan share one shuffle."""
    prepare(spark)
    clustered = with_chunk(load_table(spark, root, "reading_msgs"), chunk_ms).repartition(CHUNK).distinct()
    good, _ = parsing.split_valid(parsing.parse_readings(clustered), parsing.READING_COLUMNS + [CHUNK])
    return good


def tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, valid tag events."""
    prepare(spark)
    return parsing.tags(load_table(spark, root, "tag_msgs"))


def limit_records(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return load_table(spark, root, "limit_msgs")


def changes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(typed change rows, rejected payloads) of the sensor-limit change log."""
    prepare(spark)
    return parsing.changes(load_table(spark, root, "limit_changes"))


def sensor_dim(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return load_table(spark, root, "sensor_dim").select("id", "ts", "vc")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the text files; ``(path, line_no)`` is unique, so no dedup pass is needed."""
    prepare(spark)
    return load_table(spark, root, "text_lines").select("path", "line_no", "line")


def topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Distinct records of a topic table."""
    prepare(spark)
    return distinct_records(load_table(spark, root, name))
