"""Topic records and tables as the jobs receive them.

A topic record carries ``kafka_partition``, ``kafka_offset``, ``arrival_ts`` and a string
``value``; ``(kafka_partition, kafka_offset)`` identifies it. Redelivery after a consumer
restart repeats records exactly, so every job starts from :func:`distinct_records`.
Arrival order is ``(arrival_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset"]


def table_path(root: str, name: str) -> str:
    """Location of a named parquet table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables (one parquet file or folder per table)."""
    return spark.read.parquet(table_path(root, name))


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record; exact redeliveries collapse to one.

    Records with the same id (by default ``(kafka_partition, kafka_offset)``) are exact
    copies in every column, so the dedup is a ``distinct`` after hash-partitioning by
    the id: one evenly spread shuffle (offsets are unique within a partition, whatever
    the skew of the payload), then a hash aggregate keyed on the whole row. Copies are
    rare, so a map-side partial dedup would only cost time; and a dedup on the id
    alone would carry the payload through ``first()`` into a sort-based aggregate.
    """
    return df.repartition(*(id_cols or RECORD_ID)).distinct()


def arrival_struct(prefix: str = "") -> Column:
    """Arrival order as one comparable struct, for ``min_by``/``max_by`` and ``max``."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL_ORDER])


def kafka_source_options(servers: str, topic: str, starting: str = "earliest") -> dict:
    """Options for ``spark.readStream.format("kafka")`` reading one topic.

    The stream's checkpoint replaces consumer-group offsets, so a restarted job
    resumes exactly where its last committed micro-batch ended.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
    }


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows as topic records with a string payload."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
