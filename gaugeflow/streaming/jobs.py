"""Structured Streaming forms of the jobs: restartable ingest, routed outputs and keyed tables.

Ingest jobs read topic records (``kafka_partition, kafka_offset, arrival_ts, value``): from
Kafka via :func:`gaugeflow.sources.topics.kafka_source_options` and
:func:`gaugeflow.sources.topics.kafka_records`, or, for replays, from parquet files of such
records with :func:`record_file_stream`. They drop redelivered copies and keep typed tables.
All other jobs read those tables as streams (:func:`readings_stream`), so each reading reaches
them once, however late its partition is.

Every job keeps its progress in a checkpoint on shared storage and writes with ``foreachBatch``
to tables that are safe to replay, so it resumes after a stop without losing or repeating rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators import lateness, windows
from gaugeflow.sinks import formats
from gaugeflow.sinks.table import Batch, KeyedTable, append_batch, read_table, table_stream, without_stored
from gaugeflow.sources import parsing
from gaugeflow.sources.topics import arrival_struct

RECORD_SCHEMA = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string"
READING_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, id string, ts bigint, "
                  "vc double, event_time timestamp")
WAREHOUSE_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, ts bigint, vc double"


def record_file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1,
                       schema: str = RECORD_SCHEMA) -> DataFrame:
    """Topic records from parquet files arriving in a folder (read from the earliest file)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def readings_stream(spark: SparkSession, readings_path: str) -> DataFrame:
    """The readings table that :func:`ingest_readings` keeps, as a stream."""
    return table_stream(spark, readings_path, READING_SCHEMA)


def start_job(stream: DataFrame, write: Callable[[DataFrame, Batch], None], checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    def write_own(batch: DataFrame, number: int) -> None:
        write(batch, Batch.of(batch.sparkSession, checkpoint, number))

    writer = stream.writeStream.foreachBatch(write_own).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_topic(records: DataFrame, parse: Callable[[DataFrame], DataFrame], columns: list[str], good_path: str,
                 quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Any topic: ``parse`` adds typed columns and ``valid``; valid rows and rejects go to two tables.

    Copies of records that either table holds are dropped. There is no time limit on that, and
    none on how late a partition may be.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ids = "kafka_partition int, kafka_offset bigint"
        # What an unfinished run of this very batch stored doesn't count as known.
        others = (F.col("stream") != batch_id.stream) | (F.col("batch") != int(batch_id))
        stored = [read_table(batch.sparkSession, path, ids).where(others)
                  for path in (good_path, quarantine_path)]
        fresh = parse(without_stored(batch, stored)).persist()
        good, bad = parsing.split_valid(fresh, columns)
        append_batch(good, good_path, batch_id)
        append_batch(bad, quarantine_path, batch_id)
        fresh.unpersist()

    return start_job(records, write, checkpoint, trigger)


def ingest_readings(records: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Parse the readings topic into a readings table and a quarantine table of raw records."""
    return ingest_topic(records, parsing.parse_readings, parsing.READING_COLUMNS, readings_path,
                        quarantine_path, checkpoint, trigger)


def ingest_tags(records: DataFrame, tags_path: str, quarantine_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Parse the tag topic into a tag table and a quarantine table of raw records."""
    return ingest_topic(records, parsing.parse_tags, parsing.TAG_COLUMNS, tags_path, quarantine_path,
                        checkpoint, trigger)


def limit_table(path: str) -> KeyedTable:
    """The newest change of each sensor limit, for :func:`cdc_limit_table`."""
    return KeyedTable(path, "id string, change struct<change_seq:bigint,op:string,vc:double>", {"change": "max"})


def cdc_limit_table(change_stream: DataFrame, table: KeyedTable, reject_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Maintain the current limits from a change-log stream (snapshot rows first, then changes).

    The change with the highest number decides, so replays and changes that come out of order
    leave the table right. Unparsable payloads go to ``reject_path``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parsing.changes(batch)
        append_batch(bad, reject_path, batch_id)
        change = F.struct("change_seq", "op", F.col("after_vc").alias("vc"))
        table.apply(good.groupBy("id").agg(F.max(change).alias("change")), batch_id)

    return start_job(change_stream, write, checkpoint, trigger)


def live_limits(table: KeyedTable, spark: SparkSession) -> DataFrame:
    """The limits ``(id, vc)`` of a table kept by :func:`cdc_limit_table`, without deleted ones."""
    return table.read(spark).where("change.op <> 'd'").select("id", "change.vc")


def warehouse_load(readings: DataFrame, table_path: str, checkpoint: str, retries: int = 2,
                   trigger: dict | None = None) -> StreamingQuery:
    """Load readings into a warehouse table as delimited lines, in buffered micro-batches.

    A failed write is tried again up to ``retries`` times. Read the table with :func:`read_warehouse`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = formats.to_delimited(batch, ["kafka_partition", "kafka_offset", "id", "ts", "vc"])
        for attempt in range(retries + 1):
            try:
                return append_batch(lines, table_path, batch_id, "text")
            except Exception:
                if attempt == retries:
                    raise

    return start_job(readings, write, checkpoint, trigger)


def read_warehouse(spark: SparkSession, table_path: str) -> DataFrame:
    """The warehouse table: all loaded delimited lines, parsed."""
    lines = spark.read.text(table_path).select(F.col("value").alias("line"))
    return formats.from_delimited(lines, WAREHOUSE_SCHEMA)


def event_time_window_to_topic(readings: DataFrame, topic_path: str, checkpoint: str, delay: str = "2 seconds",
                               trigger: dict | None = None) -> StreamingQuery:
    """Sum per sensor and 10-second event-time window, published once per window as JSON.

    A bounded-delay watermark on event time closes windows; append mode emits each
    window once and drops readings of windows already closed. Spark advances the watermark
    between micro-batches, so a row behind it inside the same micro-batch still counts;
    :func:`gaugeflow.operators.lateness.on_time_window_sums` gives the row-by-row rule.
    """
    sums = (readings.withWatermark("event_time", delay)
            .groupBy("id", F.window("event_time", "10 seconds").alias("w"))
            .agg(F.sum("vc").alias("vc"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(formats.to_json_value(batch, ["id", "window_start", "window_end", "vc"]), topic_path, batch_id)

    return start_job(sums, write, checkpoint, trigger)


def late_safe_table(path: str, merge: str = "sum") -> KeyedTable:
    """A table of window sums (``sum``) or maxima (``max``) for :func:`late_safe_windows`."""
    return KeyedTable(path, "id string, vc double, stt string, edt string", {"vc": merge})


def late_safe_windows(readings: DataFrame, table: KeyedTable, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Levels per sensor and 10-second event-time window, with every late reading counted once.

    Each batch adds its own part of a window, so no window is ever closed to late readings.
    """
    merge = {"sum": F.sum, "max": F.max}[table.merge["vc"]]

    def write(batch: DataFrame, batch_id: int) -> None:
        start = lateness.window_start_ms(F.col("ts"), 10_000)
        parts = batch.groupBy("id", start.alias("start")).agg(merge("vc").alias("vc"))
        table.apply(parts.select("id", "vc", *(
            F.date_format(parsing.epoch_ms_to_time(F.col("start") + add), lateness.TIME_FORMAT).alias(name)
            for name, add in (("stt", 0), ("edt", 10_000)))), batch_id)

    return start_job(readings, write, checkpoint, trigger)


def maxima_table(path: str) -> KeyedTable:
    """Each sensor's highest level with the time of its first reading, for :func:`route_and_store`."""
    return KeyedTable(path, "id string, first struct<arrival:struct<arrival_ts:timestamp,kafka_partition:int,"
                            "kafka_offset:bigint>,ts:bigint>, vc double", {"first": "min", "vc": "max"})


def route_and_store(readings: DataFrame, low_topic_path: str, table: KeyedTable, checkpoint: str,
                    limit: float = 30.0, trigger: dict | None = None) -> StreamingQuery:
    """Readings below ``limit`` to a topic as JSON; per-sensor maxima of the rest into a table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(formats.to_json_value(batch.where(F.col("vc") < limit), ["id", "ts", "vc"]),
                     low_topic_path, batch_id)
        first = F.struct(arrival_struct().alias("arrival"), "ts")
        high = batch.where(F.col("vc") >= limit)
        table.apply(high.groupBy("id").agg(F.min(first).alias("first"), F.max("vc").alias("vc")), batch_id)

    return start_job(readings, write, checkpoint, trigger)


def stored_maxima(table: KeyedTable, spark: SparkSession) -> DataFrame:
    """``id, ts, vc`` of a table kept by :func:`route_and_store`."""
    return table.read(spark).select("id", "first.ts", "vc")


def route_outputs(readings: DataFrame, route: Callable[[DataFrame], DataFrame], side: str, side_path: str,
                  topic_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each reading to one of two outputs: a side output, or a topic as JSON.

    ``route`` adds a column ``route`` to a batch of readings; rows where it equals ``side`` go to
    the side output. With :func:`gaugeflow.operators.thresholds.keyed_threshold` and rules read
    anew for each batch, this is a threshold monitor that writes its alerts apart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route(batch).persist()
        append_batch(routed.where(F.col("route") == side), side_path, batch_id)
        append_batch(formats.to_json_value(routed.where(F.col("route") != side), ["id", "ts", "vc"]),
                     topic_path, batch_id)
        routed.unpersist()

    return start_job(readings, write, checkpoint, trigger)


def window_table(path: str) -> KeyedTable:
    """Latest event time and highest level per window, for :func:`window_max_to_table`."""
    return KeyedTable(path, "id string, ts bigint, vc double, stt string, edt string", {"ts": "max", "vc": "max"})


def window_max_to_table(readings: DataFrame, table: KeyedTable, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Each sensor's latest event time and highest level per 10-second window of arrival."""
    def write(batch: DataFrame, batch_id: int) -> None:
        found = windows.window_reduce(batch, "arrival_ts", "10 seconds", "max", "max")
        table.apply(windows.with_text_bounds(found), batch_id)

    return start_job(readings, write, checkpoint, trigger)


def followup_table(path: str) -> KeyedTable:
    """Follow-up messages by sensor and time, for :func:`schedule_followups`."""
    return KeyedTable(path, "id string, fire_ts timestamp, readings bigint", {"readings": "sum"})


def schedule_followups(readings: DataFrame, table: KeyedTable, checkpoint: str, delay_ms: int = 5000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Each reading sets a follow-up message of its sensor, due ``delay_ms`` after it arrived.

    Timers of one sensor at the same millisecond are one message. They are rows of a table, so
    they outlast restarts, and those of a partition that is hours late are simply due at once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        due = F.timestamp_millis(F.unix_millis("arrival_ts") + delay_ms)
        table.apply(batch.groupBy("id", due.alias("fire_ts")).agg(F.count("*").alias("readings")), batch_id)

    return start_job(readings, write, checkpoint, trigger)


def refreshing_lookup(stream: DataFrame, load_dim: Callable[[SparkSession], DataFrame], key: str, out_path: str,
                      checkpoint: str, refresh_seconds: float = 3600.0, trigger: dict | None = None) -> StreamingQuery:
    """Stream-to-dimension lookup; the dimension is cached and re-read after ``refresh_seconds``.

    ``load_dim(spark)`` returns the dimension. Rows without a match are dropped and
    past output is never revised.
    """
    cache: dict = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        now = time.monotonic()
        if "dim" not in cache or now - cache["at"] >= refresh_seconds:
            if "dim" in cache:
                cache["dim"].unpersist()
            cache["dim"], cache["at"] = load_dim(batch.sparkSession).persist(), now
        append_batch(batch.join(cache["dim"], key, "inner"), out_path, batch_id)

    return start_job(stream, write, checkpoint, trigger)
