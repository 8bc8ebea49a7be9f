"""Streams that keep state give the rows of the batch operators, with a stop in between and a topic
partition that comes hours behind the others."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import normalize
from fixtures import records
from gaugeflow.operators import joins, lateness, process
from gaugeflow.plans import ingesting
from gaugeflow.sinks.table import append_batch, read_table
from gaugeflow.sources import parsing
from gaugeflow.streaming import jobs, joining
from gaugeflow.streaming.late_windows import LateWindows
from gaugeflow.streaming.process import Followups, SilenceCounter, keyed_process_stream

TAG_SCHEMA = "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, id string, ts bigint, tag string"


@pytest.fixture(scope="module")
def readings(spark, small_root):
    return parsing.readings(spark.read.parquet(f"{small_root}/reading_msgs.parquet")).persist()


def deliver(parts, folder, start):
    """Land each part as a file, in order. The stream runs and stops before the last and after it."""
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    for k, part in enumerate(parts):
        staged = os.path.join(folder, f"part-{k}")
        part.coalesce(1).write.parquet(staged)
        os.link(glob.glob(os.path.join(staged, "*.parquet"))[0], os.path.join(incoming, f"{k}.parquet"))
        if k >= len(parts) - 2:
            start(incoming).awaitTermination()


def halves_then_lagging(rows):
    """Two halves by arrival of all topic partitions but one, then that one."""
    lagging = rows.agg(F.max("kafka_partition")).first()[0]
    middle = F.lit(rows.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0])
    others = rows.where(F.col("kafka_partition") != lagging)
    return [others.where(F.col("arrival_ts") < middle), others.where(F.col("arrival_ts") >= middle),
            rows.where(F.col("kafka_partition") == lagging)]


@pytest.mark.parametrize("stream_join,batch_join", [(joining.window_join_stream, joins.window_join),
                                                    (joining.interval_join_stream, joins.interval_join)])
def test_stream_joins_equal_batch(spark, small_root, readings, scratch_dir, stream_join, batch_join):
    tags = parsing.tags(spark.read.parquet(f"{small_root}/tag_msgs.parquet"))
    tags_path, out = (os.path.join(scratch_dir, x) for x in ("tags", "out"))
    tags.coalesce(1).write.parquet(tags_path)

    def start(incoming):
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        right = spark.readStream.schema(TAG_SCHEMA).parquet(tags_path)
        return joining.append_stream(stream_join(stream, right, patience="1 day"), out,
                                     os.path.join(scratch_dir, "checkpoint"))

    deliver(halves_then_lagging(readings), scratch_dir, start)
    expected = batch_join(readings, tags)
    assert normalize(spark.read.parquet(out).select(expected.columns).collect()) == normalize(expected.collect())


def test_late_windows_equal_batch(spark, readings, scratch_dir):
    # A backlog: the last topic partition is also appended to the topic half a day later. A reading of
    # a sensor of its own, made up for this test, then moves the watermark past all windows.
    early, late, lagging = halves_then_lagging(readings)
    lagging = lagging.withColumn("arrival_ts", F.expr("arrival_ts + interval 12 hours"))
    end = parsing.readings(records(spark, [(0, 1 << 40, 4e9, "end,4000000000000,1.0")]))
    parts = [early, late, lagging, end]
    job = LateWindows(os.path.join(scratch_dir, "tables"))
    deliver(parts, scratch_dir, lambda incoming: job.run(
        jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA), os.path.join(scratch_dir, "checkpoint")))

    classified = lateness.classify_lateness(early.union(late).union(lagging)).persist()
    expected = lateness.allowed_lateness_emissions(classified)
    found = job.emissions(spark)

    def rounded(rows):
        return sorted((r["id"], r["window_start"], r["emission"], round(r["vc"], 6)) for r in rows.collect())

    assert rounded(found) == rounded(expected) and found.where("emission > 0").count() > 0
    too_late = lateness.too_late_rows(classified).select("kafka_partition", "kafka_offset")
    assert normalize(job.too_late(spark).select(too_late.columns).collect()) == normalize(too_late.collect())
    sums = {(r["id"], r["window_start"]): r["vc"] for r in job.sums.read(spark).collect()}
    newest = found.groupBy("id", "window_start").agg(F.max_by("vc", "emission").alias("vc")).collect()
    assert sums == {(r["id"], r["window_start"]): r["vc"] for r in newest}


@pytest.mark.parametrize("function", [SilenceCounter(), Followups()])
def test_keyed_streams_equal_batch(spark, small_root, readings, scratch_dir, function):
    out = os.path.join(scratch_dir, "out")
    end = parsing.readings(records(spark, [(0, (1 << 40) + k, 4e9 + k * 1e6, "end,0,1.0") for k in (0, 1)]))
    parts = [*halves_then_lagging(readings), end.where("arrival_ts < '2096-10-03'"), end]

    def start(incoming):
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        return joining.append_stream(keyed_process_stream(stream, function, patience="1 day"), out,
                                     os.path.join(scratch_dir, "checkpoint"))

    deliver(parts, scratch_dir, start)
    expected = (process.counts_and_silences(readings) if isinstance(function, SilenceCounter)
                else ingesting.delayed_followup(spark, small_root))
    found = spark.read.parquet(out).where("id != 'end'").select(expected.columns)
    assert normalize(found.collect()) == normalize(expected.collect())


def test_no_batch_is_lost_with_a_new_checkpoint_or_a_second_stream(spark, readings, scratch_dir):
    source, out = (os.path.join(scratch_dir, x) for x in ("source", "out"))
    readings.limit(50).coalesce(1).write.parquet(source)
    for checkpoint in ("first", "second", "second"):
        stream = spark.readStream.schema(jobs.READING_SCHEMA).parquet(source)
        joining.append_stream(stream, out, os.path.join(scratch_dir, checkpoint)).awaitTermination()
    assert read_table(spark, out, jobs.READING_SCHEMA).count() == 100
    append_batch(readings.limit(5), out, 0)
    append_batch(readings.limit(5), out, 0)
    assert read_table(spark, out, jobs.READING_SCHEMA).count() == 105
