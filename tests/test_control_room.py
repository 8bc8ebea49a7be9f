"""Forecasts against what the levels came to, and the streams of alerts and outages against their batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_root
from fixtures import records
from gaugeflow.operators import count_windows, forecast, outages, running, screening, topk, windows
from gaugeflow.plans import control_room, inputs
from gaugeflow.sinks.table import KeyedTable
from gaugeflow.sources import parsing
from gaugeflow.streaming import jobs, joining
from gaugeflow.streaming.per_sensor import (ConsecutiveHighs, CountWindows, LevelChanges, MeanChangelog, Outages,
                                            TopLevels)
from gaugeflow.streaming.process import keyed_process_stream
from gaugeflow.streaming.stateful import running_count_stream
from test_stream_state import deliver, halves_then_lagging

ALERTS = ["kafka_partition", "kafka_offset", "id", "prev_vc", "vc"]


@pytest.fixture(scope="module")
def readings(spark, small_root):
    return parsing.readings(spark.read.parquet(f"{small_root}/reading_msgs.parquet")).persist()


def batch_rows(function, readings):
    """The rows of the batch operator that a stream function stands for."""
    if isinstance(function, LevelChanges):
        return running.alerts_only(running.change_alert(readings), ALERTS)
    if isinstance(function, ConsecutiveHighs):
        if function.ttl_ms is None:
            return running.alerts_only(running.consecutive_high(readings), ALERTS)
        return running.alerts_only(running.consecutive_high_ttl(readings), [*ALERTS, "gap_ms"])
    if isinstance(function, TopLevels):
        return topk.running_top_k(readings)
    if isinstance(function, MeanChangelog):
        return running.running_avg_changelog(readings)
    if function.size == function.slide:
        return count_windows.count_tumbling_max(readings).select("id", ((F.col("block") + 1) * 3).alias("n"), "ts", "vc")
    return count_windows.count_sliding_max(readings)


@pytest.mark.parametrize("function", [
    LevelChanges(), ConsecutiveHighs(), ConsecutiveHighs(ttl_ms=5000), TopLevels(), MeanChangelog(), CountWindows(),
    CountWindows(3, 3)], ids=lambda f: type(f).__name__)
def test_streams_equal_batch(spark, readings, scratch_dir, function):
    out = os.path.join(scratch_dir, "out")

    def start(incoming):
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        return joining.append_stream(keyed_process_stream(stream, function, patience="1 day"), out,
                                     os.path.join(scratch_dir, "checkpoint"))

    deliver(halves_then_lagging(readings), scratch_dir, start)
    expected = batch_rows(function, readings)
    found = normalize(spark.read.parquet(out).select(expected.columns).collect())
    wanted = normalize(expected.collect())
    if isinstance(function, MeanChangelog):
        # Sums of doubles depend on the order in which they are added.
        assert [r[-1] for r in found] == pytest.approx([r[-1] for r in wanted], rel=1e-9)
        found, wanted = ([r[:-1] for r in rows] for rows in (found, wanted))
    assert found == wanted


def test_histogram_stream_equals_batch(spark, readings, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    columns = ["kafka_partition", "kafka_offset", "id", "vc"]

    def start(incoming):
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        counted = running_count_stream(
            stream, ["id", "vc"], ["arrival_ts", "kafka_partition", "kafka_offset"], columns,
            "kafka_partition int, kafka_offset bigint, id string, vc double, count bigint")
        return joining.append_stream(counted, out, os.path.join(scratch_dir, "checkpoint"))

    deliver(halves_then_lagging(readings), scratch_dir, start)
    expected = running.running_histogram(readings)
    assert normalize(spark.read.parquet(out).select(expected.columns).collect()) == normalize(expected.collect())


@pytest.mark.parametrize("job", [windows.distinct_per_window, windows.session_max])
def test_window_streams_equal_batch(spark, readings, scratch_dir, job):
    # Readings made up for this test move the watermark past all windows.
    end = parsing.readings(records(spark, [(0, (1 << 40) + k, 4e9 + k * 1e6, "end,0,1.0") for k in (0, 1)]))
    out = os.path.join(scratch_dir, "out")

    def start(incoming):
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        return joining.append_stream(job(stream.withWatermark("arrival_ts", "1 day")), out,
                                     os.path.join(scratch_dir, "checkpoint"))

    deliver([*halves_then_lagging(readings), end.where("arrival_ts < '2096-10-03'"), end], scratch_dir, start)
    expected = job(readings)
    found = spark.read.parquet(out).where("window_start < '2096-01-01'").select(expected.columns)
    assert normalize(found.collect()) == normalize(expected.collect())


def test_outages_are_reported_while_they_last(spark, scratch_dir):
    # Made-up readings: a is silent from second 0 to 1000 of an hour, b for exactly 5 minutes, then a moment longer.
    rows = [(0, 1, 0, "a,0,1"), (1, 1, 0, "b,0,1"), (1, 2, 300, "b,0,1"), (1, 3, 600.001, "b,0,1"),
            (1, 4, 601, "b,0,1"), (0, 2, 1000, "a,0,1"), (1, 5, 1001, "b,0,1")]
    rows = [(partition, offset, 3600 + second, line) for partition, offset, second, line in rows]
    contacts = parsing.readings(records(spark, rows)).persist()
    table = KeyedTable(os.path.join(scratch_dir, "outages"), Outages.output, {"down_to": "max"})
    seen = []

    def start(incoming):
        seen.append(normalize(table.read(spark).collect()))
        stream = jobs.record_file_stream(spark, incoming, schema=jobs.READING_SCHEMA)
        reports = keyed_process_stream(stream, Outages(), patience="1 second")
        return jobs.start_job(reports, table.apply, os.path.join(scratch_dir, "checkpoint"))

    second = F.unix_micros("arrival_ts") / 1e6 - 3600
    deliver([contacts.where(second < 601), contacts.where(second == 601), contacts.where(second > 601)],
            scratch_dir, start)
    # The stream stopped before the last file: a was still silent then.
    silent = [r for r in seen[1] if r[0] == "a"]
    assert silent == [("a", "1970-01-01T01:00:00", None)]
    expected = outages.silent_stretches(contacts, spark.createDataFrame([], "id string"))
    assert normalize(table.read(spark).collect()) == normalize(expected.collect())
    assert expected.count() == 3


def test_awaited_sensors_without_contact(spark):
    contacts = parsing.readings(records(spark, [(0, 1, 0, "a,0,1"), (0, 2, 301, "a,0,1")]))
    awaited = spark.createDataFrame([("never",), ("never",), (None,), ("a",)], "id string")
    found = normalize(outages.silent_stretches(contacts, awaited).collect())
    assert found == [("a", "1970-01-01T00:00:00", "1970-01-01T00:05:01"), ("never", "1970-01-01T00:00:00", None)]
    assert outages.silent_stretches(contacts.limit(0), awaited).count() == 0


def test_screening_does_not_depend_on_blocks(spark, readings, scratch_dir):
    whole = screening.screen_spikes(readings)
    expected = normalize(whole.collect())
    assert normalize(screening.screen_spikes(readings, chunk_ms=7000, block=11).collect()) == expected
    control_room.store_screened(whole, scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    assert {r["route"]: r["count"] for r in stored.groupBy("route").count().collect()} == {
        "main": sum(not r[-1] for r in expected), "spike": sum(r[-1] for r in expected)}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_halves_the_error_of_the_last_level(spark, tables):
    root = os.path.join(data_root(), tables)
    rows = control_room.level_forecast(spark, root).persist()
    slots = inputs.readings(spark, root).groupBy("id", F.window("event_time", "10 minutes").start.alias("slot_start"))
    now = F.lit(control_room.FORECAST_FROM)
    known = inputs.readings(spark, root).where((F.col("arrival_ts") < now) & (F.col("event_time") < now))
    last = known.groupBy("id").agg(F.max_by("vc", F.struct("ts", "arrival_ts", "kafka_partition", "kafka_offset"))
                                   .alias("last"))
    assert rows.count() == 6 * last.count() and rows.where("vc_forecast IS NULL OR isnan(vc_forecast)").count() == 0
    error = rows.join(slots.agg(F.avg("vc").alias("vc")), ["id", "slot_start"]).join(last, "id").agg(
        F.median(F.abs(F.col("vc_forecast") - F.col("vc"))), F.median(F.abs(F.col("last") - F.col("vc")))).first()
    assert error[0] <= error[1] / 2, error


def test_forecast_of_odd_histories(spark):
    # Made-up levels: one reading, equal levels, huge levels, and a sensor that fell silent long ago.
    now = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [("one", now - 1, 7.0), ("old", now - 10**12, 3.0), ("old", now - 10**12 - 5, 5.0)]
    rows += [("flat", now - k * 600_000, 4.0) for k in range(1, 40)]
    rows += [("huge", now - k * 600_000, 1.7e308 * (-1) ** k) for k in range(1, 40)]
    found = forecast.forecast_levels(spark.createDataFrame(rows, "id string, ts bigint, vc double"), now).collect()
    levels = {i: [r["vc_forecast"] for r in found if r["id"] == i] for i in ("one", "old", "flat", "huge")}
    assert levels["one"] == [7.0] * 6 and levels["old"] == [4.0] * 6 and levels["flat"] == pytest.approx([4.0] * 6)
    assert len(levels["huge"]) == 6 and all(abs(v) <= 1.7e308 for v in levels["huge"])
