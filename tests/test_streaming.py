"""Streams equal batch, restarts neither lose nor repeat records, and replayed batches
change no table."""

from __future__ import annotations

import glob
import os

import pytest
from compare import normalize
from conftest import data_root
from fixtures import records
from gaugeflow.operators import text
from gaugeflow.operators import cdc, thresholds
from gaugeflow.plans import ingesting, inputs, late_data, windowing
from gaugeflow.sinks.table import KeyedTable, append_batch, read_table
from gaugeflow.sources import parsing
from gaugeflow.streaming import jobs, stateful


def _write_slices(df, folder, n, order):
    """Write ``df`` as ``n`` parquet files in ``order`` (file names sort in that order)."""
    os.makedirs(folder, exist_ok=True)
    rows = df.orderBy(*order).collect()
    step = (len(rows) + n - 1) // n
    for i in range(n):
        part = rows[i * step:(i + 1) * step]
        if part:
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"slice-{i:03d}"))
    return sorted(glob.glob(os.path.join(folder, "slice-*")))


@pytest.fixture(scope="module")
def raw_readings(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "reading_msgs.parquet"))


def test_running_word_count_stream_equals_batch(spark, scratch_dir):
    lines = inputs.text_lines(spark, os.path.join(data_root(), "sf0.001"))
    src = os.path.join(scratch_dir, "lines")
    _write_slices(lines, src, 4, ["path", "line_no"])
    files = os.path.join(scratch_dir, "flat")
    os.makedirs(files)
    for i, p in enumerate(sorted(glob.glob(os.path.join(src, "slice-*")))):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            os.link(f, os.path.join(files, f"{i:03d}.parquet"))
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(files)
    toks = text.tokens(stream).withColumnRenamed("token", "word")
    counted = stateful.running_count_stream(
        toks, "word", ["path", "line_no", "pos"], ["path", "line_no", "pos", "word"],
        "path string, line_no bigint, pos int, word string, count bigint")
    q = (counted.writeStream.format("memory").queryName("word_counts_stream").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT path, line_no, pos, word, count FROM word_counts_stream")
    assert normalize(got.collect()) == normalize(text.running_word_count(lines).collect())


def _land_in_order(df, scratch_dir, name, n, order):
    staged = os.path.join(scratch_dir, name + "-staged")
    src = os.path.join(scratch_dir, name)
    os.makedirs(src)
    for i, p in enumerate(_write_slices(df, staged, n, order)):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            os.link(f, os.path.join(src, f"{i:03d}.parquet"))
    return src


def test_running_values_stream_equals_batch(spark, raw_readings, scratch_dir):
    from gaugeflow.operators import running
    src = _land_in_order(raw_readings.distinct(), scratch_dir, "runvals", 4, ["arrival_ts", "kafka_partition", "kafka_offset"])
    stream = parsing.valid_readings(jobs.record_file_stream(spark, src))
    out = stateful.running_values_stream(
        stream, "id", ["arrival_ts", "kafka_partition", "kafka_offset"],
        {"max_vc": ("max", "vc"), "first_ts": ("first", "ts"), "sum_vc": ("sum", "vc"), "n": ("count", "vc")},
        ["kafka_partition", "kafka_offset", "id"],
        "kafka_partition int, kafka_offset bigint, id string, max_vc double, first_ts double, sum_vc double, n double")
    q = (out.writeStream.format("memory").queryName("running_values_stream").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.kafka_partition, r.kafka_offset): r for r in spark.sql("SELECT * FROM running_values_stream").collect()}
    readings = parsing.readings(raw_readings)
    maxes = {(r.kafka_partition, r.kafka_offset): (r.ts, r.vc) for r in running.running_max(readings).collect()}
    sums = {(r.kafka_partition, r.kafka_offset): r.vc for r in running.running_sum(readings).collect()}
    assert set(got) == set(maxes)
    for k, r in got.items():
        assert (r.first_ts, r.max_vc) == (float(maxes[k][0]), maxes[k][1])
        assert abs(r.sum_vc - sums[k]) < 1e-6


def test_dedup_route_stream_equals_batch(spark, raw_readings, scratch_dir):
    from gaugeflow.operators import running
    src = _land_in_order(raw_readings.distinct(), scratch_dir, "dedup", 4, ["arrival_ts", "kafka_partition", "kafka_offset"])
    stream = parsing.valid_readings(jobs.record_file_stream(spark, src))
    q = (stateful.dedup_route_stream(stream).writeStream.format("memory").queryName("dedup_route_stream")
         .outputMode("append").option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT kafka_partition, kafka_offset, id, ts, vc, route FROM dedup_route_stream")
    expected = running.dedup_with_route(parsing.readings(raw_readings))
    assert normalize(got.collect()) == normalize(expected.collect())


@pytest.fixture(scope="module")
def ingested(spark, raw_readings, tmp_path_factory):
    """Tables of a readings topic of which one partition comes last, hours behind the others.

    The ingest stops and starts again in between, and one file of records is delivered twice.
    """
    folder = str(tmp_path_factory.mktemp("ingested"))
    incoming, out, bad, ckpt = (os.path.join(folder, d) for d in ("incoming", "readings", "bad", "ckpt"))
    os.makedirs(incoming)
    lagging = raw_readings.agg({"kafka_partition": "max"}).first()[0]
    parts = [raw_readings.where(f"kafka_partition < {lagging} AND kafka_offset % 2 = {k}") for k in (0, 1)]
    parts += [parts[0], raw_readings.where(f"kafka_partition = {lagging}")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
        for f in glob.glob(os.path.join(folder, f"part-{i}", "*.parquet")):
            os.link(f, os.path.join(incoming, f"{i}.parquet"))
        if i != 1:
            jobs.ingest_readings(jobs.record_file_stream(spark, incoming), out, bad, ckpt).awaitTermination()
    return out, bad


def test_ingest_keeps_every_record_once(spark, raw_readings, small_root, ingested):
    out, bad = ingested
    got = spark.read.parquet(out).select(*parsing.READING_COLUMNS)
    assert normalize(got.collect()) == normalize(parsing.readings(raw_readings).collect())
    rejects = ingesting.ingest_quarantine(spark, small_root)
    assert normalize(spark.read.parquet(bad).select(rejects.columns).collect()) == normalize(rejects.collect())


def test_jobs_on_the_readings_table_count_a_lagging_partition(spark, small_root, ingested, scratch_dir):
    def path(name):
        return os.path.join(scratch_dir, name)

    def stream():
        return jobs.readings_stream(spark, ingested[0])

    def same(got, expected):
        got, expected = got.select(expected.columns), expected.collect()
        for a, b in zip(normalize(got.collect()), normalize(expected), strict=True):
            assert a == pytest.approx(b)

    low, maxima = path("low"), jobs.maxima_table(path("maxima"))
    jobs.route_and_store(stream(), low, maxima, path("c1")).awaitTermination()
    same(jobs.stored_maxima(maxima, spark), ingesting.route_and_store(spark, small_root))
    assert spark.read.parquet(low).count() == inputs.readings(spark, small_root).where("vc < 30").count()

    followups = jobs.followup_table(path("followups"))
    jobs.schedule_followups(stream(), followups, path("c2")).awaitTermination()
    same(followups.read(spark), ingesting.delayed_followup(spark, small_root))

    found = jobs.window_table(path("windows"))
    jobs.window_max_to_table(stream(), found, path("c3")).awaitTermination()
    same(found.read(spark), windowing.window_max_to_table(spark, small_root))

    for merge, batch in (("sum", late_data.late_safe_window_sum), ("max", late_data.late_safe_window_max)):
        table = jobs.late_safe_table(path(merge), merge)
        jobs.late_safe_windows(stream(), table, path("c-" + merge)).awaitTermination()
        same(table.read(spark), batch(spark, small_root))

    jobs.warehouse_load(stream(), path("warehouse"), path("c4")).awaitTermination()
    same(jobs.read_warehouse(spark, path("warehouse")), ingesting.warehouse_load(spark, small_root))


def test_monitor_writes_each_reading_to_one_output(spark, small_root, ingested, scratch_dir):
    alerts, topic, ckpt = (os.path.join(scratch_dir, d) for d in ("alerts", "topic", "ckpt"))

    def route(batch):
        rules = parsing.sensor_limit_rules(inputs.limit_records(batch.sparkSession, small_root))
        return thresholds.keyed_threshold(batch, rules)

    for _ in range(2):
        jobs.route_outputs(jobs.readings_stream(spark, ingested[0]), route, "alert", alerts, topic,
                           ckpt).awaitTermination()
    expected = route(inputs.readings(spark, small_root))
    got = spark.read.parquet(alerts).select(expected.columns)
    assert normalize(got.collect()) == normalize(expected.where("route = 'alert'").collect())
    assert spark.read.parquet(topic).count() == expected.where("route = 'main'").count()


def test_window_topic_publishes_sums_once(spark, scratch_dir):
    # Made-up readings: the second file's first one belongs to a window still open, its last is too late.
    files = [[(0, 1, 1, "k,1000,1"), (0, 2, 2, "k,9000,2")], [(0, 3, 3, "k,3000,10")], [(0, 4, 4, "k,30000,5")],
             [(0, 5, 5, "k,4000,100"), (0, 6, 6, "k,60000,7")]]
    table = os.path.join(scratch_dir, "readings")
    topic, ckpt = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ckpt")
    for i, rows in enumerate(files):
        append_batch(parsing.readings(records(spark, rows)), table, i)
        jobs.event_time_window_to_topic(jobs.readings_stream(spark, table), topic, ckpt).awaitTermination()
    sums = spark.read.parquet(topic).selectExpr("get_json_object(value, '$.vc') AS vc").collect()
    assert sorted(float(r.vc) for r in sums) == [5.0, 13.0]


def test_replayed_batches_change_no_table(spark, scratch_dir):
    rows = [spark.createDataFrame(x, "id string, vc double") for x in (
        [("a", 1.0), ("b", 2.0)], [("a", 4.0), ("c", 8.0)], [("a", 3.0)])]
    for merge, a in (("sum", 8.0), ("max", 4.0), ("last", 3.0), ("first", 1.0)):
        table = KeyedTable(os.path.join(scratch_dir, merge), "id string, vc double", {"vc": merge})
        assert table.read(spark).count() == 0
        for batch_id in (0, 0, 1, 2, 2):
            table.apply(rows[batch_id], batch_id)
        # A batch without its marker of success, and an attempt that was cut short.
        os.remove(os.path.join(table.path, "stream=none", "batch=2", "_SUCCESS"))
        rows[2].write.parquet(os.path.join(table.path, "_attempts", "unfinished"))
        table.apply(rows[2], 2)
        assert {r.id: r.vc for r in table.read(spark).collect()} == {"a": a, "b": 2.0, "c": 8.0}
    assert read_table(spark, table.path, table.schema).count() == 5


def test_warehouse_keeps_line_breaks(spark, scratch_dir):
    # Made-up ids with characters that end a line or look like an escape.
    ids = ["a\nb", "c\r\nd", "%0A", "%250A", "", '"x"\t']
    rows = spark.createDataFrame([(0, i, x, i, 1.5) for i, x in enumerate(ids)], jobs.WAREHOUSE_SCHEMA)
    append_batch(rows, os.path.join(scratch_dir, "rows"), 0)
    stream = spark.readStream.schema(rows.schema).parquet(os.path.join(scratch_dir, "rows"))
    jobs.warehouse_load(stream, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")).awaitTermination()
    got = jobs.read_warehouse(spark, os.path.join(scratch_dir, "table"))
    assert [r.id for r in got.orderBy("kafka_offset").collect()] == ids


def test_cdc_limit_table_stream(spark, scratch_dir):
    changes = spark.read.parquet(os.path.join(data_root(), "sf0.01", "limit_changes.parquet"))
    src = _land_in_order(changes, scratch_dir, "chg", 3, ["change_seq"])
    table = jobs.limit_table(os.path.join(scratch_dir, "limits"))
    stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.cdc_limit_table(stream, table, os.path.join(scratch_dir, "rejects"),
                         os.path.join(scratch_dir, "ckpt")).awaitTermination()
    chg, _ = parsing.changes(changes)
    assert normalize(jobs.live_limits(table, spark).collect()) == normalize(cdc.current_state(chg).collect())


def test_lookup_reads_the_dimension_anew(spark, scratch_dir):
    src = os.path.join(scratch_dir, "recs")
    for i in range(2):
        records(spark, [(0, i, i, f"k,{i},3.0"), (0, i + 5, i, "x,2000,4.0")]).coalesce(1).write.mode("append").parquet(src)
    versions = iter([1.5, 2.5])

    def load(session):
        return session.createDataFrame([("k", next(versions))], "id string, ref_vc double")

    out = os.path.join(scratch_dir, "enriched")
    jobs.refreshing_lookup(parsing.valid_readings(jobs.record_file_stream(spark, src)), load, "id", out,
                           os.path.join(scratch_dir, "ckpt"), refresh_seconds=0).awaitTermination()
    assert sorted(r.ref_vc for r in spark.read.parquet(out).collect()) == [1.5, 2.5]
