"""Hand-built boundary cases: exact limits, window edges, interval ends, TTL expiry,
ties, deletes and malformed lines. Expected values are worked out by hand from the
operators' definitions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fixtures import READINGS_31, READINGS_32, at, reading_records, records
from gaugeflow.functions.sql import register_functions
from gaugeflow.operators import (cdc, count_windows, joins, lateness, quarantine, running, text,
                                 thresholds, topk, windows)
from gaugeflow.plans import inputs, late_data, windowing
from gaugeflow.plans.ingesting import running_max_table
from gaugeflow.plans.late_data import late_safe_max_table, late_safe_sum_table
from gaugeflow.sources import parsing


@pytest.fixture(scope="module")
def r31(spark):
    return parsing.readings(reading_records(spark, READINGS_31))


@pytest.fixture(scope="module")
def r32(spark):
    return parsing.readings(reading_records(spark, READINGS_32, clock="seq"))


def by_seq(df, col):
    return [r[col] for r in df.orderBy("kafka_offset").collect()]


def seqs(df):
    return sorted(r.kafka_offset for r in df.collect())


@pytest.mark.parametrize("chunk_ms", [1, 1000, 10**12])
def test_running_max_and_sum(r31, chunk_ms):
    a = r31.where("id = 'a'")
    m = running.running_max(a, chunk_ms)
    assert by_seq(m, "vc") == [12, 30, 30, 30, 30, 35, 35]
    assert set(by_seq(m, "ts")) == {1000}
    assert by_seq(running.running_sum(a, chunk_ms), "vc") == [12, 42, 72, 80, 90, 125, 136]


@pytest.mark.parametrize("chunk_ms", [1, 10**12])
def test_alerts(r31, chunk_ms):
    def alert(df):
        return seqs(df.where("alert"))
    assert alert(running.change_alert(r31, 0.0, chunk_ms)) == [2, 5, 6, 7, 8, 9]
    assert alert(running.change_alert(r31, 10.0, chunk_ms)) == [2, 5, 6, 8, 9]
    assert alert(running.consecutive_high(r31, 10.0, chunk_ms)) == [2, 4, 8, 9]
    # The gap before seq 8 is exactly 5 s, so the remembered reading has expired.
    assert alert(running.consecutive_high_ttl(r31, 10.0, 5000, chunk_ms)) == [2, 4, 9]


def test_dedup_and_routes(r31):
    assert seqs(running.dedup_first(r31)) == [1, 3]
    routes = {r.kafka_offset: r.route for r in running.dedup_with_route(r31).collect()}
    assert [s for s, v in sorted(routes.items()) if v == "first"] == [1, 3]
    split = r31.select("kafka_offset", (F.col("vc") <= 30).alias("at_most"), (F.col("vc") >= 30).alias("at_least"))
    assert seqs(split.where("at_most")) == [1, 2, 3, 4, 5, 7, 9]
    assert seqs(split.where("at_least")) == [2, 4, 6, 8]


@pytest.mark.parametrize("chunk_ms", [1, 1000, 10**12])
def test_running_top3(r31, chunk_ms):
    tops = {r.kafka_offset: r.top for r in topk.running_top_k(r31, 3, chunk_ms).collect()}
    assert tops[4] == [30.0, 30.0, 12.0]
    assert tops[9] == [35.0, 30.0, 30.0]
    assert tops[3] == [5.0]


def test_time_windows(r31):
    w3 = windows.window_max_first_ts(r31, "arrival_ts", "10 seconds")
    got = sorted((r.id, r.window_start, r.vc) for r in w3.collect())
    assert got == [("a", at(0), 30.0), ("a", at(10), 35.0), ("b", at(0), 5.0), ("b", at(10), 40.0)]
    s = windows.session_max(r31, "arrival_ts", "3 seconds")
    got = sorted((r.id, r.window_start, r.window_end, r.vc) for r in s.collect())
    assert got == [("a", at(1), at(7), 30.0), ("a", at(9), at(15), 10.0), ("a", at(17), at(21), 35.0),
                   ("b", at(3), at(6), 5.0), ("b", at(10), at(13), 40.0)]
    w8 = windows.window_reduce(r31.where("id = 'a'"), "arrival_ts", "10 seconds", "max", "min")
    assert sorted((r.ts, r.vc) for r in w8.collect()) == [(9000, 8.0), (18000, 10.0)]
    top = topk.top_frequent_per_window(r31, "vc", "arrival_ts", "10 seconds", "5 seconds", 2)
    first = sorted((r["rank"], r.vc, r["count"]) for r in top.where(F.col("window_start") == at(0)).collect())
    assert first == [(1, 30.0, 2), (2, 5.0, 1)]


@pytest.mark.parametrize("chunk_ms", [1, 10**12])
def test_count_windows(r31, chunk_ms):
    tum = count_windows.count_tumbling_max(r31, 3, chunk_ms)
    assert sorted((r.id, r.block, r.ts, r.vc) for r in tum.collect()) == [("a", 0, 1000, 30.0), ("a", 1, 9000, 35.0)]
    sl = count_windows.count_sliding_max(r31, 6, 3, chunk_ms)
    assert sorted((r.id, r.n, r.vc) for r in sl.collect()) == [("a", 3, 30.0), ("a", 6, 35.0)]


@pytest.mark.parametrize("chunk_ms", [1, 10**12])
def test_lateness_classes_and_tables(r32, chunk_ms):
    c = lateness.classify_lateness(r32, 10_000, 2000, 2000, chunk_ms)
    classes = {r.kafka_offset: r["class"] for r in c.collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "late_update",
                       6: "on_time", 7: "too_late"}
    em = lateness.allowed_lateness_emissions(c).where("id = 'a' AND window_start = timestamp'1970-01-01 00:00:00'")
    assert sorted((r.emission, r.vc) for r in em.collect()) == [(0, 5.0), (1, 21.0)]
    sums = {(r.id, r.stt): r.vc for r in late_safe_sum_table(c).collect()}
    assert sums[("a", "1970-01-01 00:00:00")] == 85.0
    maxes = {(r.id, r.stt): r.vc for r in late_safe_max_table(c).collect()}
    assert maxes[("a", "1970-01-01 00:00:00")] == 64.0
    assert seqs(lateness.too_late_rows(c)) == [7]


def test_joins(spark):
    rec = records(spark, [(0, 1, 5, "1001,5000,7.0")])
    tag_rows = [(0, i, t, f"{sid},{t * 1000},t{t}") for i, (sid, t) in
                enumerate([("1001", 0), ("1001", 9), ("1001", 10), ("1001", 11), ("1002", 5)])]
    r, t = parsing.readings(rec), parsing.tags(records(spark, tag_rows))
    assert sorted(x.tag_ts for x in joins.window_join(r, t, 10_000).collect()) == [0, 9000]
    assert sorted(x.tag_ts for x in joins.interval_join(r, t, -5000, 5000).collect()) == [0, 9000, 10000]


def test_cdc_limits(spark):
    readings = parsing.readings(records(spark, [(0, 1, 1, "k,1000,25"), (0, 3, 3, "k,3000,25"),
                                                (0, 5, 5, "k,5000,40"), (0, 7, 7, "k,7000,30")]))

    def env(op, vc):
        img = None if vc is None else {"id": "k", "vc": vc}
        before = {"id": "k", "vc": 50.0} if op == "d" else None
        return json.dumps({"before": before, "after": None if op == "d" else img,
                           "source": {"ts_ms": 0}, "op": op})
    raw = spark.createDataFrame([(2, at(2), env("r", 20.0)), (4, at(4), env("u", 50.0)), (6, at(6), env("d", None)),
                                 (8, at(8), '{"before":null,"after":{"id":"k"')],
                                "change_seq bigint, captured_at timestamp, payload string")
    chg, bad = parsing.changes(raw)
    assert [r.change_seq for r in bad.collect()] == [8]
    routed = thresholds.cdc_threshold(readings, chg)
    got = [(r.limit, r.route) for r in routed.orderBy("kafka_offset").collect()]
    assert got == [(30.0, "main"), (20.0, "alert"), (50.0, "main"), (30.0, "alert")]
    assert cdc.current_state(chg).count() == 0


def test_keyed_and_global_rules(spark):
    readings = parsing.readings(records(spark, [(0, 1, 1, "k,1000,25"), (0, 2, 3, "k,3000,25"), (1, 3, 3, "j,3000,31")]))
    lim = spark.createDataFrame([("sensor_limits", 2, 0, at(3), "k,20"), ("sensor_limits", 1, 0, at(3), "k, 24 "),
                                 ("sensor_limits", 0, 1, at(1), "k,"), ("global_limit", 0, 0, at(2), " 31 "),
                                 ("global_limit", 0, 1, at(2.5), "x")],
                                "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string")
    keyed = thresholds.keyed_threshold(readings, parsing.sensor_limit_rules(lim))
    # At one instant the higher partition wins: the limit is 20, not 24.
    assert [(r.limit, r.route) for r in keyed.orderBy("kafka_offset").collect()] == [
        (30.0, "main"), (20.0, "alert"), (30.0, "alert")]
    glob = thresholds.global_threshold(readings, parsing.global_limit_rules(lim))
    assert [(r.limit, r.route) for r in glob.orderBy("kafka_offset").collect()] == [
        (30.0, "main"), (31.0, "main"), (31.0, "alert")]


def test_route_and_store_table(r31):
    table = {r.id: (r.ts, r.vc) for r in running_max_table(r31, 30.0).collect()}
    assert table == {"a": (2000, 35.0), "b": (10000, 40.0)}


def test_words_and_pairs(spark):
    lines = spark.createDataFrame([("f", 1, "river levee gauge"), ("f", 2, "weir river gauge"),
                                   ("f", 3, "gauge levee levee"), ("g", 1, "a  b "), ("g", 2, ""), ("g", 3, "  ")],
                                  "path string, line_no bigint, line string")
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert counts == {"levee": 3, "gauge": 3, "river": 2, "weir": 1, "a": 1, "": 2, "b": 1}
    toks = [r.token for r in text.tokens(lines.where("path = 'g' AND line_no = 1")).orderBy("pos").collect()]
    assert toks == ["a", "", "b"]
    running_counts = [r["count"] for r in text.running_word_count(lines, lines_per_chunk=1)
                      .where("word = 'levee'").orderBy("path", "line_no", "pos").collect()]
    assert running_counts == [1, 2, 3]
    pairs_in = records(spark, [(0, 1, 1, "storm_river-storm_levee"), (0, 2, 2, "a_b_c"), (0, 3, 3, "a"),
                               (0, 4, 4, "_x-y_-"), (0, 5, 5, "-p_q")])
    good, bad = text.word_pairs(pairs_in)
    assert sorted((r.kafka_offset, r.pos, r.word1, r.word2) for r in good.collect()) == [
        (1, 0, "storm", "river"), (1, 1, "storm", "levee"), (2, 0, "a", "b"), (4, 0, "", "x"), (5, 1, "p", "q")]
    assert sorted((r.kafka_offset, r.pos) for r in bad.collect()) == [(3, 0), (4, 1), (5, 0)]
    register_functions(spark)
    pairs_in.createOrReplaceTempView("pairs_fixture")
    via_sql = spark.sql("SELECT r.kafka_offset, p.pos, p.word1, p.word2 FROM pairs_fixture r, "
                        "LATERAL udtf_pairs(r.value) p")
    assert sorted(tuple(r) for r in via_sql.collect()) == sorted((r.kafka_offset, r.pos, r.word1, r.word2)
                                                                 for r in good.collect())


def test_malformed_readings_and_json(spark):
    # Deliberately malformed lines, made up for the test.
    rec = records(spark, [(0, 1, 1, "a,1,2,extra"), (0, 2, 1, "a,x,2"), (0, 3, 1, "a,1"), (0, 4, 1, '"a,b",1,2'),
                          (0, 5, 1, "a,1,NaN"), (0, 6, 1, "a ,+7, 3.5 "), (0, 7, 1, None), (0, 8, 1, "a,1.0,2"),
                          (0, 9, 1, "a,99999999999999999999,2")])
    good, bad = parsing.split_valid(parsing.parse_readings(rec), parsing.READING_COLUMNS)
    assert sorted((r.kafka_offset, r.id, r.ts, r.vc) for r in good.collect()) == [(1, "a", 1, 2.0), (6, "a ", 7, 3.5)]
    assert sorted(r.kafka_offset for r in bad.collect()) == [2, 3, 4, 5, 7, 8, 9]
    js = records(spark, [(0, i, 1, v) for i, v in enumerate(
        ['{"a":1}', "[1]", "3", "{a:1}", "", None, ' {"a":{"b":[1,2]}} ', '{"a":1} x', '{"a":1,"a":2}', '"s"', "null"])])
    flags = {r.kafka_offset: r.valid for r in quarantine.json_quarantine(js).collect()}
    assert [k for k, v in sorted(flags.items()) if v] == [0, 6]


def test_udf_upper_and_udaf(spark, r31):
    register_functions(spark)
    assert spark.sql("SELECT udf_upper('größe') AS u").first().u == "GRÖSSE"
    r31.createOrReplaceTempView("fixture_readings")
    means = {r.id: r.m for r in spark.sql(
        "SELECT id, udaf_avg(vc, 5) AS m FROM fixture_readings GROUP BY id").collect()}
    assert means == {"a": pytest.approx(136 / 7), "b": pytest.approx(22.5)}


def test_keyed_process_timers(spark):
    from gaugeflow.operators import process
    r = parsing.readings(records(spark, [(0, 1, 0, "a,0,1.0"), (0, 2, 1, "a,1000,1.0"), (0, 3, 10, "a,10000,1.0")]))
    out = process.counts_and_silences(r, 5000)
    got = sorted((r.at_us, r.kind, r["count"]) for r in out.withColumn("at_us", F.unix_micros("at")).collect())
    # The timer set by the first reading is superseded by the second; the others fire.
    assert got == [(0, "reading", 1), (1_000_000, "reading", 2), (6_000_000, "timer", 2),
                   (10_000_000, "reading", 3), (15_000_000, "timer", 3)]


def test_idle_window_close_deadline(spark):
    rows = [(0, 1, 1, "a,1000,1.0"), (0, 2, 50, "a,5000,2.0"), (0, 3, 100, "a,100000,4.0")]
    c = lateness.classify_lateness(parsing.readings(records(spark, rows)), 10_000, 2000, 0, 1000)
    out = lateness.idle_window_close(c, 2000, 32_000)
    got = sorted((r.window_start, r.emission, r.fire_ts, r.fired_by, r.vc) for r in out.collect())
    assert got == [(at(0), 0, at(41.999), "deadline", 1.0), (at(0), 1, at(50), "deadline", 3.0),
                   (at(100), 0, at(141.999), "deadline", 4.0)]


def test_approximate_distinct_sensors_are_close(small_root, spark):
    exact = windowing.distinct_sensors_per_minute(spark, small_root)
    near = windowing.window_distinct_approx(spark, small_root)
    rows = exact.join(near, ["window_start", "window_end"], "full").collect()
    assert rows and all(abs(r.n_approx - r.n) <= 0.05 * r.n for r in rows)


def test_pairs_of_one_sensor_are_dealt_over_tasks(spark):
    left = spark.range(400).select(F.when(F.col("id") < 390, "hub").alias("id"), (F.col("id") % 390).alias("a"))
    right = spark.range(300).select(F.lit("hub").alias("id"), F.col("id").alias("b"))
    pairs = joins.regular_join(left, right, "id", block_rows=50)
    assert pairs.columns == ["id", "a", "b"]
    assert pairs.count() == pairs.distinct().count() == 390 * 300
    tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 4 and max(tasks) < 390 * 300 / 2


@pytest.mark.parametrize("chunk_ms", [1, 1000, 4000, 10**12])
def test_sessions_go_on_across_chunks(spark, r31, chunk_ms):
    # A sensor made up for this test: readings every 3 s over a minute, then one 3.001 s later.
    steady = [(0, k, 3.0 * k, f"c,{k},{k}.0") for k in range(20)] + [(0, 20, 60.001, "c,20,1.0")]
    readings = r31.unionByName(parsing.readings(records(spark, steady)))
    dealt = windows.session_max(readings, tasks=5, chunk_ms=chunk_ms)
    assert dealt.rdd.getNumPartitions() == 5
    assert sorted(dealt.collect()) == sorted(windows.session_max(readings).collect())
    assert [(r.ts, r.vc) for r in dealt.where("id = 'c'").orderBy("window_start").collect()] == [(0, 19), (20, 1)]


def test_sliding_windows_are_dealt_over_tasks_by_number_of_readings(spark, small_root, r31):
    dealt = windows.window_max_first_ts(r31, "arrival_ts", "6 seconds", "3 seconds", tasks=5)
    assert dealt.rdd.getNumPartitions() == 5
    assert sorted(dealt.collect()) == sorted(
        windows.window_max_first_ts(r31, "arrival_ts", "6 seconds", "3 seconds").collect())
    n = spark.read.parquet(f"{small_root}/reading_msgs.parquet").count()
    assert inputs.reading_tasks(spark, small_root, rows=100) == -(-n // 100)
    assert inputs.reading_tasks(spark, small_root) == spark.sparkContext.defaultParallelism


def test_idle_windows_read_the_readings_three_times_at_most(spark, small_root):
    plan = late_data.idle_window_close(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan parquet") <= 3


def test_idle_windows_with_copies_and_late_readings(spark):
    # Made-up readings: the window of second 0 closes at its deadline, that of second 50 by the watermark.
    rows = [(0, 1, 1, "a,1000,1.0"), (0, 1, 1, "a,1000,1.0"), (0, 2, 43, "b,2000,2.0"), (0, 3, 51, "a,51000,3.0"),
            (0, 4, 52, "a,1500,8.0"), (0, 5, 63, "b,62000,4.0"), (0, 6, 64, "a,52000,5.0")]
    copies = parsing.valid_readings(records(spark, rows))
    c = lateness.classify_lateness(parsing.readings(records(spark, rows)), 10_000, 2000, 0, copies=copies)
    for source in (None, lateness.with_windows(copies)):
        out = lateness.idle_window_close(c, copies=source).collect()
        assert sorted((r.id, r.window_start, r.emission, r.fire_ts, r.fired_by, r.vc) for r in out) == [
            ("a", at(0), 0, at(41.999), "deadline", 1.0), ("a", at(50), 0, at(63), "watermark", 3.0),
            ("b", at(0), 0, at(43), "deadline", 2.0), ("b", at(60), 0, at(101.999), "deadline", 4.0)]
