"""Properties: results do not depend on chunking or partitioning, and the text and JSON
rules agree with plain-Python statements of them."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import _close, normalize
from conftest import data_root
from gaugeflow.functions.text import split_fields
from gaugeflow.operators import lateness, quarantine, running, text, topk
from gaugeflow.plans import inputs


def _rows(df):
    return normalize(df.collect())


@pytest.fixture(scope="module")
def readings(spark):
    return inputs.readings(spark, os.path.join(data_root(), "odd")).persist()


@pytest.mark.parametrize("op", ["running_max", "running_avg", "running_histogram", "change_alert"])
def test_chunk_width_does_not_change_results(readings, op):
    fn = getattr(running, op)
    base = _rows(fn(readings, chunk_ms=10**13))
    for other in (fn(readings, chunk_ms=500), fn(readings.repartition(3), chunk_ms=60_000)):
        # Levels are doubles, whose sums depend on their order in the last digits.
        for a, b in zip(_rows(other), base, strict=True):
            assert all(map(_close, a, b))


def test_top3_chunking(readings):
    small = readings.where(F.col("id").isin("wls-hub-0001", "wls-000-00001"))
    assert _rows(topk.running_top_k(small, 3, 200)) == _rows(topk.running_top_k(small, 3, 10**13))


def test_watermark_chunking(readings):
    a = lateness.classify_lateness(readings, chunk_ms=50).select("kafka_partition", "kafka_offset", "M", "class")
    b = lateness.classify_lateness(readings, chunk_ms=10**13).select("kafka_partition", "kafka_offset", "M", "class")
    assert _rows(a) == _rows(b)


def test_split_outputs_cover_input(readings):
    routed = running.dedup_with_route(readings)
    assert routed.count() == readings.count()
    assert routed.where("route = 'first'").count() == readings.select("id").distinct().count()


def _java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab -_\t", max_size=12), min_size=1, max_size=20))
def test_split_fields_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.w) for r in df.select("i", split_fields(F.col("s"), " ").alias("w")).collect()}
    assert got == {i: _java_split(s, " ") for i, s in enumerate(lines)}


def _strict_object(s):
    if s is None:
        return False

    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)
    try:
        return isinstance(json.loads(s, object_pairs_hook=no_dups, parse_constant=no_constants), dict)
    except (ValueError, RecursionError):
        return False


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_json_quarantine_matches_python_parser(spark, dataset):
    recs = inputs.topic(spark, os.path.join(data_root(), dataset), "mixed_msgs")
    got = {(r.kafka_partition, r.kafka_offset): r.valid for r in quarantine.json_quarantine(recs).collect()}
    exp = {(r.kafka_partition, r.kafka_offset): _strict_object(r.value) for r in recs.collect()}
    assert got == exp


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_upper_matches_full_case_mapping(spark, dataset):
    lines = inputs.text_lines(spark, os.path.join(data_root(), dataset))
    got = {(r.path, r.line_no): r.upper for r in text.upper_lines(lines).collect()}
    exp = {(r.path, r.line_no): r.line.upper() for r in lines.collect()}
    assert got == exp
    assert all(v == v.upper() for v in got.values())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab \t"\\\';N|', max_size=8), min_size=1, max_size=15))
@example(["\\N", "", '"q"', " s ", "a\tb"])
def test_delimited_lines_round_trip(spark, ids):
    from gaugeflow.plans.ingesting import READING_SCHEMA
    from gaugeflow.sinks import formats
    rows = [(i % 3, i, s, 1000 + i, i / 10) for i, s in enumerate(ids)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    back = formats.from_delimited(formats.to_delimited(df, df.columns), READING_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
