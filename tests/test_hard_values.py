"""Values at the edge of what readings, change records and CSV lines may hold."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.text import csv_fields_exact
from gaugeflow.operators.windows import level_sum
from gaugeflow.sources.parsing import json_object_check, parse_readings

ARRIVAL = datetime.datetime(2026, 5, 4)


def _parsed(spark, value):
    rows = [(0, 0, ARRIVAL, value)]
    records = spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string")
    return parse_readings(records).first()


def test_a_level_beyond_doubles_is_not_valid(spark):
    assert not _parsed(spark, "a,1," + "9" * 400)["valid"]
    assert _parsed(spark, "a,1,1e30")["valid"]


def test_the_least_time_is_valid_without_a_timestamp(spark):
    row = _parsed(spark, "a,-9223372036854775808,1.5")
    assert row["valid"] and row["event_time"] is None


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":[1,{"b":2}]} ', True), ('{"a":1}]', False), ('{"a":1}] junk', False),
    ('{"a":1}],[2', False), ('{"a":1},{"b":2}', False), ("[1]", False), ("null", False), ("", False),
    (None, False)])
def test_only_one_complete_object_passes(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "value string")
    assert frame.select(json_object_check(F.col("value"))[1].alias("ok")).first()["ok"] is valid


def test_a_long_quoted_field_is_read_whole(spark):
    name = "x" * 20_000 + ","
    frame = spark.createDataFrame([(f'a,"{name}",3',)], "value string")
    assert frame.select(csv_fields_exact(F.col("value"), 3).alias("f")).first()["f"] == ["a", name, "3"]


def test_sums_hold_large_and_tiny_levels(spark):
    large = spark.createDataFrame([(1e30,), (1e30,)], "vc double").agg(level_sum().alias("s"))
    tiny = spark.createDataFrame([(4e-10,), (4e-10,)], "vc double").agg(level_sum().alias("s"))
    assert large.first()["s"] == 2e30 and tiny.first()["s"] == 8e-10
