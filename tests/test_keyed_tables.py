"""Compaction of keyed tables: the same rows from fewer files, whatever is written before, after or again."""

from __future__ import annotations

import os

from compare import normalize
from gaugeflow.sinks.table import Batch, KeyedTable

SCHEMA = "id string, begun bigint, newest bigint, total double, peak double"


def test_compaction_changes_no_row(spark, scratch_dir):
    merges = {"begun": "first", "newest": "last", "total": "sum", "peak": "max"}
    plain, compacted = (KeyedTable(os.path.join(scratch_dir, name), SCHEMA, merges) for name in ("plain", "compacted"))
    compacted.compact(spark)
    for number in range(9):
        # Made-up rows of three keys, of which each batch holds two.
        rows = [(f"s{k % 3}", number, number, number + 0.5, float(-number)) for k in (number, number + 1)]
        for table in (plain, compacted):
            table.apply(spark.createDataFrame(rows, SCHEMA), number)
        if number % 3 == 2:
            compacted.compact(spark)
            # A batch that runs again after a restart adds nothing.
            compacted.apply(spark.createDataFrame(rows, SCHEMA), number)
        if number % 4 == 3:
            assert normalize(compacted.read(spark).collect()) == normalize(plain.read(spark).collect())
    expected = normalize(plain.read(spark).collect())
    assert normalize(compacted.read(spark).collect()) == expected and len(expected) == 3


def test_compaction_covers_each_stream_up_to_its_own_batch(spark, scratch_dir):
    table = KeyedTable(os.path.join(scratch_dir, "sums"), "id string, total double", {"total": "sum"})

    def add(stream, number):
        batch = Batch(number)
        batch.stream = stream
        table.apply(spark.createDataFrame([("a", 1.0)], table.schema), batch)

    for stream, number in (("x", 0), ("x", 1), ("x", 2), ("y", 0)):
        add(stream, number)
    table.compact(spark)
    add("y", 1)
    add("z", 0)
    assert table.read(spark).first()["total"] == 6.0
    table.compact(spark)
    assert table.read(spark).first()["total"] == 6.0
