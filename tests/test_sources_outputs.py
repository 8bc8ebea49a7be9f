"""Text files read as numbered lines, labelled outputs and SQL results as typed rows."""

from __future__ import annotations

import os

from gaugeflow.operators import text
from gaugeflow.sinks.outputs import labelled_output, table_to_stream
from gaugeflow.sources.files import read_text_lines, text_line_stream


def test_read_text_lines_and_count_words(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    # Made-up field notes for the test.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("river levee gauge\r\nweir river gauge\n\ngauge levee levee\n")
    with open(os.path.join(folder, "b.txt"), "w", newline="") as fh:
        fh.write("levee")
    lines = read_text_lines(spark, folder)
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
    assert got == [("a.txt", 1, "river levee gauge"), ("a.txt", 2, "weir river gauge"), ("a.txt", 3, ""),
                   ("a.txt", 4, "gauge levee levee"), ("b.txt", 1, "levee")]
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert counts == {"river": 2, "levee": 4, "gauge": 3, "weir": 1, "": 1}
    stream = text_line_stream(spark, folder)
    q = (stream.writeStream.format("memory").queryName("line_stream_test")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM line_stream_test").first().n == 5


def test_labelled_output_and_typed_sql(spark):
    df = spark.createDataFrame([("a", 1.0)], "id string, vc double")
    assert labelled_output(df, "alerts").first().label == "alerts"
    df.createOrReplaceTempView("typed_sql_test")
    out = table_to_stream(spark, "SELECT id, vc FROM typed_sql_test", "id string, vc double")
    assert out.schema.simpleString() == "struct<id:string,vc:double>"
