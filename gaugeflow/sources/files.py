"""Text files as line tables: bounded reads and watched folders.

Lines come out as ``(path, line_no, line)`` with 1-based line numbers. A file is read
whole (``wholetext``) and split on line breaks, so numbering needs no global order
and files are spread over tasks; a line break is ``\\n``, ``\\r\\n`` or ``\\r``, and a
final line break does not start an extra empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAK = "\\r\\n|\\r|\\n"


def _lines_of(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("value"), "(\\r\\n|\\r|\\n)$", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(text, _BREAK, -1))
    return (files.select(F.col("path"), F.posexplode(parts).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob), bounded."""
    files = spark.read.text(path, wholetext=True).withColumn("path", F.input_file_name())
    return _lines_of(files)


def text_line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files as they land in a watched folder (each file read once)."""
    files = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
             .text(folder, wholetext=True).withColumn("path", F.input_file_name()))
    return _lines_of(files)
