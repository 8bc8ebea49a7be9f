"""Text-line operators: word counts, tokens, running counts, filters and pair splitting.

Lines are split on the single space character: empty tokens at the start and between
spaces are kept as the empty word, trailing empty tokens are dropped, and an empty
line yields one empty word. Words compare exactly (case, accents, Unicode form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import split_fields
from gaugeflow.operators.prefix import prefix_aggregate

LINE_ORDER = ["path", "line_no"]
# Lines per chunk of the ordered scans over text (a hot word is split by line ranges).
DEFAULT_LINES_PER_CHUNK = 256


def tokens(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select("path", "line_no", F.posexplode(split_fields(F.col(col), " ")).alias("pos", "token"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each distinct word over all lines (map-side combined)."""
    return (lines.select(F.explode(split_fields(F.col(col), " ")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _line_chunks(df: DataFrame, lines_per_chunk: int) -> DataFrame:
    return df.withColumn("__blk", F.floor(F.col("line_no") / lines_per_chunk).cast("bigint"))


def running_word_count(lines: DataFrame, col: str = "line",
                       lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK) -> DataFrame:
    """For every word occurrence in ``(path, line_no, pos)`` order, the count of that word so far.

    A frequent word is split into ``(path, block of lines)`` chunks, so its
    occurrences are counted by many tasks and stitched together by a prefix over
    the chunk totals.
    """
    toks = _line_chunks(tokens(lines, col).withColumnRenamed("token", "word"), lines_per_chunk)
    out = prefix_aggregate(toks, ["word"], ["path", "line_no", "pos"], ["path", "__blk"],
                           {"count": ("count", F.lit(1))})
    return out.select("path", "line_no", "pos", "word", "count")


def running_line_count(lines: DataFrame, col: str = "line",
                       lines_per_chunk: int = DEFAULT_LINES_PER_CHUNK) -> DataFrame:
    """For each line in ``(path, line_no)`` order, how often that exact line occurred so far."""
    df = _line_chunks(lines.select("path", "line_no", F.col(col).alias("line")), lines_per_chunk)
    out = prefix_aggregate(df, ["line"], LINE_ORDER, ["path", "__blk"], {"count": ("count", F.lit(1))})
    return out.select("path", "line_no", "line", "count")


def filter_equals(lines: DataFrame, value: str = "flood", col: str = "line") -> DataFrame:
    """Lines exactly equal to ``value`` (a pushed-down equality filter)."""
    return lines.where(F.col(col) == F.lit(value)).select("path", "line_no", col)


def upper_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Full Unicode, locale-independent upper-casing of every line (``ß`` becomes ``SS``)."""
    return lines.select("path", "line_no", F.upper(F.col(col)).alias("upper"))


def word_pairs(records: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split each value on ``-`` into pieces and each piece on ``_`` into two words.

    Returns (pairs ``kafka_partition, kafka_offset, pos, word1, word2``, rejected
    pieces with fewer than two parts). Trailing empty pieces and parts are dropped,
    a leading empty part is kept as ``''`` and extra parts are ignored.
    """
    pieces = records.where(F.col(col).isNotNull()).select(
        "kafka_partition", "kafka_offset", F.posexplode(split_fields(F.col(col), "-")).alias("pos", "piece"))
    parts = pieces.withColumn("__parts", split_fields(F.col("piece"), "_"))
    ok = F.size("__parts") >= 2
    pairs = parts.where(ok).select("kafka_partition", "kafka_offset", F.col("pos").cast("int").alias("pos"),
                                   F.get("__parts", 0).alias("word1"), F.get("__parts", 1).alias("word2"))
    rejects = parts.where(~ok).select("kafka_partition", "kafka_offset", F.col("pos").cast("int").alias("pos"), "piece")
    return pairs, rejects
