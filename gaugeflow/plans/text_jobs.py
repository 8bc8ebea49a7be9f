"""Jobs over text lines and small text topics: word counts, tokens, filters, pairs and JSON checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.sql import register_functions
from gaugeflow.operators import quarantine, text
from gaugeflow.plans import inputs


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return text.word_count(inputs.text_lines(spark, root))


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """For every word occurrence in ``(path, line_no, pos)`` order, that word's count so far."""
    return text.running_word_count(inputs.text_lines(spark, root))


def running_line_count(spark: SparkSession, root: str) -> DataFrame:
    """For each line in order, how many equal lines occurred so far."""
    return text.running_line_count(inputs.text_lines(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token with its position."""
    return text.tokens(inputs.text_lines(spark, root))


def filter_word_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines exactly equal to ``flood``."""
    return text.filter_equals(inputs.text_lines(spark, root), "flood")


def uppercase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line upper-cased through the SQL function ``udf_upper``."""
    register_functions(spark)
    inputs.text_lines(spark, root).createOrReplaceTempView("text_lines")
    return spark.sql("SELECT path, line_no, udf_upper(line) AS upper FROM text_lines")


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs from the pairs topic. SQL callers have the table function ``udtf_pairs`` for the same."""
    good, _ = text.word_pairs(inputs.topic(spark, root, "pair_msgs"))
    return good


def word_pair_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Reject output of :func:`word_pairs`: pieces with fewer than two parts."""
    _, bad = text.word_pairs(inputs.topic(spark, root, "pair_msgs"))
    return bad


def json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the mixed topic flagged valid (one strict JSON object) or not."""
    return quarantine.json_quarantine(inputs.topic(spark, root, "mixed_msgs"))


def _words(e: str) -> str:
    s = f"regexp_replace({e}, ' +$', '')"
    return f"CASE WHEN {e} = '' THEN [''] WHEN {s} = '' THEN [] ELSE string_split({s}, ' ') END"


def _pieces(e: str, sep: str) -> str:
    s = f"regexp_replace({e}, '({sep})+$', '')"
    return f"CASE WHEN {e} = '' THEN [''] WHEN {s} = '' THEN [] ELSE string_split({s}, '{sep}') END"


_TOKENS = f"""K AS (
  SELECT path, line_no, unnest(generate_series(0, len(w) - 1)) AS pos, unnest(w) AS word
  FROM (SELECT path, line_no, {_words('line')} AS w FROM text_lines))"""

# Reference SQL (DuckDB) of each job above.
BATCH_WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT word, count(*) AS count FROM K GROUP BY word"

TOKENIZE_LINES_SQL = f"WITH {_TOKENS} SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word AS token FROM K"

STREAMING_WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY path, line_no, pos ROWS UNBOUNDED PRECEDING) AS count
FROM K"""

RUNNING_LINE_COUNT_SQL = """
SELECT path, line_no, line,
       count(*) OVER (PARTITION BY line ORDER BY path, line_no ROWS UNBOUNDED PRECEDING) AS count
FROM text_lines"""

FILTER_WORD_LINES_SQL = "SELECT path, line_no, line FROM text_lines WHERE line = 'flood'"

_PARTS = f"""
  SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos, piece, {_pieces('piece', '_')} AS parts
  FROM (
    SELECT kafka_partition, kafka_offset, unnest(generate_series(0, len(pc) - 1)) AS pos, unnest(pc) AS piece
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, value, {_pieces('value', '-')} AS pc
          FROM pair_msgs WHERE value IS NOT NULL))
"""

WORD_PAIRS_SQL = f"""
SELECT kafka_partition, kafka_offset, pos, parts[1] AS word1, parts[2] AS word2
FROM ({_PARTS}) WHERE len(parts) >= 2"""

WORD_PAIR_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, pos, piece FROM ({_PARTS}) WHERE len(parts) < 2"""
