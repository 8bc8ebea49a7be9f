"""Jobs joining readings with tags, persons, scores and the sensor dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import joins
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import TAGS_CTE, floor_to, with_readings
from gaugeflow.sources import parsing


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Reading/tag pairs of one sensor in the same 10-second event-time window."""
    return joins.window_join(inputs.readings(spark, root), inputs.tags(spark, root), 10_000)


def interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Reading/tag pairs of one sensor with tag time within 5 s either side (inclusive)."""
    return joins.interval_join(inputs.readings(spark, root), inputs.tags(spark, root), -5000, 5000)


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with their sensor's surveyed reference (``ref_ts``, ``ref_vc``); misses dropped."""
    r = inputs.readings(spark, root).select("kafka_partition", "kafka_offset", "id", "ts", "vc")
    return joins.lookup_join(r, inputs.sensor_dim(spark, root), "id", {"ts": "ref_ts", "vc": "ref_vc"})


def join_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Persons joined with scores on sensor id, with their sensor's row of the dimension.

    The sensor is looked up once per person, not once per pair. ``pt`` is the processing
    time of the row.
    """
    people = parsing.persons(inputs.topic(spark, root, "person_msgs")).drop("arrival_ts")
    marks = parsing.scores(inputs.topic(spark, root, "score_msgs")).drop("arrival_ts")
    dim = inputs.sensor_dim(spark, root).select("id", "vc")
    return (joins.regular_join(joins.lookup_join(people, dim, "id"), marks, "id")
            .select("id", "name", "age", "cout", "score", "vc", F.current_timestamp().alias("pt")))


# Reference SQL (DuckDB) of each job above.
WINDOW_JOIN_SQL = with_readings(f"""
SELECT R.id, make_timestamp({floor_to('R.ts', 10000)} * 1000) AS window_start, R.ts AS reading_ts,
       T.ts AS tag_ts, T.tag, R.vc
FROM R JOIN T ON R.id = T.id AND {floor_to('R.ts', 10000)} = {floor_to('T.ts', 10000)}
""", TAGS_CTE)

INTERVAL_JOIN_SQL = with_readings("""
SELECT R.id, R.ts AS reading_ts, T.ts AS tag_ts, T.tag, R.vc
FROM R JOIN T ON R.id = T.id AND T.ts BETWEEN R.ts - 5000 AND R.ts + 5000
""", TAGS_CTE)

ENRICH_READINGS_SQL = with_readings("""
SELECT R.kafka_partition, R.kafka_offset, R.id, R.ts, R.vc, D.ts AS ref_ts, D.vc AS ref_vc
FROM R JOIN sensor_dim D ON R.id = D.id
""")

# CSV fields with double-quote quoting, as the parsers read them (used by tests).
CSV3 = r"""'^([^,"]*|"(?:[^"]|"")*"),([^,"]*|"(?:[^"]|"")*"),([^,"]*|"(?:[^"]|"")*")$'"""


def _unquote(e: str) -> str:
    return f"""CASE WHEN starts_with({e}, '"') THEN replace({e}[2:-2], '""', '"') ELSE {e} END"""


# Valid person records.
PERSONS_SQL = f"""
SELECT kafka_partition, kafka_offset, arrival_ts, id, name,
       CASE WHEN age_txt = '' THEN NULL ELSE TRY_CAST(age_txt AS BIGINT) END AS age
FROM (SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts,
             {_unquote(f"regexp_extract(value, {CSV3}, 1)")} AS id,
             {_unquote(f"regexp_extract(value, {CSV3}, 2)")} AS name,
             {_unquote(f"regexp_extract(value, {CSV3}, 3)")} AS age_txt
      FROM person_msgs WHERE regexp_full_match(value, {CSV3}))
WHERE age_txt = '' OR (regexp_full_match(age_txt, '[+-]?[0-9]+') AND TRY_CAST(age_txt AS BIGINT) IS NOT NULL)
"""

JOIN_AND_ENRICH_ROWS_SQL = f"""
WITH P2 AS ({PERSONS_SQL}), S AS (
  SELECT {_unquote(f"regexp_extract(value, {CSV3}, 1)")} AS id, {_unquote(f"regexp_extract(value, {CSV3}, 2)")} AS cout,
         {_unquote(f"regexp_extract(value, {CSV3}, 3)")} AS score_txt
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, value FROM score_msgs)
  WHERE regexp_full_match(value, {CSV3})
), S2 AS (
  SELECT id, cout, TRY_CAST(score_txt AS BIGINT) AS score FROM S
  WHERE regexp_full_match(score_txt, '[+-]?[0-9]+') AND TRY_CAST(score_txt AS BIGINT) IS NOT NULL
)
SELECT P2.id, P2.name, P2.age, S2.cout, S2.score, D.vc
FROM P2 JOIN S2 ON P2.id = S2.id JOIN sensor_dim D ON P2.id = D.id
"""
