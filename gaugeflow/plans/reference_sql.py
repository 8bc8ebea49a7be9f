"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module keeps the SQL stating what its query returns beside the query. The
SQL runs on DuckDB over views named after the raw tables; these fragments parse the
topics the same way the jobs do, independently of Spark.
"""

# Distinct, valid readings R (see gaugeflow.sources.parsing.parse_readings).
READINGS_CTE = r"""
R AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, id, ts, vc,
         CASE WHEN abs(ts) < 9000000000000000 THEN make_timestamp(ts * 1000) END AS event_time
  FROM (
    SELECT kafka_partition, kafka_offset, arrival_ts, p[1] AS id,
           CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(regexp_replace(p[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(p[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END AS vc
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, value, string_split(value, ',') AS p
          FROM reading_msgs WHERE value IS NOT NULL)
    WHERE len(p) >= 3
  )
  WHERE ts IS NOT NULL AND vc IS NOT NULL AND isfinite(vc)
)
"""

# Distinct, valid tag events.
TAGS_CTE = r"""
T AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, p[1] AS id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
         p[3] AS tag
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, value, string_split(value, ',') AS p
        FROM tag_msgs WHERE value IS NOT NULL)
  WHERE len(p) >= 3 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
)
"""

# Arrival order of a row of R.
ARRIVAL = "arrival_ts, kafka_partition, kafka_offset"


def with_readings(body: str, *extra_ctes: str) -> str:
    """A full statement: ``WITH R AS (...) [, more CTEs] <body>``."""
    ctes = ",\n".join([READINGS_CTE.strip()] + [c.strip() for c in extra_ctes])
    return f"WITH {ctes}\n{body}"


def floor_to(expr: str, width: int) -> str:
    """Floor of an integer expression to a multiple of ``width`` (correct for negatives)."""
    return f"({expr} - ((({expr}) % {width}) + {width}) % {width})"
