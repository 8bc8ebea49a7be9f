"""Functions callable by name from SQL.

* ``udf_upper(s)``: full Unicode upper-casing; a SQL function over the built-in
  ``upper``, so it stays inside generated code.
* ``udtf_pairs(s)``: table function for ``LATERAL`` use: splits on ``-`` into pieces
  and each piece on ``_`` into ``(word1, word2)``; pieces with fewer than two parts
  give no row. A SQL table function, so it also runs on the JVM.
* ``udaf_avg(v, w)``: a user-defined mean for ``GROUP BY`` (``w`` is accepted and
  ignored; it is not a weighted mean). Spark SQL has no user-defined aggregate with a
  partial (merge) step outside the JVM, so this is an Arrow-batched pandas aggregate;
  :data:`UDAF_MEAN_SQL` shows how to keep its groups bounded by evaluating it per
  ``(key, 10-minute slice)`` and merging the slices weighted by their row counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from gaugeflow._shipping import ship_package


def _split_sql(expr: str, sep: str) -> str:
    """SQL for splitting on a literal separator, dropping trailing empty pieces."""
    stripped = f"regexp_replace({expr}, '({sep})+$', '')"
    return (f"CASE WHEN {expr} = '' THEN array('') "
            f"WHEN {stripped} = '' THEN CAST(array() AS array<string>) "
            f"ELSE split({stripped}, '{sep}', -1) END")


UPPER_DDL = "CREATE OR REPLACE TEMPORARY FUNCTION udf_upper(s STRING) RETURNS STRING RETURN upper(s)"

PAIRS_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION udtf_pairs(s STRING)
RETURNS TABLE (pos INT, word1 STRING, word2 STRING)
RETURN
  SELECT CAST(pos AS INT) AS pos, parts[0] AS word1, parts[1] AS word2
  FROM (
    SELECT pos, {_split_sql('piece', '_')} AS parts
    FROM (SELECT posexplode({_split_sql('s', '-')}) AS (pos, piece))
  )
  WHERE size(parts) >= 2
"""


def _mean_ignoring_weight(v: pd.Series, w: pd.Series) -> float:
    """Plain mean of ``v``; the weight column is ignored."""
    return float(v.mean()) if len(v) else float("nan")


def register_functions(spark: SparkSession) -> None:
    """Make ``udf_upper``, ``udtf_pairs`` and ``udaf_avg`` callable by name in SQL."""
    ship_package()
    spark.sql(UPPER_DDL)
    spark.sql(PAIRS_DDL)
    spark.udf.register("udaf_avg", pandas_udf(_mean_ignoring_weight, "double"))


# Mean per sensor with the user-defined aggregate: evaluated per (sensor, 10-minute arrival
# slice), so no Python group holds a whole sensor, then merged weighted by row counts.
# (A pandas aggregate cannot share a GROUP BY with built-in aggregates, so the counts
# come from their own aggregate over the same slices.)
UDAF_MEAN_SQL = """
WITH sliced AS (
  SELECT id, vc, floor(unix_micros(arrival_ts) / 600000000) AS slice FROM {view}
),
means AS (SELECT id, slice, udaf_avg(vc, 1) AS m FROM sliced GROUP BY id, slice),
counts AS (SELECT id, slice, count(*) AS n FROM sliced GROUP BY id, slice)
SELECT id, sum(m * n) / sum(n) AS avg
FROM means JOIN counts USING (id, slice)
GROUP BY id
"""
