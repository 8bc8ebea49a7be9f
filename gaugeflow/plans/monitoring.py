"""Threshold monitors fed by control topics or a database change log, and the limit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import cdc, thresholds
from gaugeflow.plans import inputs
from gaugeflow.plans.reference_sql import ARRIVAL, TAGS_CTE, with_readings
from gaugeflow.sources import parsing
from gaugeflow.sources.topics import ARRIVAL_ORDER, load_table


def broadcast_threshold_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Readings routed by their sensor's limit from the ``sensor_limits`` control topic (default 30)."""
    rules = parsing.sensor_limit_rules(inputs.limit_records(spark, root))
    return thresholds.keyed_threshold(inputs.readings(spark, root), rules)


def global_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings routed by the one limit from the ``global_limit`` control topic (default 30)."""
    rules = parsing.global_limit_rules(inputs.limit_records(spark, root))
    return thresholds.global_threshold(inputs.readings(spark, root), rules)


def cdc_threshold_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Readings routed by their sensor's limit from the change log; deletes restore 30."""
    chg, _ = inputs.changes(spark, root)
    return thresholds.cdc_threshold(inputs.readings(spark, root), chg)


def cdc_limit_table(spark: SparkSession, root: str) -> DataFrame:
    """The current sensor-limit table rebuilt from snapshot and changes."""
    chg, _ = inputs.changes(spark, root)
    return cdc.current_state(chg)


def limit_history(spark: SparkSession, root: str) -> DataFrame:
    """When each sensor limit was in force, to audit past alerts."""
    chg, _ = inputs.changes(spark, root)
    return cdc.validity_periods(chg)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's successive alerts merged into incidents with start, end, length and peak."""
    chg, _ = inputs.changes(spark, root)
    return thresholds.alert_incidents(thresholds.cdc_threshold(inputs.readings(spark, root), chg, keep_arrival=True))


def sensor_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's latest level, limit, alarm state, last tag, last contact and survey.

    All sources are united and reduced in one aggregate per sensor. Copies of a record
    cannot change a latest value, so topics need no dedup first.
    """
    tags, _ = parsing.split_valid(parsing.parse_tags(load_table(spark, root, "tag_msgs")), parsing.TAG_COLUMNS)
    order = F.struct("ts", *ARRIVAL_ORDER)
    rows = (inputs.readings_with_copies(spark, root)
            .select("id", "arrival_ts", F.struct(order.alias("at"), "vc").alias("reading"))
            .unionByName(tags.select("id", "arrival_ts", F.struct(order.alias("at"), "tag").alias("tag_event")), True)
            .unionByName(inputs.sensor_dim(spark, root).select(
                "id", F.lit(True).alias("surveyed"), F.col("vc").alias("ref_vc")), True)
            .unionByName(cdc_limit_table(spark, root).select("id", F.col("vc").alias("limit")), True))
    last = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        *(F.max(c).alias(c) for c in ("reading", "tag_event", "arrival_ts", "surveyed", "ref_vc", "limit")))
    limit = F.coalesce("limit", F.lit(thresholds.DEFAULT_LIMIT))
    return last.where("arrival_ts IS NOT NULL OR surveyed").select(
        "id", F.col("reading.at.ts").alias("last_ts"), F.col("reading.vc").alias("last_vc"), limit.alias("limit"),
        (F.col("reading.vc") >= limit).alias("in_alarm"), F.col("tag_event.at.ts").alias("last_tag_ts"),
        F.col("tag_event.tag").alias("last_tag"), F.col("arrival_ts").alias("last_seen"),
        F.coalesce("surveyed", F.lit(False)).alias("surveyed"), "ref_vc")


def parse_limit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed change rows of the limit change log (unparsable payloads go to the reject output)."""
    chg, _ = inputs.changes(spark, root)
    return chg


def limit_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject output of :func:`parse_limit_changes`."""
    _, bad = inputs.changes(spark, root)
    return bad.select("change_seq", "captured_at", "payload")


_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TRIM = r"regexp_replace({e}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"


def _num(e: str) -> str:
    t = _TRIM.format(e=e)
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END"


_RULES = f"""U AS (
  SELECT arrival_ts, kafka_partition, kafka_offset, p[1] AS id, {_num('p[2]')} AS threshold
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, value, string_split(value, ',') AS p
        FROM limit_msgs WHERE topic = 'sensor_limits' AND value IS NOT NULL)
  WHERE len(p) >= 2)"""

_GRULES = f"""G AS (
  SELECT arrival_ts, kafka_partition, kafka_offset, {_num('value')} AS threshold
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, value
        FROM limit_msgs WHERE topic = 'global_limit' AND value IS NOT NULL))"""

_CHANGES = """CH AS (
  SELECT change_seq, captured_at, op,
         CASE WHEN op = 'd' THEN json_extract_string(payload, '$.before.id') ELSE json_extract_string(payload, '$.after.id') END AS id,
         TRY_CAST(json_extract_string(payload, '$.before.vc') AS DOUBLE) AS before_vc,
         TRY_CAST(json_extract_string(payload, '$.after.vc') AS DOUBLE) AS after_vc,
         TRY_CAST(json_extract_string(payload, '$.source.ts_ms') AS BIGINT) AS source_ms
  FROM (SELECT *, json_extract_string(payload, '$.op') AS op
        FROM (SELECT DISTINCT change_seq, captured_at, payload FROM limit_changes)
        WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
  WHERE op IN ('r', 'c', 'u', 'd'))"""

# Reference SQL (DuckDB) of each job above.
BROADCAST_THRESHOLD_MONITOR_SQL = with_readings("""
SELECT kafka_partition, kafka_offset, id, ts, vc, lim AS "limit",
       CASE WHEN vc >= lim THEN 'alert' ELSE 'main' END AS route
FROM (SELECT R.*, coalesce((SELECT arg_max(U.threshold, (U.arrival_ts, U.kafka_partition, U.kafka_offset))
                            FROM U WHERE U.threshold IS NOT NULL AND isfinite(U.threshold)
                              AND U.id = R.id AND U.arrival_ts <= R.arrival_ts), 30.0) AS lim
      FROM R)
""", _RULES)

GLOBAL_THRESHOLD_ALERTS_SQL = with_readings("""
SELECT kafka_partition, kafka_offset, id, vc, lim AS "limit",
       CASE WHEN vc >= lim THEN 'alert' ELSE 'main' END AS route
FROM (SELECT R.*, coalesce((SELECT arg_max(G.threshold, (G.arrival_ts, G.kafka_partition, G.kafka_offset))
                            FROM G WHERE G.threshold IS NOT NULL AND isfinite(G.threshold)
                              AND G.arrival_ts <= R.arrival_ts), 30.0) AS lim
      FROM R)
""", _GRULES)

_ROUTED = """ROUTED AS (
SELECT kafka_partition, kafka_offset, arrival_ts, id, ts, vc, lim AS "limit",
       CASE WHEN vc >= lim THEN 'alert' ELSE 'main' END AS route
FROM (SELECT X.*, coalesce(CASE WHEN CH.op = 'd' THEN NULL ELSE CH.after_vc END, 30.0) AS lim
      FROM (SELECT R.*, (SELECT max(change_seq) FROM CH WHERE CH.id = R.id AND CH.captured_at <= R.arrival_ts) AS seq
            FROM R) X
      LEFT JOIN CH ON CH.change_seq = X.seq))"""

CDC_THRESHOLD_MONITOR_SQL = with_readings(
    'SELECT kafka_partition, kafka_offset, id, ts, vc, "limit", route FROM ROUTED', _CHANGES, _ROUTED)

ALERT_INCIDENTS_SQL = with_readings(f"""
SELECT arg_min(kafka_partition, n) AS kafka_partition, arg_min(kafka_offset, n) AS kafka_offset, id,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(vc) AS peak_vc,
       arg_min(ts, (-vc, n)) AS peak_ts, any_value(run < mains) AS ended
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, {ARRIVAL}) AS n,
             count(*) FILTER (WHERE route = 'main') OVER (PARTITION BY id ORDER BY ts, {ARRIVAL}
                                                          ROWS UNBOUNDED PRECEDING) AS run,
             count(*) FILTER (WHERE route = 'main') OVER (PARTITION BY id) AS mains
      FROM ROUTED)
WHERE route = 'alert' GROUP BY id, run
""", _CHANGES, _ROUTED)

LIMIT_HISTORY_SQL = f"""
WITH {_CHANGES}
SELECT change_seq, id, after_vc AS vc, captured_at AS valid_from, ended AS valid_to
FROM (SELECT *, (SELECT min(captured_at) FROM CH C2 WHERE C2.id = CH.id AND C2.change_seq > CH.change_seq) AS ended
      FROM CH)
WHERE id IS NOT NULL AND op <> 'd' AND (ended IS NULL OR captured_at < ended)
"""

LIMIT_CHANGE_REJECTS_SQL = """
SELECT DISTINCT change_seq, captured_at, payload FROM limit_changes
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
"""

CDC_LIMIT_TABLE_SQL = f"""
WITH {_CHANGES}
SELECT id, after_vc AS vc FROM CH
WHERE change_seq = (SELECT max(change_seq) FROM CH C2 WHERE C2.id IS NOT DISTINCT FROM CH.id) AND op <> 'd'
"""

PARSE_LIMIT_CHANGES_SQL = f"""
WITH {_CHANGES}
SELECT change_seq, captured_at, op, id, before_vc, after_vc, source_ms FROM CH
"""

SENSOR_STATUS_BOARD_SQL = with_readings(f"""
SELECT id, last_ts, last_vc, coalesce(L.vc, 30) AS "limit", last_vc >= coalesce(L.vc, 30) AS in_alarm,
       last_tag_ts, last_tag, greatest(r_seen, t_seen) AS last_seen, D.id IS NOT NULL AS surveyed, D.vc AS ref_vc
FROM (SELECT id FROM R UNION SELECT id FROM T UNION SELECT id FROM sensor_dim WHERE id IS NOT NULL) I
LEFT JOIN (SELECT id, max(ts) AS last_ts, arg_max(vc, (ts, {ARRIVAL})) AS last_vc, max(arrival_ts) AS r_seen
           FROM R GROUP BY id) USING (id)
LEFT JOIN (SELECT id, max(ts) AS last_tag_ts, arg_max(tag, (ts, {ARRIVAL})) AS last_tag, max(arrival_ts) AS t_seen
           FROM T GROUP BY id) USING (id)
LEFT JOIN ({CDC_LIMIT_TABLE_SQL.split("WITH " + _CHANGES)[1]}) L USING (id)
LEFT JOIN (SELECT id, max(vc) AS vc FROM sensor_dim GROUP BY id) D USING (id)
""", TAGS_CTE, _CHANGES)
