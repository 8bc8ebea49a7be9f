"""Dynamic thresholds: route readings by the limit in force when they arrive.

Rules (a control topic or a change log) and readings are united into one timeline
and the rule in force is carried forward per sensor (or globally) with a chunked
prefix scan. That is an as-of join that needs no broadcast of the rules and stays
distributed when one sensor, or the global rule stream, is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate
from gaugeflow.operators.running import CHUNK, DEFAULT_CHUNK_MS, with_chunk
from gaugeflow.sources.topics import ARRIVAL_ORDER

DEFAULT_LIMIT = 30.0


def _route(df: DataFrame, limit_col: str = "limit") -> DataFrame:
    return df.withColumn("route", F.when(F.col("vc") >= F.col(limit_col), F.lit("alert")).otherwise(F.lit("main")))


def keyed_threshold(readings: DataFrame, rules: DataFrame, default: float = DEFAULT_LIMIT,
                    chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Per-sensor limits from a control topic (rules ``id, threshold`` with arrival columns).

    A reading takes the latest rule of its sensor whose arrival ``(arrival_ts,
    kafka_partition, kafka_offset)`` is at or before the reading's ``arrival_ts``;
    rules at one instant are ordered by partition, then offset. Returns every
    reading with ``limit`` and ``route`` (``alert`` when ``vc >= limit``).
    """
    r = readings.select("kafka_partition", "kafka_offset", "id", "ts", "vc", "arrival_ts",
                        F.lit(1).alias("__kind"),
                        F.lit(None).cast("struct<t:timestamp,p:bigint,o:bigint,v:double>").alias("__rule"))
    u = rules.select(F.lit(None).cast("int").alias("kafka_partition"), F.col("kafka_offset"),
                     "id", F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("double").alias("vc"),
                     "arrival_ts", F.lit(0).alias("__kind"),
                     F.struct(F.col("arrival_ts").alias("t"), F.col("kafka_partition").cast("bigint").alias("p"),
                              F.col("kafka_offset").alias("o"), F.col("threshold").alias("v")).alias("__rule"))
    # Order: time, then rules before readings, then partition and offset.
    tl = r.unionByName(u).withColumn("__p", F.coalesce(F.col("kafka_partition").cast("bigint"), F.col("__rule.p")))
    out = prefix_aggregate(with_chunk(tl, chunk_ms), ["id"], ["arrival_ts", "__kind", "__p", "kafka_offset"],
                           [CHUNK], {"__cur": ("max", F.col("__rule"))})
    out = out.where(F.col("__kind") == 1)
    return _route(out.select("kafka_partition", "kafka_offset", "id", "ts", "vc",
                             F.coalesce(F.col("__cur.v"), F.lit(default)).alias("limit")))


def global_threshold(readings: DataFrame, rules: DataFrame, default: float = DEFAULT_LIMIT,
                     chunk_ms: int = 1000) -> DataFrame:
    """One changing limit for all sensors: the latest rule with ``arrival_ts`` at or before the reading's."""
    r = readings.select("kafka_partition", "kafka_offset", "id", "vc", "arrival_ts",
                        F.lit(1).alias("__kind"),
                        F.lit(None).cast("struct<t:timestamp,p:bigint,o:bigint,v:double>").alias("__rule"))
    u = rules.select(F.lit(None).cast("int").alias("kafka_partition"), F.col("kafka_offset"),
                     F.lit(None).cast("string").alias("id"), F.lit(None).cast("double").alias("vc"),
                     "arrival_ts", F.lit(0).alias("__kind"),
                     F.struct(F.col("arrival_ts").alias("t"), F.col("kafka_partition").cast("bigint").alias("p"),
                              F.col("kafka_offset").alias("o"), F.col("threshold").alias("v")).alias("__rule"))
    tl = r.unionByName(u).withColumn("__p", F.coalesce(F.col("kafka_partition").cast("bigint"), F.col("__rule.p")))
    out = prefix_aggregate(with_chunk(tl, chunk_ms), [], ["arrival_ts", "__kind", "__p", "kafka_offset"],
                           [CHUNK], {"__cur": ("max", F.col("__rule"))})
    out = out.where(F.col("__kind") == 1)
    return _route(out.select("kafka_partition", "kafka_offset", "id", "vc",
                             F.coalesce(F.col("__cur.v"), F.lit(default)).alias("limit")))


def cdc_threshold(readings: DataFrame, changes: DataFrame, default: float = DEFAULT_LIMIT,
                  chunk_ms: int = DEFAULT_CHUNK_MS, keep_arrival: bool = False) -> DataFrame:
    """Per-sensor limits from a change log; a delete or a null limit restores ``default``.

    A reading takes, among its sensor's changes captured at or before its arrival,
    the one with the highest ``change_seq``. The change is carried as
    ``struct(change_seq, limit, op)`` and reduced with ``max``, so a delete is a
    value like any other and cannot be skipped the way a null limit would be.
    ``keep_arrival`` adds the reading's ``arrival_ts``.
    """
    st = "struct<seq:bigint,v:double,op:string>"
    r = readings.select("kafka_partition", "kafka_offset", "id", "ts", "vc", F.col("arrival_ts").alias("__t"),
                        F.lit(1).alias("__kind"), F.lit(None).cast(st).alias("__chg"))
    c = changes.select(F.lit(None).cast("int").alias("kafka_partition"), F.col("change_seq").alias("kafka_offset"),
                       "id", F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("double").alias("vc"),
                       F.col("captured_at").alias("__t"), F.lit(0).alias("__kind"),
                       F.struct(F.col("change_seq").alias("seq"),
                                F.when(F.col("op") == "d", F.lit(None)).otherwise(F.col("after_vc")).cast("double").alias("v"),
                                F.col("op").alias("op")).alias("__chg"))
    tl = r.unionByName(c)
    arrival = [F.col("__t").alias("arrival_ts")] if keep_arrival else []
    out = prefix_aggregate(with_chunk(tl, chunk_ms, "__t"), ["id"], ["__t", "__kind", "kafka_partition", "kafka_offset"],
                           [CHUNK], {"__cur": ("max", F.col("__chg"))})
    out = out.where(F.col("__kind") == 1)
    return _route(out.select("kafka_partition", "kafka_offset", "id", "ts", "vc", *arrival,
                             F.coalesce(F.col("__cur.v"), F.lit(default)).alias("limit")))


def alert_incidents(routed: DataFrame, chunk_ms: int = 600_000, keep_arrival: bool = False) -> DataFrame:
    """Unbroken runs of a sensor's alerts in event-time order, one row each.

    ``routed`` holds readings with ``route`` and ``arrival_ts``. Each row's number of
    earlier ``main`` readings names its run, and the ``main`` reading that ends a run has
    the same number as the run's alerts, so one aggregate gives every column. A hot
    sensor is counted in chunks of event time and its runs aggregate map-side.
    ``keep_arrival`` adds the ``arrival_ts`` of an incident's first reading.
    """
    main = F.col("route") == "main"
    order = ["ts", *ARRIVAL_ORDER]
    rows = routed.withColumn(CHUNK, F.floor(F.col("ts") / chunk_ms))
    runs = prefix_aggregate(rows, ["id"], order, [CHUNK], {"run": ("count", F.when(main, 1))}, inclusive=False)
    first = F.min(F.when(~main, F.struct(*order)))
    peak = F.max(F.when(~main, F.struct("vc", (-F.col("ts")).alias("back"))))
    return (runs.groupBy("id", "run")
            .agg(first.alias("first"), F.max(F.when(~main, F.col("ts"))).alias("end_ts"),
                 F.count(F.when(~main, 1)).alias("readings"), peak.alias("peak"),
                 (F.count(F.when(main, 1)) > 0).alias("ended"))
            .where("readings > 0")
            .select("first.kafka_partition", "first.kafka_offset", "id", F.col("first.ts").alias("start_ts"),
                    "end_ts", "readings", F.col("peak.vc").alias("peak_vc"), (-F.col("peak.back")).alias("peak_ts"),
                    "ended", *(["first.arrival_ts"] if keep_arrival else [])))


def split_routes(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(main output, alert side output) of a routed frame."""
    return routed.where(F.col("route") == "main"), routed.where(F.col("route") == "alert")
