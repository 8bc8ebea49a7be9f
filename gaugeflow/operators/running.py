"""Per-sensor "so far" values in arrival order: one output row per input reading.

All operators take readings with at least ``kafka_partition``, ``kafka_offset``,
``arrival_ts``, ``id``, ``ts`` and ``vc`` and order each sensor's readings by arrival
``(arrival_ts, kafka_partition, kafka_offset)``. They use :mod:`prefix` scans, so a hot
sensor is split into arrival-time chunks of ``chunk_ms`` instead of one task.

Levels are added as doubles, which hold very large and very small ones alike. The last digits
of a sum may depend on how its rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate, time_chunk
from gaugeflow.sources.topics import ARRIVAL_ORDER

CHUNK = "__chunk"
# Default width of the arrival-time chunks a sensor's readings are cut into.
DEFAULT_CHUNK_MS = 10_000


def with_chunk(df: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, time_col: str = "arrival_ts") -> DataFrame:
    """Add the chunk column used by the ordered scans (kept if the input already has it)."""
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, time_chunk(time_col, chunk_ms))


def keyed_scan(df: DataFrame, aggs: dict, key: str | list[str] = "id", inclusive: bool = True,
               chunk_ms: int = DEFAULT_CHUNK_MS, copies: DataFrame | None = None) -> DataFrame:
    """Prefix aggregates per key in arrival order (see :func:`prefix.prefix_aggregate`).

    ``copies``: the same readings before dedup, to build chunk totals from when every
    aggregate is one that exact copies cannot change.
    """
    keys = [key] if isinstance(key, str) else list(key)
    totals_from = None if copies is None else with_chunk(copies, chunk_ms)
    out = prefix_aggregate(with_chunk(df, chunk_ms), keys, ARRIVAL_ORDER, [CHUNK], aggs, inclusive, totals_from)
    return out.drop(CHUNK)


def running_max(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, copies: DataFrame | None = None) -> DataFrame:
    """Highest level so far; ``ts`` stays that of the sensor's first reading."""
    out = keyed_scan(readings, {"__max": ("max", F.col("vc")), "__ts0": ("first", F.col("ts"))},
                     chunk_ms=chunk_ms, copies=copies)
    return out.select("kafka_partition", "kafka_offset", "id",
                      F.col("__ts0").alias("ts"), F.col("__max").alias("vc"))


def running_reduce(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS,
                   copies: DataFrame | None = None) -> DataFrame:
    """Latest event time and highest level so far, each taken independently."""
    out = keyed_scan(readings, {"__ts": ("max", F.col("ts")), "__vc": ("max", F.col("vc"))},
                     chunk_ms=chunk_ms, copies=copies)
    return out.select("kafka_partition", "kafka_offset", "id",
                      F.col("__ts").alias("ts"), F.col("__vc").alias("vc"))


def running_sum(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each reading with its level replaced by the sensor's sum so far."""
    out = keyed_scan(readings, {"__s": ("sum", F.col("vc"))}, chunk_ms=chunk_ms)
    return out.select("kafka_partition", "kafka_offset", "id", "ts",
                      F.col("__s").cast("double").alias("vc"))


def running_avg(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each reading with its level replaced by the sensor's mean so far."""
    out = keyed_scan(readings, {"__s": ("sum", F.col("vc")), "__n": ("count", F.lit(1))},
                     chunk_ms=chunk_ms)
    return out.select("kafka_partition", "kafka_offset", "id", "ts",
                      (F.col("__s").cast("double") / F.col("__n")).alias("vc"))


def running_histogram(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """How many times the sensor has reported this exact level so far.

    The latest count per ``(id, vc)`` is the sensor's whole value-to-count map, so the
    map itself never has to be materialised per row.
    """
    out = keyed_scan(readings, {"count": ("count", F.lit(1))}, key=["id", "vc"], chunk_ms=chunk_ms)
    return out.select("kafka_partition", "kafka_offset", "id", "vc", "count")


def running_avg_changelog(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The per-sensor mean as a changelog: ``+I`` first, then ``-U``/``+U`` pairs.

    The previous mean is the running sum and count less the current reading, so
    one scan gives both rows of each update pair.
    """
    out = keyed_scan(readings, {"__s": ("sum", F.col("vc")), "__n": ("count", F.lit(1))},
                     chunk_ms=chunk_ms)
    new_avg = F.col("__s").cast("double") / F.col("__n")
    old_avg = (F.col("__s") - F.col("vc")).cast("double") / (F.col("__n") - 1)
    rows = F.when(F.col("__n") == 1,
                  F.array(F.struct(F.lit(0).alias("seq"), F.lit("+I").alias("kind"), new_avg.alias("avg"))))
    rows = rows.otherwise(F.array(
        F.struct(F.lit(0).alias("seq"), F.lit("-U").alias("kind"), old_avg.alias("avg")),
        F.struct(F.lit(1).alias("seq"), F.lit("+U").alias("kind"), new_avg.alias("avg"))))
    return (out.select("kafka_partition", "kafka_offset", "id", F.explode(rows).alias("r"))
            .select("kafka_partition", "kafka_offset", F.col("r.seq").alias("seq"), "id",
                    F.col("r.kind").alias("kind"), F.col("r.avg").alias("avg")))


def first_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's earliest reading in arrival order (one row per id).

    A partial aggregate of ``min(struct(arrival order, fields))``: every task reduces
    its rows to one per id before the shuffle, so a hot sensor costs nothing extra.
    """
    cols = [c for c in readings.columns if c not in ("id",)]
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                           *[F.col(c) for c in cols if c not in ARRIVAL_ORDER])).alias("__f")
    return readings.groupBy("id").agg(first).select("id", *[F.col(f"__f.{c}").alias(c) for c in cols])


def dedup_first(readings: DataFrame) -> DataFrame:
    """Keep only the first reading of each sensor."""
    return first_readings(readings).select("kafka_partition", "kafka_offset", "id", "ts", "vc")


def dedup_with_route(readings: DataFrame) -> DataFrame:
    """Every reading with ``route`` = ``first`` (earliest of its id) or ``repeat``.

    The firsts are matched back by record id, an evenly spread key, never by sensor id.
    """
    firsts = first_readings(readings).select("kafka_partition", "kafka_offset", F.lit(True).alias("__first"))
    return (readings.join(firsts, ["kafka_partition", "kafka_offset"], "left")
            .select("kafka_partition", "kafka_offset", "id", "ts", "vc",
                    F.when(F.col("__first"), F.lit("first")).otherwise(F.lit("repeat")).alias("route")))


def running_distinct_sensors(readings: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """For each sensor's first reading, the number of distinct sensors seen so far.

    Firsts per id come from a partial aggregate; their global rank in arrival order
    is a chunked prefix count with no key, so no task holds all ids.
    """
    firsts = first_readings(readings.select(*ARRIVAL_ORDER, "id"))
    out = prefix_aggregate(with_chunk(firsts, chunk_ms), [], ARRIVAL_ORDER + ["id"], [CHUNK],
                           {"n": ("count", F.lit(1))})
    return out.select("id", "kafka_partition", "kafka_offset", "n")


def previous_reading(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS,
                     fields: tuple[str, ...] = ("vc",), copies: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<field>`` (the sensor's previous reading) and ``has_prev``.

    The row count is only tested for being non-zero, so totals may come from ``copies``.
    """
    aggs = {f"prev_{f}": ("last", F.col(f)) for f in fields}
    aggs["__before"] = ("count", F.lit(1))
    out = keyed_scan(readings, aggs, inclusive=False, chunk_ms=chunk_ms, copies=copies)
    return out.withColumn("has_prev", F.col("__before") > 0).drop("__before")


def change_alert(readings: DataFrame, delta: float = 0.0, chunk_ms: int = DEFAULT_CHUNK_MS,
                 copies: DataFrame | None = None) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than ``delta``.

    Returns every reading with ``prev_vc`` and a boolean ``alert``; :func:`alerts_only`
    keeps the alert rows.
    """
    out = previous_reading(readings, chunk_ms, copies=copies)
    alert = F.col("has_prev") & (F.abs(F.col("prev_vc") - F.col("vc")) > F.lit(delta))
    return out.withColumn("alert", F.coalesce(alert, F.lit(False)))


def consecutive_high(readings: DataFrame, limit: float = 10.0, chunk_ms: int = DEFAULT_CHUNK_MS,
                     copies: DataFrame | None = None) -> DataFrame:
    """Readings at or above ``limit`` whose sensor's previous reading was too."""
    out = previous_reading(readings, chunk_ms, copies=copies)
    alert = F.col("has_prev") & (F.col("vc") >= limit) & (F.col("prev_vc") >= limit)
    return out.withColumn("alert", F.coalesce(alert, F.lit(False)))


def consecutive_high_ttl(readings: DataFrame, limit: float = 10.0, ttl_ms: int = 5000,
                         chunk_ms: int = DEFAULT_CHUNK_MS, copies: DataFrame | None = None) -> DataFrame:
    """As :func:`consecutive_high`, but the remembered reading expires after ``ttl_ms``.

    Processing time is ``arrival_ts``; the previous reading counts only if it
    arrived strictly less than ``ttl_ms`` earlier. ``gap_ms`` is the exact arrival gap
    floored to whole milliseconds, so every alert has ``gap_ms < ttl_ms``.
    """
    out = previous_reading(readings, chunk_ms, fields=("vc", "arrival_ts"), copies=copies)
    gap_us = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("prev_arrival_ts"))
    gap_ms = F.floor(gap_us / 1000).cast("bigint")
    alert = (F.col("has_prev") & (F.col("vc") >= limit) & (F.col("prev_vc") >= limit)
             & (gap_us < F.lit(ttl_ms * 1000)))
    return out.withColumn("gap_ms", gap_ms).withColumn("alert", F.coalesce(alert, F.lit(False)))


def alerts_only(df: DataFrame, cols: list[str]) -> DataFrame:
    """The alert side output of an alerting operator."""
    return df.where(F.col("alert")).select(*cols)
