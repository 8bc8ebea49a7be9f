"""Pump runs, from the events that switch pumps on and off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.latest import with_latest
from gaugeflow.operators.prefix import prefix_aggregate
from gaugeflow.sources.topics import ARRIVAL_ORDER

#: Width of the chunks of event time that look-ups and scans of a sensor are cut into.
CHUNK_MS = 600_000


def has_tag(name: str) -> Column:
    """Whether a tag event carries this tag. ASCII case and surrounding spaces don't matter."""
    return F.col("tag").rlike(rf"(?i)\A *{name} *\z")


def pump_runs(tags: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One row per run: the record that started it, ``id``, ``start_ts`` and ``end_ts`` (null while it lasts).

    A run goes from the first ``pump_on`` after a ``pump_off``, or after nothing, to the next ``pump_off``.
    All its events have the same number of ``pump_off`` before them, which names the run.
    """
    off = F.col("off")
    events = (tags.where(has_tag("pump_on") | has_tag("pump_off"))
              .select("id", "ts", *ARRIVAL_ORDER, has_tag("pump_off").alias("off"))
              .withColumn("__chunk", F.floor(F.col("ts") / chunk_ms)))
    order = ["ts", *ARRIVAL_ORDER]
    numbered = prefix_aggregate(events, ["id"], order, ["__chunk"], {"run": ("count", F.when(off, 1))},
                                inclusive=False)
    return (numbered.groupBy("id", "run")
            .agg(F.min(F.when(~off, F.struct(*order))).alias("first"), F.max(F.when(off, F.col("ts"))).alias("end_ts"))
            .where("first IS NOT NULL")
            .select("first.kafka_partition", "first.kafka_offset", "id", F.col("first.ts").alias("start_ts"), "end_ts"))


def with_levels(runs: DataFrame, readings: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Runs with the sensor's level when they start and end, ``start_vc`` and ``end_vc``.

    That is its latest reading by event time up to then. Copies of readings change nothing.
    """
    ends = F.array(F.struct(F.lit(False).alias("end"), F.col("start_ts").alias("ts")),
                   F.struct(F.lit(True).alias("end"), F.col("end_ts").alias("ts")))
    points = runs.select("*", F.inline(ends)).where("ts IS NOT NULL")
    found = with_latest(points, readings, "ts", F.struct("ts", *ARRIVAL_ORDER, "vc"), "reading", chunk_ms)
    return found.groupBy(runs.columns).agg(
        F.max(F.when(~F.col("end"), F.col("reading.vc"))).alias("start_vc"),
        F.max(F.when(F.col("end"), F.col("reading.vc"))).alias("end_vc"))
