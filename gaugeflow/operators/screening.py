"""Readings that jump away from their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate
from gaugeflow.sources.topics import ARRIVAL_ORDER


def screen_spikes(readings: DataFrame, neighbours: int = 5, limit: float = 10.0, chunk_ms: int = 600_000,
                  block: int = 10_000) -> DataFrame:
    """Each reading with ``usual_vc``, the median of itself and its neighbours, and ``is_spike``.

    Neighbours are the sensor's ``neighbours`` readings before and after in event time (ties in arrival order),
    or as many as there are; of an even number of levels the lower middle one is taken. A spike is more than
    ``limit`` away from it.

    Readings are numbered and cut into blocks of ``block``; those near the edge of a block are also sent to
    the next one as neighbours. So a sensor with very many readings is shared among tasks.
    """
    rows = readings.withColumn("__chunk", F.floor(F.col("ts") / chunk_ms))
    numbered = prefix_aggregate(rows, ["id"], ["ts", *ARRIVAL_ORDER], ["__chunk"], {"n": ("count", F.lit(1))})
    own = F.floor(F.col("n") / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("n") - neighbours) / block),
                                      F.floor((F.col("n") + neighbours) / block)))
    near = Window.partitionBy("id", "block").orderBy("n").rowsBetween(-neighbours, neighbours)
    levels = F.sort_array(F.collect_list("vc").over(near))
    return (numbered.select("kafka_partition", "kafka_offset", "id", "ts", "vc", "n", F.explode(blocks).alias("block"))
            .withColumn("levels", levels).where(F.col("block") == own)
            .withColumn("usual_vc", F.get("levels", F.floor((F.size("levels") - 1) / 2).cast("int")))
            .select("kafka_partition", "kafka_offset", "id", "ts", "vc", "usual_vc",
                    (F.abs(F.col("vc") - F.col("usual_vc")) > limit).alias("is_spike")))
