"""Count windows: blocks of consecutive readings of one sensor.

Readings are numbered 1, 2, 3, ... per sensor in arrival order by a chunked prefix
count; after that every step groups on ``(id, block)``, so no sensor's whole history
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.running import DEFAULT_CHUNK_MS, keyed_scan


def numbered(readings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Add ``n``, the 1-based position of the reading within its sensor."""
    return keyed_scan(readings, {"n": ("count", F.lit(1))}, chunk_ms=chunk_ms)


def _blocks(num: DataFrame, size: int) -> DataFrame:
    """Per ``(id, block)``: row count, max level and the ts of its first reading."""
    return (num.withColumn("block", F.floor((F.col("n") - 1) / size).cast("bigint"))
            .groupBy("id", "block")
            .agg(F.count(F.lit(1)).alias("cnt"), F.max("vc").alias("vc"),
                 F.min_by("ts", "n").alias("ts")))


def count_tumbling_max(readings: DataFrame, size: int = 3, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Max level of every complete block of ``size`` readings; a short tail is never emitted."""
    b = _blocks(numbered(readings, chunk_ms), size)
    return b.where(F.col("cnt") == size).select("id", "block", "ts", "vc")


def count_sliding_max(readings: DataFrame, size: int = 6, slide: int = 3,
                      chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Every ``slide``-th reading, the max of the last ``size`` readings (fewer at the start).

    Readings are grouped into blocks of ``slide``; the window ending at a complete
    block g covers blocks ``g - size/slide + 1 .. g``. Those blocks are joined by
    ``(id, block)``, a key that splits every sensor evenly.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    span = size // slide
    b = _blocks(numbered(readings, chunk_ms), slide)
    ends = b.where(F.col("cnt") == slide).select("id", F.col("block").alias("end_block"))
    parts = ends.select("id", "end_block",
                        F.explode(F.sequence(F.greatest(F.col("end_block") - (span - 1), F.lit(0)),
                                             F.col("end_block"))).alias("block"))
    win = (parts.join(b, ["id", "block"], "inner")
           .groupBy("id", "end_block")
           .agg(F.max("vc").alias("vc"), F.min_by("ts", "block").alias("ts")))
    return win.select("id", ((F.col("end_block") + 1) * slide).cast("bigint").alias("n"), "ts", "vc")
