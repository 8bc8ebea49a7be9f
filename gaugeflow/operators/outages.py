"""Stretches of time in which a sensor was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silent_stretches(contacts: DataFrame, awaited: DataFrame, silence_ms: int = 300_000) -> DataFrame:
    """Every whole stretch longer than ``silence_ms`` without contact: ``id, down_from, down_to``.

    ``contacts`` has ``id`` and ``arrival_ts``. The ids in ``awaited`` are awaited from the earliest contact of
    any sensor on, others from their own first. ``down_to`` is null while the sensor is still silent at
    the latest contact of any sensor.

    No stretch that long fits into a slice of ``silence_ms``, so each sensor is first reduced to its first
    and last contact in every slice, on the side of the scan. Only these few rows are put in order.
    """
    slice_no = F.floor(F.unix_micros("arrival_ts") / (silence_ms * 1000))
    slices = contacts.groupBy("id", slice_no.alias("slice")).agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    start, end = slices.agg(F.min("first")).scalar(), slices.agg(F.max("last")).scalar()
    expected = awaited.where("id IS NOT NULL").select(
        "id", F.lit(None).cast("bigint").alias("slice"), start.alias("first"), start.alias("last"))
    order = Window.partitionBy("id").orderBy(F.col("slice").asc_nulls_first())
    found = slices.unionByName(expected.where("first IS NOT NULL")).select(
        "id", "first", "last", F.lead("first").over(order).alias("down_to"))
    silence_us = F.unix_micros(F.coalesce("down_to", end)) - F.unix_micros("last")
    return found.where(silence_us > silence_ms * 1000).select("id", F.col("last").alias("down_from"), "down_to")
