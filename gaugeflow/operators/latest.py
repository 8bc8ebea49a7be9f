"""Look-ups of the latest event of the same sensor at or before a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate


def with_latest(points: DataFrame, events: DataFrame, at: str, value: Column, name: str, width: int,
                places: DataFrame | None = None) -> DataFrame:
    """``points`` with the greatest ``value`` among their id's events up to their own place, as ``name``.

    Both sides have ``id`` and a whole number ``at``, the place in time; a point sees events at its own place.
    For the latest event, ``value`` is a struct that begins with what orders the events. Null if there is none.

    Points and events are put on one timeline and scanned in chunks of ``width``, so a sensor with very many
    events is shared among tasks, and nothing is broadcast. The points are computed twice for that, unless
    ``places`` gives ``id`` and ``at`` of rows that include all points and are cheaper to read.
    """
    def timeline(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__point", F.lit(True)).unionByName(
            events.select("id", at, F.lit(False).alias("__point"), value.alias("__event")), allowMissingColumns=True
        ).withColumn("__chunk", F.floor(F.col(at) / width))

    found = prefix_aggregate(timeline(points), ["id"], [at, "__point"], ["__chunk"], {name: ("max", F.col("__event"))},
                             totals_from=None if places is None else timeline(places.select("id", at)))
    return found.where("__point").select(*points.columns, name)
