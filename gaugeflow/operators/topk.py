"""Top-k operators: running top levels per sensor and most frequent values per window."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow._shipping import ship_package
from gaugeflow.operators.running import CHUNK, DEFAULT_CHUNK_MS, with_chunk
from gaugeflow.sources.topics import ARRIVAL_ORDER


def _insert(top: list[float], v: float, k: int) -> None:
    """Insert ``v`` into the descending list ``top`` of at most ``k`` values."""
    if len(top) < k:
        top.append(v)
        top.sort(reverse=True)
    elif v > top[-1]:
        top[-1] = v
        top.sort(reverse=True)


def running_top_k(readings: DataFrame, k: int = 3, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """After each reading, the sensor's ``k`` highest levels so far (descending, duplicates kept).

    Spark has no bounded running top-k window aggregate (a growing ``collect_list``
    frame is quadratic per key), so the scan is a linear fold in pandas:

    1. rows are hash-partitioned by ``(id, arrival chunk)`` and sorted within each
       partition; ``mapInPandas`` folds every partition's Arrow batches in one pass,
       restarting at each ``(id, chunk)`` boundary;
    2. each chunk's top-k (at most ``k`` values) is folded per sensor in chunk order
       into the top-k of everything before that chunk;
    3. both are joined on ``(id, chunk)`` and merged with array functions on the JVM.

    No group is collected: a hot sensor is spread over its chunks, and step 2 holds
    at most ``k`` values per chunk.
    """
    ship_package()
    base = with_chunk(readings.select(*ARRIVAL_ORDER, "id", "vc"), chunk_ms)
    ordered = base.repartition("id", CHUNK).sortWithinPartitions("id", CHUNK, *ARRIVAL_ORDER)

    def local_fold(batches):
        key = None
        top: list[float] = []
        for pdf in batches:
            ids, chunks = pdf["id"].tolist(), pdf[CHUNK].tolist()
            tops = []
            for i, v in enumerate(pdf["vc"].tolist()):
                if (ids[i], chunks[i]) != key:
                    key, top = (ids[i], chunks[i]), []
                _insert(top, v, k)
                tops.append(list(top))
            yield pd.DataFrame({"kafka_partition": pdf["kafka_partition"], "kafka_offset": pdf["kafka_offset"],
                                "arrival_ts": pdf["arrival_ts"], "id": pdf["id"], CHUNK: pdf[CHUNK],
                                "local_top": tops})

    local = ordered.mapInPandas(
        local_fold,
        f"kafka_partition int, kafka_offset bigint, arrival_ts timestamp, id string, {CHUNK} bigint, "
        "local_top array<double>")

    # The chunk's top-k is the running top-k at its last reading.
    chunk_tops = local.groupBy("id", CHUNK).agg(
        F.max_by("local_top", F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("chunk_top"))

    def carry_fold(batches):
        key = None
        carry: list[float] = []
        for pdf in batches:
            ids = pdf["id"].tolist()
            carries = []
            for i, top in enumerate(pdf["chunk_top"].tolist()):
                if ids[i] != key:
                    key, carry = ids[i], []
                carries.append(list(carry))
                for v in top:
                    _insert(carry, v, k)
            yield pd.DataFrame({"id": pdf["id"], CHUNK: pdf[CHUNK], "carry": carries})

    carry = (chunk_tops.repartition("id").sortWithinPartitions("id", CHUNK)
             .mapInPandas(carry_fold, f"id string, {CHUNK} bigint, carry array<double>"))

    merged = F.slice(F.sort_array(F.concat(F.col("carry"), F.col("local_top")), asc=False), 1, k)
    return (local.join(carry, ["id", CHUNK], "inner")
            .select("kafka_partition", "kafka_offset", "id", merged.alias("top")))


def top_frequent_per_window(df: DataFrame, value_col: str, time_col: str, size: str, slide: str,
                            k: int = 2) -> DataFrame:
    """The ``k`` most frequent values across all keys in each sliding window.

    Counts per ``(window, value)`` come from a partial aggregate; ranking is a window
    partitioned by the time window with a ``rank <= k`` filter, which Spark turns into
    a per-partition group limit before the shuffle. Ties go to the smaller value.
    """
    counts = (df.groupBy(F.window(time_col, size, slide).alias("w"), F.col(value_col).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("w").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("rank").cast("int").alias("rank"), F.col("value").alias(value_col), "count"))
