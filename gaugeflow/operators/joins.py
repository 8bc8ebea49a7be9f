"""Joins of readings with tag events and dimension tables.

Time-bounded joins add a time bucket to the equi-join key, so a hot sensor's rows
spread over many join partitions instead of one; dimension lookups are plain
equi-joins that Spark broadcasts only when its size check allows (and otherwise
sort-merge joins with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.lateness import window_start_ms
from gaugeflow.sources.parsing import epoch_ms_to_time

#: Rows of one key that meet as many of the other side in one group of a join without a time bound.
BLOCK_ROWS = 1000


def window_join(readings: DataFrame, tags: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Reading/tag pairs of the same sensor in the same event-time tumbling window."""
    r = readings.select("id", window_start_ms(F.col("ts"), size_ms).alias("wstart"),
                        F.col("ts").alias("reading_ts"), "vc")
    t = tags.select("id", window_start_ms(F.col("ts"), size_ms).alias("wstart"),
                    F.col("ts").alias("tag_ts"), "tag")
    return (r.join(t, ["id", "wstart"], "inner")
            .select("id", epoch_ms_to_time(F.col("wstart")).alias("window_start"),
                    "reading_ts", "tag_ts", "tag", "vc"))


def interval_join(readings: DataFrame, tags: DataFrame, lower_ms: int = -5000, upper_ms: int = 5000,
                  bucket_ms: int | None = None) -> DataFrame:
    """Pairs with ``reading.ts + lower <= tag.ts <= reading.ts + upper`` (both ends included).

    Tags sit in one time bucket each; a reading is copied to every bucket its
    interval touches (two when the bucket is as wide as the interval), and pairs
    are found by an equi-join on ``(id, bucket)`` plus the range condition, so
    each pair is produced exactly once and no sensor is joined in one task.
    """
    width = bucket_ms or max(1, upper_ms - lower_ms)
    lo = F.floor((F.col("ts") + lower_ms) / width).cast("bigint")
    hi = F.floor((F.col("ts") + upper_ms) / width).cast("bigint")
    r = readings.select("id", F.col("ts").alias("reading_ts"), "vc",
                        F.explode(F.sequence(lo, hi)).alias("bucket"))
    t = tags.select("id", F.col("ts").alias("tag_ts"), "tag",
                    F.floor(F.col("ts") / width).cast("bigint").alias("bucket"))
    cond = ((F.col("tag_ts") >= F.col("reading_ts") + lower_ms) & (F.col("tag_ts") <= F.col("reading_ts") + upper_ms))
    return (r.join(t, ["id", "bucket"], "inner").where(cond)
            .select("id", "reading_ts", "tag_ts", "tag", "vc"))


def lookup_join(df: DataFrame, dim: DataFrame, key: str = "id", dim_cols: dict[str, str] | None = None) -> DataFrame:
    """Inner lookup of each row's key in a dimension table; misses are dropped.

    ``dim_cols`` maps dimension columns to output names. The dimension is joined as
    it is when the job runs; for streams see ``streaming.lookup`` for the refresh.
    """
    dim_cols = dim_cols or {c: c for c in dim.columns if c != key}
    d = dim.select(F.col(key), *[F.col(c).alias(a) for c, a in dim_cols.items()])
    return df.join(d, key, "inner").select(*df.columns, *dim_cols.values())


def regular_join(left: DataFrame, right: DataFrame, key: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner equi-join with no time bound; every matching pair is a row.

    Many-to-many keys make the output the product of both sides per key, so tasks are
    evened out by pairs, not by input: each side's rows of a key are dealt into blocks of
    about ``block_rows`` rows, and every two blocks meet in a group of their own. That
    copies a row once per block of the other side, far less than once per match. Rows are
    dealt by all their columns; let a unique one be among them if many rows are equal.
    """
    if left.isStreaming or right.isStreaming:
        return left.join(right, key, "inner")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))

    counts = blocks(left, "__lefts").join(blocks(right, "__rights"), key)
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = [key, "__left", "__right"]

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*df.columns), F.col(f"{own}s"))
        each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1))
        rows = df.join(counts, key).select(*df.columns, block.alias(own), each.alias(other))
        # A fixed number of tasks, since small inputs can have very many pairs.
        return rows.repartition(tasks, *cell)

    pairs = dealt(left, "__left", "__right").join(dealt(right, "__right", "__left"), cell, "inner")
    return pairs.drop("__left", "__right")
