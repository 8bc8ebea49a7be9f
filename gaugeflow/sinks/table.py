"""Tables written by micro-batches, safe to replay, on shared storage.

Each batch owns one folder, ``stream=<id>/batch=<number>``. It is written elsewhere and renamed when
complete, so a folder that exists is whole: a batch that runs again after a restart (with the same
number) finds its folder and adds nothing, and an attempt cut short leaves only files that readers
skip. The stream's id comes from its checkpoint, so several streams can write to one table, and so can
a stream that starts again with a new checkpoint.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.topics import RECORD_ID

BATCH = "batch"
BATCH_COLUMNS = f"stream string, {BATCH} bigint"


class Batch(int):
    """The number of a micro-batch, with the id of its stream. A plain number belongs to no stream."""

    stream = "none"

    @classmethod
    def of(cls, spark: SparkSession, checkpoint: str, number: int) -> Batch:
        """A batch of the stream that keeps its progress in ``checkpoint``."""
        batch = cls(number)
        batch.stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        return batch

    @staticmethod
    def folder(number: int) -> str:
        """Where the batch is kept in each table."""
        return f"stream={getattr(number, 'stream', Batch.stream)}/{BATCH}={int(number)}"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def append_batch(df: DataFrame, path: str, batch_id: int, kind: str = "parquet") -> None:
    """Add a micro-batch to an append-only table, unless it is there already."""
    spark = df.sparkSession
    target = f"{path}/{Batch.folder(batch_id)}"
    if _exists(spark, target):
        return
    attempt = f"{path}/_attempts/{uuid.uuid4().hex}"
    df.write.format(kind).save(attempt)
    _publish(spark, attempt, target)


def _publish(spark: SparkSession, attempt: str, target: str) -> None:
    """Give a complete folder its final name."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = place(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(place(target).getParent())
    if not files.rename(place(attempt), place(target)):
        raise OSError(f"cannot publish {target}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a table, with each row's ``stream`` and ``batch``. Empty before the first."""
    schema = f"{schema}, {BATCH_COLUMNS}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table as a stream, each once, as batches are added."""
    return spark.readStream.schema(f"{schema}, {BATCH_COLUMNS}").parquet(path).drop("stream", BATCH)


def without_stored(records: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Distinct records of a batch that no stored table holds, however long ago it got them.

    Stored rows are looked up only in the batch's own range of offsets in each topic partition.
    New records lie beyond all stored ones, so the scan skips nearly all files by their statistics.
    """
    ranges = records.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")).collect()
    near = reduce(lambda a, b: a | b, (
        (F.col("kafka_partition") == r["kafka_partition"]) & F.col("kafka_offset").between(r["low"], r["high"])
        for r in ranges), F.lit(False))
    known = reduce(DataFrame.union, (s.where(near).select(RECORD_ID) for s in stored))
    return records.distinct().join(known, RECORD_ID, "left_anti")


class KeyedTable:
    """A table with one row per key, kept as one small result per key and batch.

    ``merge`` names how each other column combines: ``first`` or ``last`` (by batch), ``sum``,
    ``max`` or ``min``. A batch must hold each key at most once. Writing costs what the batch
    holds, not what the table holds; reading merges the batches with one aggregate. Call
    :meth:`compact` now and then, so that reading doesn't slow down with the number of batches.
    """

    MERGES = {
        "first": lambda c: F.min_by(c, BATCH), "last": lambda c: F.max_by(c, BATCH),
        "sum": F.sum, "max": F.max, "min": F.min,
    }

    def __init__(self, path: str, schema: str, merge: dict[str, str]) -> None:
        self.path, self.schema, self.merge = path, schema, merge
        self.columns = [field.split()[0] for field in schema.split(", ")]

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table; applying it again changes nothing."""
        append_batch(updates.select(self.columns), self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last batch."""
        _, merged, covered = self._compacted(spark)
        return self._merge(merged, read_table(spark, self.path, self.schema).where(~_up_to(covered)))

    def compact(self, spark: SparkSession) -> None:
        """Merge all batches so far into one, which readers take instead of them.

        Streams may go on writing meanwhile. The batches stay where they are, so readers that have begun are
        not disturbed, and a batch that is replayed is still known. Run one compaction of a table at a time.
        """
        number, merged, covered = self._compacted(spark)
        new = read_table(spark, self.path, self.schema).where(~_up_to(covered))
        newest = dict(new.groupBy("stream").agg(F.max(BATCH)).collect())
        if not newest:
            return
        attempt = f"{self.path}/_attempts/{uuid.uuid4().hex}"
        self._merge(merged, new.where(_up_to(newest))).write.parquet(f"{attempt}/rows")
        spark.createDataFrame(list((covered | newest).items()), BATCH_COLUMNS).write.parquet(f"{attempt}/covered")
        _publish(spark, attempt, f"{self.path}/_compacted/{number + 1}")

    def _compacted(self, spark: SparkSession) -> tuple[int, DataFrame, dict[str, int]]:
        """The newest compaction: its number, its rows, and the last batch of each stream that it covers."""
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_compacted")
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        numbers = [int(f.getPath().getName()) for f in files.listStatus(place)] if files.exists(place) else []
        if not numbers:
            return 0, spark.createDataFrame([], self.schema), {}
        folder = f"{self.path}/_compacted/{max(numbers)}"
        covered = dict(spark.read.schema(BATCH_COLUMNS).parquet(f"{folder}/covered").collect())
        return max(numbers), spark.read.schema(self.schema).parquet(f"{folder}/rows"), covered

    def _merge(self, merged: DataFrame, batches: DataFrame) -> DataFrame:
        """One row per key. What was merged before counts as older than all batches."""
        keys = [c for c in self.columns if c not in self.merge]
        rows = merged.withColumn(BATCH, F.lit(-1).cast("bigint")).unionByName(batches.drop("stream"))
        return rows.groupBy(keys).agg(*(
            self.MERGES[how](c).alias(c) for c, how in self.merge.items())).select(self.columns)


def _up_to(last: dict[str, int]) -> Column:
    """Whether a row belongs to a stream's batches up to the last one given. Other batches are not opened."""
    return reduce(lambda a, b: a | b, ((F.col("stream") == stream) & (F.col(BATCH) <= number)
                                       for stream, number in last.items()), F.lit(False))
