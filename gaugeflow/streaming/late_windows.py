"""Event-time window sums on a stream that fire again for late readings, with too-late ones apart.

Spark's own watermark drops late rows without a trace. Here the watermark is the highest event time of
all sensors so far, as in :mod:`gaugeflow.operators.lateness`, and is handed from batch to batch together
with the sums of the windows that may still change. A batch reads what the one before it left, so state
stays as small as the open windows are, and a batch that runs again after a stop gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators.lateness import classify_lateness
from gaugeflow.sinks.table import Batch, KeyedTable, append_batch, read_table
from gaugeflow.sources.parsing import epoch_ms_to_time
from gaugeflow.sources.topics import ARRIVAL_ORDER
from gaugeflow.streaming.jobs import start_job

WINDOW = ["id", "wend_ms"]
OPEN = "id string, wend_ms bigint, on_time double, n_late bigint, late double"
EMISSIONS = "id string, window_start timestamp, window_end timestamp, emission int, vc double"


@dataclass(frozen=True)
class LateWindows:
    """Tables of one job under ``path``, and its times in milliseconds.

    A window fires when the watermark is ``delay_ms`` past its end, and once more for each reading within the
    next ``lateness_ms``.
    """

    path: str
    size_ms: int = 10_000
    delay_ms: int = 2000
    lateness_ms: int = 2000

    @property
    def sums(self) -> KeyedTable:
        """The newest sum of each window: every firing overwrites the one before."""
        return KeyedTable(f"{self.path}/sums", "id string, window_start timestamp, window_end timestamp, vc double",
                          {"vc": "last"})

    def emissions(self, spark: SparkSession) -> DataFrame:
        """Every result that a window gave, numbered from 0."""
        return read_table(spark, f"{self.path}/emissions", EMISSIONS).drop("stream", "batch")

    def too_late(self, spark: SparkSession) -> DataFrame:
        """Readings that came after their window was given up."""
        return read_table(spark, f"{self.path}/too_late", "kafka_partition int, kafka_offset bigint, id string, ts bigint, "
                          "vc double, window_start timestamp, window_end timestamp").drop("stream", "batch")

    def run(self, readings: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the job on a stream of readings. Readings of earlier batches count as earlier arrivals."""
        return start_job(readings, self._write, checkpoint, trigger)

    def _left_by(self, spark: SparkSession, number: Batch) -> tuple[int | None, DataFrame]:
        """The watermark and the open windows after the batch before this one."""
        if number == 0:
            return None, spark.createDataFrame([], OPEN)
        before = Batch(number - 1)
        before.stream = number.stream
        clock = spark.read.schema("highest bigint").parquet(f"{self.path}/clock/{Batch.folder(before)}").first()[0]
        return clock, spark.read.schema(OPEN).parquet(f"{self.path}/open/{Batch.folder(before)}")

    def _write(self, batch: DataFrame, number: Batch) -> None:
        spark = batch.sparkSession
        before, open_windows = self._left_by(spark, number)
        rows = classify_lateness(batch, self.size_ms, self.delay_ms, self.lateness_ms, before=before).persist()
        now = rows.agg(F.greatest(F.max("ts"), F.lit(before))).first()[0]
        fires = F.col("wend_ms") + self.delay_ms

        late = rows.where("class = 'late_update'")
        on_time = rows.where("class = 'on_time'").groupBy(WINDOW).agg(
            F.sum("vc").alias("on_time"), F.lit(0).alias("n_late"), F.lit(0.0).alias("late"))
        added = late.groupBy(WINDOW).agg(
            F.lit(None).cast("double").alias("on_time"), F.count("*").alias("n_late"), F.sum("vc").alias("late"))

        def combined(*parts: DataFrame) -> DataFrame:
            every = open_windows
            for part in parts:
                every = every.unionByName(part)
            return every.groupBy(WINDOW).agg(*(F.sum(c).alias(c) for c in ("on_time", "n_late", "late")))

        known = combined(on_time)
        crossed = fires <= F.lit(now)
        if before is not None:
            crossed &= fires > before
        first = known.where(crossed & F.col("on_time").isNotNull()).select(
            *WINDOW, F.lit(0).alias("emission"), F.col("on_time").alias("vc"))
        order = Window.partitionBy(WINDOW).orderBy(*ARRIVAL_ORDER)
        placed = late.select(*WINDOW, F.row_number().over(order).alias("k"), F.sum("vc").over(
            order.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
        again = placed.join(known, WINDOW, "left").select(
            *WINDOW,
            (F.coalesce("n_late", F.lit(0)) + F.col("k") - F.col("on_time").isNull().cast("int")).alias("emission"),
            (F.coalesce("on_time", F.lit(0.0)) + F.coalesce("late", F.lit(0.0)) + F.col("run")).alias("vc"))
        fired = first.union(again).select(
            "id", epoch_ms_to_time(F.col("wend_ms") - self.size_ms).alias("window_start"),
            epoch_ms_to_time(F.col("wend_ms")).alias("window_end"), F.col("emission").cast("int").alias("emission"), "vc")

        append_batch(fired, f"{self.path}/emissions", number)
        own = read_table(spark, f"{self.path}/emissions", EMISSIONS).where(
            (F.col("stream") == number.stream) & (F.col("batch") == int(number)))
        newest = own.groupBy("id", "window_start", "window_end").agg(F.max_by("vc", "emission").alias("vc"))
        self.sums.apply(newest, number)
        append_batch(rows.where("class = 'too_late'").select(
            "kafka_partition", "kafka_offset", "id", "ts", "vc", "window_start", "window_end"),
            f"{self.path}/too_late", number)
        still = combined(on_time, added).where(fires + self.lateness_ms > F.lit(now))
        append_batch(still, f"{self.path}/open", number)
        append_batch(spark.createDataFrame([(now,)], "highest bigint").coalesce(1), f"{self.path}/clock", number)
        rows.unpersist()
