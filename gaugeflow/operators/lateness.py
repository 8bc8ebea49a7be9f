"""Event-time windows with a shared bounded-delay watermark, allowed lateness and late rows.

The watermark is shared by all sensors: for a reading, ``M`` is the highest event
time among readings of *any* sensor that arrived strictly earlier. With ``E`` the end
of the reading's window (epoch ms):

* ``on_time``     if ``M`` is null or ``M < E + delay``: part of the first firing;
* ``late_update`` if ``E + delay <= M < E + delay + lateness``: the window fires again;
* ``too_late``    otherwise: the window was discarded; the row goes to the side output.

``M`` is a global prefix maximum in arrival order. It is computed as a chunked scan
(:mod:`prefix`) over arrival-time chunks with no key, so the work is spread over
chunks and only the small table of per-chunk maxima is scanned in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.prefix import prefix_aggregate
from gaugeflow.operators.running import CHUNK, with_chunk
from gaugeflow.sources.parsing import epoch_ms_to_time
from gaugeflow.sources.topics import ARRIVAL_ORDER

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Width of the arrival-time chunks of the global watermark scan.
WATERMARK_CHUNK_MS = 1000


def window_start_ms(ts_ms, size_ms: int):
    """Start (epoch ms) of the tumbling window of width ``size_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def with_watermark_max(readings: DataFrame, chunk_ms: int = WATERMARK_CHUNK_MS,
                       copies: DataFrame | None = None) -> DataFrame:
    """Add ``M``: the highest ``ts`` among all readings that arrived strictly earlier.

    ``copies`` are the same readings, possibly with redelivered ones. The maxima of the chunks
    are taken from them, straight from their scan, so the readings are worked out only once.
    """
    out = prefix_aggregate(with_chunk(readings, chunk_ms), [], ARRIVAL_ORDER, [CHUNK],
                           {"M": ("max", F.col("ts"))}, inclusive=False,
                           totals_from=None if copies is None else with_chunk(copies, chunk_ms))
    return out.drop(CHUNK)


def with_windows(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Add ``wstart_ms`` and ``wend_ms``, the bounds of each reading's window."""
    ws = window_start_ms(F.col("ts"), size_ms)
    return readings.withColumn("wstart_ms", ws).withColumn("wend_ms", ws + F.lit(size_ms))


def classify_lateness(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 2000,
                      lateness_ms: int = 2000, chunk_ms: int = WATERMARK_CHUNK_MS,
                      before: int | None = None, copies: DataFrame | None = None) -> DataFrame:
    """Add ``wstart_ms``, ``wend_ms``, ``window_start``, ``window_end``, ``M`` and ``class``.

    ``before`` is the highest ``ts`` of readings that arrived earlier and are not among these.
    ``copies`` are as for :func:`with_watermark_max`.
    """
    df = with_watermark_max(readings, chunk_ms, copies)
    if before is not None:
        df = df.withColumn("M", F.greatest("M", F.lit(before)))
    df = with_windows(df, size_ms)
    e = F.col("wend_ms")
    cls = (F.when(F.col("M").isNull() | (F.col("M") < e + delay_ms), F.lit("on_time"))
           .when(F.col("M") < e + delay_ms + lateness_ms, F.lit("late_update"))
           .otherwise(F.lit("too_late")))
    return (df.withColumn("class", cls)
              .withColumn("window_start", epoch_ms_to_time(F.col("wstart_ms")))
              .withColumn("window_end", epoch_ms_to_time(F.col("wend_ms"))))


def lateness_classes(classified: DataFrame) -> DataFrame:
    """The per-reading class table."""
    return classified.select("kafka_partition", "kafka_offset", "id", "ts", "window_start", "class")


def on_time_window_sums(classified: DataFrame) -> DataFrame:
    """Windows as first fired: the sum of each window's on-time readings.

    Later readings are dropped, so each window is published exactly once.
    """
    return (classified.where(F.col("class") == "on_time")
            .groupBy("id", "window_start", "window_end")
            .agg(F.sum("vc").alias("vc")))


def allowed_lateness_emissions(classified: DataFrame) -> DataFrame:
    """Every result the window emits: the first firing, then one per late update.

    Emission 0 is the on-time sum (if any on-time reading exists); each late update,
    in arrival order, emits the on-time sum plus all late updates up to it. Only the
    late updates are ordered, and only within their own ``(id, window)``.
    """
    base = classified.where(F.col("class").isin("on_time", "late_update"))
    on_time = (base.where(F.col("class") == "on_time")
               .groupBy("id", "window_start", "window_end")
               .agg(F.sum(F.col("vc")).alias("base")))
    w = Window.partitionBy("id", "window_start").orderBy(*ARRIVAL_ORDER)
    late = (base.where(F.col("class") == "late_update")
            .select("id", "window_start", "window_end", *ARRIVAL_ORDER,
                    F.row_number().over(w).alias("k"),
                    F.sum(F.col("vc")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")))
    late = late.join(on_time, ["id", "window_start", "window_end"], "left")
    late_rows = late.select(
        "id", "window_start", "window_end",
        F.when(F.col("base").isNull(), F.col("k") - 1).otherwise(F.col("k")).cast("int").alias("emission"),
        (F.coalesce(F.col("base"), F.lit(0.0)) + F.col("run")).cast("double").alias("vc"))
    first = on_time.select("id", "window_start", "window_end", F.lit(0).alias("emission"),
                           F.col("base").cast("double").alias("vc"))
    return first.unionByName(late_rows)


def too_late_rows(classified: DataFrame) -> DataFrame:
    """Side output: readings whose window was already discarded."""
    return classified.where(F.col("class") == "too_late")


def late_corrections(classified: DataFrame) -> DataFrame:
    """Each too-late reading as a correction row ``(id, vc, stt, edt)`` for its own window."""
    return (too_late_rows(classified)
            .select("kafka_partition", "kafka_offset", "id", "vc",
                    F.date_format("window_start", TIME_FORMAT).alias("stt"),
                    F.date_format("window_end", TIME_FORMAT).alias("edt")))


def window_results(classified: DataFrame, agg: str = "sum") -> DataFrame:
    """Final window results over on-time and late-update readings, as ``(id, stt, edt, vc)``."""
    base = classified.where(F.col("class").isin("on_time", "late_update"))
    value = (F.sum("vc") if agg == "sum" else F.max("vc"))
    return (base.groupBy("id", "window_start", "window_end").agg(value.alias("vc"))
            .select("id", F.date_format("window_start", TIME_FORMAT).alias("stt"),
                    F.date_format("window_end", TIME_FORMAT).alias("edt"), "vc"))


def lateness_summary(classified: DataFrame) -> DataFrame:
    """Per sensor: how many readings were on time, late updates or too late."""
    def n(c):
        return F.count(F.when(F.col("class") == c, F.lit(1))).alias(f"n_{c}")
    return classified.groupBy("id").agg(n("on_time"), n("late_update"), n("too_late"))


def watermark_crossings(readings: DataFrame, delay_ms: int) -> DataFrame:
    """For each window end ``E``: ``cross_ts``, the arrival time at which the watermark passed it.

    That is the earliest arrival of any reading whose ``ts`` is at least ``E + delay``. So each
    reading counts for the latest end that it passes, Spark keeps the earliest of these map-side,
    and only one row per window end is scanned in order. Copies of readings change nothing.
    """
    size = F.col("wend_ms") - F.col("wstart_ms")
    passed = F.col("ts") - delay_ms
    marks = F.array(F.struct((passed - F.pmod(passed, size)).alias("wend_ms"), "arrival_ts"),
                    F.struct("wend_ms", F.lit(None).cast("timestamp").alias("arrival_ts")))
    ends = readings.select(F.inline(marks)).groupBy("wend_ms").agg(F.min("arrival_ts").alias("arrival_ts"))
    later = Window.partitionBy().orderBy(F.desc("wend_ms"))
    return ends.select("wend_ms", F.min("arrival_ts").over(later).alias("cross_ts"))


def idle_window_close(classified: DataFrame, delay_ms: int = 2000, grace_ms: int = 32_000,
                      copies: DataFrame | None = None) -> DataFrame:
    """Window sums that fire on the watermark or on a wall-clock deadline, whichever is first.

    The deadline is ``window end - 1 ms + grace`` on the arrival clock, so a window of
    an idle stream still closes. Readings dropped by the watermark (not on time) never
    count. The first emission (0) carries the on-time readings that arrived by the
    firing; the window's state is kept, so each on-time reading arriving after a
    deadline firing fires it again with the sum so far. Columns: ``id, window_start,
    window_end, emission, fire_ts, fired_by, vc``. ``copies`` are the same readings with
    their windows, possibly with redelivered ones, to find the watermark's crossings in.
    """
    on_time = classified.where(F.col("class") == "on_time")
    cross = watermark_crossings(classified if copies is None else copies, delay_ms)
    deadline = F.timestamp_micros((F.col("wend_ms") - 1 + grace_ms) * 1000)
    w = (on_time.join(cross, "wend_ms", "left")
         .withColumn("deadline", deadline)
         .withColumn("fire_at", F.least(F.coalesce(F.col("cross_ts"), F.col("deadline")), F.col("deadline")))
         .withColumn("fired_by", F.when(F.col("cross_ts").isNotNull() & (F.col("cross_ts") <= F.col("deadline")),
                                        F.lit("watermark")).otherwise(F.lit("deadline")))
         .withColumn("late", F.col("arrival_ts") > F.col("fire_at")))
    # A window's readings in one order: those of its first firing, then each that fires it again.
    order = Window.partitionBy("id", "window_start").orderBy("late", *ARRIVAL_ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    late = F.col("late")
    rows = w.select("id", "window_start", "window_end", "arrival_ts", "fire_at", "fired_by", "late",
                    F.sum("vc").over(so_far).alias("vc"),
                    F.count(F.when(late, 1)).over(so_far).alias("k"),
                    F.count(F.when(~late, 1)).over(so_far).alias("n_first"),
                    F.lead("late", 1, True).over(order).alias("last"))
    return rows.where(late | F.col("last")).select(
        "id", "window_start", "window_end",
        F.when(late & (F.col("n_first") == 0), F.col("k") - 1).otherwise(F.col("k")).cast("int").alias("emission"),
        F.when(late, F.col("arrival_ts")).otherwise(F.col("fire_at")).alias("fire_ts"),
        F.when(late, F.lit("deadline")).otherwise(F.col("fired_by")).alias("fired_by"),
        F.col("vc").cast("double").alias("vc"))
