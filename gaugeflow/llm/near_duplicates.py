"""Groups of near-duplicate texts, found with an LSH forest and confirmed on full word sets.

Every distinct set of word shingles gets 64 MinHash minima: eight signatures of eight minima
each. Sorted by a signature, similar sets stand side by side, and the longer the common prefix,
the more similar they are. A prefix shared by few sets is a small region whose neighbours are
compared at once; where a prefix is crowded, longer prefixes split it into smaller regions. In
each region, however large, every set is also compared with the region's centre, the one whose
minima most other sets share. That finds the original of thousands of edited copies, without
comparing the copies with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.components import components
from gaugeflow.llm.shipping import ship
from gaugeflow.llm.storage import saved
from gaugeflow.llm.text_arrays import Words, mix, shingles, text_slices

TREES, DEPTH = 8, 8
#: Prefix lengths that make regions, and the size up to which neighbours in one are compared.
PREFIXES = (1, 2, 4, 8)
REGION = 256
#: Neighbours on one side that a set is compared with in each region.
NEIGHBOURS = 2
#: Pairs whose estimated similarity is further than this below the limit are not confirmed. It
#: is five standard deviations of an estimate from 64 minima.
MARGIN = 0.22

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle hashes of slices of texts, and the bounds of each text."""
    for _, _, data, offsets in text_slices(column):
        yield shingles(Words(data, offsets), size)


def _set_id(members: np.ndarray) -> bytes:
    sums = members.sum(dtype=np.uint64), mix(members + _SEEDS[0]).sum(dtype=np.uint64)
    return np.array(sums, dtype=np.uint64).tobytes()


def shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """``set_id`` and ``members``, the sorted distinct shingle hashes, of a column of texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(hashes[a:b]) for hashes, bounds in _sets(batch.column(0), size)
                     for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, found), pa.binary()),
                 pa.array([x.tobytes() for x in found], pa.binary())], names=["set_id", "members"])

    return texts.mapInArrow(collect, "set_id binary, members binary")


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, set_id, n_shingles, signature`` of each text.

    ``set_id`` is the same for equal sets of shingles, and null for texts without words.
    """
    ship(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, signatures = [], [], []
            for hashes, bounds in _sets(batch.column(1), size):
                full = bounds[1:] > bounds[:-1]
                least = np.zeros((len(full), len(_SEEDS)), dtype=">u4")
                if full.any():
                    for k, seed in enumerate(_SEEDS):
                        values = (hashes ^ seed) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
                        least[full, k] = np.minimum.reduceat(values, bounds[:-1][full])
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    members = np.unique(hashes[a:b])
                    counts.append(len(members))
                    ids.append(_set_id(members) if a < b else None)
                    signatures.append(least[row].tobytes() if a < b else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "set_id", "n_shingles", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, set_id binary, n_shingles long, signature binary")


def _weights(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id`` and ``weight``: how often other sets have the same minima, over all 64.

    Only sets that share two minima in a row with another one get a weight.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(TREES * DEPTH - 1))).alias("place")
    shared = rows.where("depth = 2").select("set_id").distinct().join(sets, "set_id")
    minima = shared.select("set_id", "signature", places).select("set_id", F.xxhash64(
        "place", F.substring("signature", F.col("place") * 4 + 1, F.lit(4))).alias("minimum"))
    counts = minima.groupBy("minimum").agg(F.count("*").alias("n")).where("n > 1")
    return minima.join(counts, "minimum").groupBy("set_id").agg(F.sum("n").alias("weight"))


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``set_id`` to compare: neighbours in small regions, and centres."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = sets.select("set_id", "signature", trees.alias("tree"))
    label = F.substring("signature", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * DEPTH))
    rows = rows.select("set_id", "tree", label.alias("label"),
                       F.explode(F.array(*map(F.lit, PREFIXES))).alias("depth"))
    prefix = F.substring("label", F.lit(1), F.col("depth") * 4)
    rows = rows.withColumn("region", F.xxhash64("tree", "depth", prefix))
    sizes = rows.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    rows = saved(rows.join(sizes, "region"))

    weighted = rows.select("region", "set_id").join(_weights(rows, sets), "set_id", "left")
    # Sets of equal weight take turns, so that the original is the centre of some region.
    turn = F.xxhash64("region", "set_id").alias("turn")
    centres = weighted.groupBy("region").agg(
        F.max(F.struct("weight", turn, "set_id"))["set_id"].alias("centre"))
    central = rows.join(centres, "region").select("set_id", "centre")

    near = Window.partitionBy("region").orderBy("label", "set_id")
    small = rows.where(F.col("size") <= REGION)
    others = [F.lag("set_id", k).over(near) for k in range(1, NEIGHBOURS + 1)]
    beside = (small.select("set_id", F.array(*others).alias("others"))
              .select("set_id", F.explode("others")))
    pairs = central.union(beside).toDF("a", "b").where("a != b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose signatures agree in so many minima that they may be similar enough."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32)
                           .reshape(-1, TREES * DEPTH) for k in (2, 3))
            near = pa.array((left == right).mean(1) >= similarity - MARGIN)
            yield batch.select(["a", "b"]).filter(near)

    signatures = sets.select("set_id", "signature")
    return (pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
            .select("a", "b", "sa", "sb").mapInArrow(estimate, "a binary, b binary"))


def similar_sets(docs: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between different shingle sets that share ``percent`` of their union."""
    sets = saved(sketched.where("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"), F.min("doc_id").alias("holder")))
    pairs = saved(_alike(candidate_pairs(sets), sets, percent / 100))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = needed.join(sets, "set_id").select("holder").distinct()
    texts = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    members = saved(shingle_sets(texts.select("text"), size))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.concatenate([np.frombuffer(left, np.uint64),
                                       np.frombuffer(right, np.uint64)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.join(members.toDF("a", "ma"), "a").join(members.toDF("b", "mb"), "b")
            .select("a", "b", "ma", "mb").mapInArrow(confirm, "a binary, b binary"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Texts are linked if their sets of ``size``-word shingles share at least ``percent`` of their
    union. ``component_id`` is the smallest id that links lead to, and ``kept`` marks the row
    that has it. Words are split at white space, and A to Z count as lower case. A text with
    fewer words is one shingle; one without words, or null, has none and stays alone.

    Rows are told apart by their text, so repeated ids are harmless. A missing id never stands
    for a group that has one; a group without any id has no ``component_id`` and is kept.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = saved(sketches(rows, size))
    groups = components(similar_sets(rows, sketched, size, percent))
    sized = sketched.select("doc_id", "set_id", "n_shingles").join(
        groups.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    sized = sized.withColumn("root", F.coalesce("root", "set_id"))
    least = sized.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    result = sized.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
        .alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, size=3, percent=85)
