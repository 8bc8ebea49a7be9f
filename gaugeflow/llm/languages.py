"""Language identification in two steps: first the family, then the language within it.

Languages whose letter sequences are alike form a family; families come from the training
texts, not from a list. Linear support vector machines, one for each pair of families and for
each pair of languages within a family, then vote on hashed three-byte sequences.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.text_arrays import text_slices
from gaugeflow.llm.toxicity import fold

#: Hashed three-byte sequences, and texts of each language that the model is fitted on at most.
FEATURES = 1 << 13
SAMPLE = 400

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
# All that separates words, digits and signs counts as one blank.
_LOWER[:65] = _LOWER[91:97] = _LOWER[123:128] = 32


class Machine(NamedTuple):
    """One linear separator: positive for ``left``, negative for ``right``."""

    left: tuple[str, ...]
    right: tuple[str, ...]
    weights: np.ndarray
    constant: float


def sequences(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed three-byte sequences of slices of texts, and the bounds of each text.

    Each text stands between blanks, so every text has at least one sequence.
    """
    for first, last, data, offsets in text_slices(column):
        rows = last - first
        padded = np.full(len(data) + 3 * rows, 32, dtype=np.uint32)
        shift = np.repeat(np.arange(rows) * 3 + 1, np.diff(offsets))
        padded[np.arange(len(data)) + shift] = _LOWER[data]
        code = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
        yield ((code * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64),
               offsets + 3 * np.arange(rows + 1))


def profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """The share of each sequence in each text."""
    for found, bounds in sequences(column):
        for a, b in itertools.pairwise(np.minimum(bounds, len(found))):
            yield (np.bincount(found[a:b], minlength=FEATURES) / max(1, b - a)).astype(np.float32)


def fit_machine(rows: np.ndarray, side: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge) by accelerated gradient descent.

    ``side`` is 1 or -1. Both sides weigh the same, whatever their sizes.
    """
    scale = (1 / np.sqrt(rows.mean(0) + 1e-4)).astype(np.float32)
    x = np.hstack([rows * scale, np.ones((len(rows), 1), np.float32)])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    share = share.astype(np.float32)
    step = 1 / (2 * np.einsum("ij,ij,i->", x, x, share) + 1e-3)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        short = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead - step * (1e-3 * ahead - 2 * x.T @ (share * side * short))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1] * scale, float(w[-1])


def families(means: dict[str, np.ndarray]) -> list[tuple[str, ...]]:
    """Languages in about as many groups as each group has members, the most alike together."""
    groups = [(x,) for x in sorted(means)]

    def likeness(pair: tuple[tuple[str, ...], tuple[str, ...]]) -> float:
        return np.mean([np.sqrt(means[a] * means[b]).sum() for a in pair[0] for b in pair[1]])

    while len(groups) ** 2 > len(means) and len(groups) > 1:
        nearest = max(itertools.combinations(groups, 2), key=likeness)
        groups = [g for g in groups if g not in nearest] + [tuple(sorted(sum(nearest, ())))]
    return sorted(groups)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> list[Machine]:
    """Fit the machines on rows of ``text`` and ``lang``.

    At most ``sample`` texts of each language are used, picked by a hash of the text. Each
    machine is fitted by its own task.
    """
    ship(labelled.sparkSession)
    known = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "text", "lang", F.xxhash64("text").alias("hash"))
    # Hashes decide first, so only the chosen texts leave their task.
    order = Window.partitionBy("lang").orderBy("hash")
    ranked = known.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order))
    last = ranked.where(F.col("place") <= sample).groupBy("lang").agg(F.max("hash").alias("last"))
    chosen = known.join(last, "lang").where("hash <= last").dropDuplicates(["lang", "hash"])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in profiles(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())],
                                             names=["lang", "profile"])

    def mean(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": key, "mean": [_stacked(group["profile"]).mean(0).tobytes()]})

    rows = chosen.select("text", "lang").mapInArrow(profile, "lang string, profile binary").cache()
    means = {r["lang"]: np.frombuffer(r["mean"], np.float32) for r in
             rows.groupBy("lang").applyInPandas(mean, "lang string, mean binary").collect()}
    groups = families(means)
    tasks = [*itertools.combinations(groups, 2), *(((a,), (b,)) for g in groups
                                                   for a, b in itertools.combinations(g, 2))]
    if not tasks:
        return [Machine(tuple(means), (), np.zeros(FEATURES, np.float32), 1.0)] if means else []

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        weights, constant = fit_machine(_stacked(group["profile"]), group["side"].to_numpy())
        return pd.DataFrame({"task": key, "constant": [constant],
                             "weights": [weights.astype(np.float32).tobytes()]})

    roles = labelled.sparkSession.createDataFrame(
        [(k, name, side) for k, pair in enumerate(tasks) for side, names in zip((1, -1), pair)
         for name in names], "task int, lang string, side int")
    fitted = (rows.join(roles, "lang").groupBy("task")
              .applyInPandas(fit, "task int, constant double, weights binary").collect())
    rows.unpersist()
    return [Machine(*tasks[r["task"]], np.frombuffer(r["weights"], np.float32), r["constant"])
            for r in sorted(fitted)]


def _stacked(profile: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profile), np.float32).reshape(-1, FEATURES)


def _winner(options: list[tuple[str, ...]], machines: list[Machine], votes: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """The option with the best weakest vote in each row, and that vote."""
    weakest = np.ones((len(votes), len(options)))
    for k, option in enumerate(options):
        for m, vote in zip(machines, votes.T):
            if option in (m.left, m.right) and {m.left, m.right} <= set(options):
                weakest[:, k] = np.minimum(weakest[:, k], vote if option == m.left else 1 - vote)
    best = weakest.argmax(1)
    return best, weakest[np.arange(len(best)), best]


def decide(margins: np.ndarray, machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score (0 to 1) of each row from the machines' margins: family first."""
    votes = 1 / (1 + np.exp(-4 * np.clip(margins, -8, 8)))
    sides = {side for m in machines for side in (m.left, m.right) if side}
    groups = sorted(g for g in sides if not any(set(g) < set(other) for other in sides))
    family, score = _winner(groups, machines, votes)
    names = np.empty(len(votes), dtype=object)
    for k, group in enumerate(groups):
        rows = family == k
        best, sure = _winner([(x,) for x in group], machines, votes[rows])
        names[rows], score[rows] = np.array(group, dtype=object)[best], score[rows] * sure
    return names, score


def predicted_languages(docs: DataFrame, machines: list[Machine], text: str = "text",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and its ``score`` from 0 to 1, for every whole text.

    A text that is null, empty or without a letter gets ``und`` and a score of 0, and so does
    every text if there was nothing to learn from.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(machines)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for found, bounds in sequences(batch.column(0)) if shared.value else ():
                lengths = np.maximum(np.diff(np.minimum(bounds, len(found))), 1)
                margins = np.stack([
                    np.add.reduceat(m.weights[found], bounds[:-1]) / lengths + m.constant
                    for m in shared.value], axis=1)
                lang, score = decide(margins, shared.value)
                names += lang.tolist()
                scores += score.tolist()
            letters = np.array(batch.column(1)) & bool(shared.value)
            names = np.where(letters, names or "und", "und")
            scores = np.where(letters, scores or 0.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(names.tolist(), pa.string()), pa.array(scores)],
                names=[*batch.schema.names[2:], "lang_pred", "score"])

    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(text).alias("_text"), letter.alias("_letter"), *keep)
    result = docs.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predict, result)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A third of the documents is held out for testing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    machines = fit_languages(docs.where(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    found = predicted_languages(docs, machines, keep=("doc_id",))
    return found.select("doc_id", held_out, "lang_pred", "score")
