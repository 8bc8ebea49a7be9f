"""Toxicity scores from a sparse linear model of hashed words, word pairs and skip-pairs.

The model is a logistic regression fitted with FTRL-proximal: every weight has its own
learning rate, and an L1 penalty keeps most weights at zero. What is left is a short list that
goes to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.text_arrays import Words, mix, text_slices

#: Hashed features, and labelled documents that the model is fitted on at most.
FEATURES = 1 << 22
SAMPLE = 10_000
STEM = 5
#: A feature must occur in this many labelled documents.
LEAST = 3


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield ``(row, feature, rows)`` for slices of texts, a row for each occurrence.

    Words are runs of letters, in lower case. Beside single words there are their first
    ``STEM`` bytes, for inflected forms, pairs of neighbours, and pairs with one word between.
    """
    for first, last, data, offsets in text_slices(column):
        words = Words(data, offsets, letters_only=True)
        rows, found = [words.row, words.row], [words.hash, mix(words.hashes(STEM))]
        for gap in (1, 2):
            same = words.row[gap:] == words.row[:-gap]
            rows.append(words.row[gap:][same])
            found.append(mix(words.hash[:-gap][same] * np.uint64(2 * gap + 1)
                             + words.hash[gap:][same]))
        yield (np.concatenate(rows), (np.concatenate(found) >> np.uint64(42)).astype(np.int64),
               last - first)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 8, rate: float = 2.0,
             l1: float = 5.0, l2: float = 0.1) -> np.ndarray:
    """Weights of binary features by FTRL-proximal. The last weight is the constant term."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    order = np.random.default_rng(7)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        small = np.abs(z[at]) <= l1
        return np.where(small, 0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], FEATURES)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += slope ** 2
    return weights(slice(None))


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights, from rows of ``text`` and ``toxic`` (0 or 1).

    At most ``sample`` rows are used, picked by a hash of the text. One task fits them.
    """
    ship(labelled.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            labels += batch.column(1).to_pylist()
            for row, feature, rows in features(batch.column(0)):
                keys = np.unique(row * FEATURES + feature)
                examples += np.split((keys % FEATURES).astype(np.int32),
                                     np.searchsorted(keys // FEATURES, np.arange(1, rows)))
        seen = np.bincount(np.concatenate([*examples, np.empty(0, np.int32)]).astype(np.int32),
                           minlength=FEATURES)
        weights = fit_ftrl([x[seen[x] >= LEAST] for x in examples], np.array(labels))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])],
                                         names=["feature", "weight"])

    rows = (labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
            .orderBy(F.xxhash64("text"), "toxic").limit(sample).coalesce(1))
    table = rows.mapInArrow(fit, "feature long, weight double").toArrow()
    return table["feature"].to_numpy(), table["weight"].to_numpy()


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text"
                    ) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a row's whole text is toxic.

    Null and empty texts get the score of a text without any known word. All columns stay,
    but for an earlier ``score``, which is replaced.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("score")
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES + 1, dtype=np.float32)
        weights[shared.value[0]] = shared.value[1]
        for batch in batches:
            scores = [np.empty(0)]
            for row, feature, rows in features(batch.column(at)):
                weighty = weights[feature] != 0
                keys = np.unique(row[weighty] * FEATURES + feature[weighty])
                total = np.bincount(keys // FEATURES, weights[keys % FEATURES], rows)
                scores.append(1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def fold(doc_id: str, folds: int) -> F.Column:
    """A stable fold of each document, from 0 to ``folds`` - 1."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample`` labelled ids outside the held-out fold.

    The ids are picked by a hash, before any text is read, so no text is shuffled. Of differing labels for
    one document the toxic one counts.
    """
    labels = (labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels is held out for testing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(labelled_documents(docs, labels))
    scored = toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
