"""Token counts of whole texts under a BPE vocabulary.

Distinct pre-tokens are merged together as ragged numpy arrays: each step finds the
lowest-ranked pair of every pre-token and applies all of them at once, until no pair of the
vocabulary is left. The surviving symbols are the tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.vocabulary import Pretokens, Vocabulary, default_vocabulary

_NO_RANK = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeRanks:
    """Merges of a vocabulary as sorted arrays, applied to many pre-tokens at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.model["vocab"]
        end = vocabulary.model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in vocabulary.model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        self._order = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self._inner = np.array([ids[c] for c in _byte_symbols()], dtype=np.int64)
        self._final = np.array([ids[c + end] for c in _byte_symbols()], dtype=np.int64)
        self._special = vocabulary.special

    def counts(self, pretokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token (none is empty)."""
        raw = [b"?" if x in self._special else x.encode("utf-8", "replace") for x in pretokens]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        owner = np.repeat(np.arange(len(raw)), length)
        symbols = self._inner[data]
        final = np.cumsum(length) - 1
        symbols[final] = self._final[data[final]]
        done = np.zeros(len(raw), dtype=np.int64)
        while len(symbols):
            symbols, owner, ended = self._step(symbols, owner, len(raw))
            done += ended
        return done

    def _step(self, symbols: np.ndarray, owner: np.ndarray, n: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the lowest pair of every sequence. Sequences without one are counted and leave."""
        pairs = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        known = (self._pairs[at] == pairs) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, self._order[at], _NO_RANK), _NO_RANK)
        lowest = np.full(n, _NO_RANK)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest[owner[starts]] = np.minimum.reduceat(rank, starts)
        chosen = (rank == lowest[owner]) & (rank != _NO_RANK)
        # In a run such as "aaa" only every other pair can merge, counted from the left.
        place = np.arange(len(chosen))
        begins = chosen & ~np.append(False, chosen[:-1])
        since = place - np.maximum.accumulate(np.where(begins, place, 0))
        chosen &= since % 2 == 0
        symbols = np.where(chosen, self._merged[np.where(chosen, rank, 0)], symbols)
        ended = lowest[owner] == _NO_RANK
        stays = ~ended & ~np.append(False, chosen[:-1])
        return symbols[stays], owner[stays], np.bincount(owner[ended], minlength=n)


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of pre-tokens met before."""

    def __init__(self, path: str) -> None:
        vocabulary = Vocabulary(path)
        self._ranks = MergeRanks(vocabulary)
        self._counts = np.empty(0, np.int64)
        self._pretokens = Pretokens(vocabulary.special, self._learn, self._forget)

    def _learn(self, new: list[str]) -> None:
        self._counts = np.concatenate([self._counts, self._ranks.counts(new)])

    def _forget(self) -> None:
        self._counts = np.empty(0, np.int64)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        totals = [np.empty(0, np.int64)]
        for numbers, bounds in self._pretokens.numbered(texts):
            running = np.append(0, np.cumsum(self._counts[numbers]))
            totals.append(np.diff(running[bounds]))
        return np.concatenate(totals)


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter for each worker process, kept between its tasks."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ()
                 ) -> DataFrame:
    """Columns ``keep`` of each row with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``vocabulary`` is a tokenizer file that every executor can read. A null text counts as
    empty, with no tokens. Special tokens written inside a text count as one token each.
    Repeated rows are counted each on its own; an empty table gives an empty result.
    """
    ship(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            totals = counter(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(totals, pa.int64())],
                                             names=[*batch.schema.names[1:], "n_tokens"])

    sizes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col(text).alias("_text"), *keep, sizes)
    result = rows.drop("_text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(count, result)


def document_token_counts(spark: SparkSession, folder: str, longest: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``longest`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (token_counts(docs, default_vocabulary(), keep=("doc_id",))
            .withColumn("over_limit", F.col("n_tokens") > longest))
