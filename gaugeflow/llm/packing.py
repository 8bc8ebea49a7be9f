"""Packing of tokenized documents into training sequences of a fixed length.

Sum-of-squares packing: a piece goes where the squared counts of open sequences per
remaining gap become smallest. That keeps gaps of many sizes open, so later pieces find one
that they fill exactly.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.vocabulary import Pretokens, Vocabulary, default_vocabulary


class Encoder:
    """Token ids of texts. The tokenizer encodes each distinct pre-token once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()
        vocabulary = Vocabulary(path)
        self._pretokens = Pretokens(vocabulary.special, self._learn, self._forget)

    def _forget(self) -> None:
        self._ids, self._starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        lengths, found = [], []
        # The library's results take much more memory than their ids, so a few are made at a time.
        for some in itertools.batched(new, 2000):
            ids = [x.ids for x in self._tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
        self._starts = np.concatenate([self._starts, np.cumsum(np.concatenate(lengths)) + len(self._ids)])
        self._ids = np.concatenate([self._ids, *found])

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for numbers, bounds in self._pretokens.numbered(texts):
            starts, lengths = self._starts[numbers], np.diff(self._starts)[numbers]
            running = np.append(0, np.cumsum(lengths))
            ids = self._ids[np.repeat(starts - running[:-1], lengths) + np.arange(running[-1])]
            yield from np.split(ids, running[bounds[1:-1]])


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept between its tasks."""
    return Encoder(path)


class OpenSequences:
    """Sequences that still have room, by the size of their gap."""

    def __init__(self, size: int, first_id: int) -> None:
        self._size, self._next = size, first_id
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self._counts = np.zeros(size + 1, dtype=np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        size, counts = self._size, self._counts
        # Change of the sum of squares: a gap of this size less, a smaller one more.
        change = 1 - 2 * counts[length:]
        change[1:] += 2 * counts[1:size - length + 1] + 1
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * counts[size - length] + 1 if length < size else 0
        gap = length + int(np.argmin(change))
        if gap == size:
            sequence, self._next = self._next, self._next + 1
        else:
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, size - gap


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of at most ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null or empty text gives a piece
    with the end id alone.
    """
    ship(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(row, k, at, len(part := ids[at:at + size]), zlib.crc32(part.tobytes()))
                         for k, at in enumerate(range(0, len(ids), size))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(doc_id, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Rows are dealt evenly over the shuffle partitions. Each partition packs its own, longest
    first, and holds nothing but the ids of its open sequences.
    """
    ship(pieces.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        room = OpenSequences(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [room.place(n) for n in batch.column("length").to_pylist()]
            sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names, "sequence_id", "offset"])

    keys = ["doc_id", "piece", "ids_crc32"]
    placed = pieces.repartition(*keys).sortWithinPartitions(F.desc("length"), *keys)
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                                 "offset": F.lit(0).cast("long")}).schema
    return placed.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(token_pieces(docs, default_vocabulary()))
