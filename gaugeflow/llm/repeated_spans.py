"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are compared by their first bytes, on a difference cover: of every 133 places of a text
only twelve are sampled, yet for any two equal strings some sampled place of one meets a sampled
place of the other. First the sampled suffixes are named by the bytes that follow and the names
sorted; only near names found twice are the remaining suffixes named, by their whole prefix of
200 bytes, and sorted in turn. Equal neighbours are repeats.

Texts are kept in blocks of a few megabytes. A block sends each name once, so a passage that
millions of documents share weighs no more than one that every block holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship
from gaugeflow.llm.storage import saved
from gaugeflow.llm.text_arrays import mix, text_slices

#: Every difference modulo the period is the difference of two of these places.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
BLOCK_BYTES = 4 << 20
#: Text whose names are sorted in one group.
GROUP_BYTES = 8 << 20

_BASE = 0x5851F42D4C957F2D
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SAMPLED = np.isin(np.arange(PERIOD), COVER)


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[:1] = 1
    return np.cumprod(values)


class Block:
    """Several texts as one byte string, with the hashes of the strings in it."""

    def __init__(self, data: bytes, sizes: list[int], length: int) -> None:
        self.data, self.length = np.frombuffer(data, np.uint8), length
        self.bounds = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
        self._sums = np.append(np.uint64(0), np.cumsum(
            _BYTES[self.data] * _powers(_BASE, len(self.data))))
        self._back = _powers(pow(_BASE, -1, 1 << 64), len(self.data) + 1)

    def names(self, places: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """A hash of the bytes from each place on."""
        return mix((self._sums[places + length] - self._sums[places]) * self._back[places])

    def texts(self) -> np.ndarray:
        """A hash of each whole text that is long enough to hold a repeat, else 0."""
        sizes = np.diff(self.bounds)
        return np.where(sizes >= self.length, self.names(self.bounds[:-1], sizes) | np.uint64(1),
                        np.uint64(0))

    def sampled(self) -> np.ndarray:
        """Places of the difference cover, counted from each text's start."""
        short = self.length - PERIOD + 1
        return np.concatenate([np.empty(0, np.int64), *(
            a + np.flatnonzero(np.resize(_SAMPLED, max(0, b - a - short + 1)))
            for a, b in zip(self.bounds[:-1], self.bounds[1:]))])

    def near(self, places: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Starts of full-length strings in ``texts`` with one of ``places`` in their first period."""
        marks = np.zeros(len(self.data) + 1, np.int32)
        marks[places + 1] = 1
        marks = np.cumsum(marks, dtype=np.int32)
        starts = np.concatenate([np.empty(0, np.int64), *(
            np.arange(self.bounds[k], self.bounds[k + 1] - self.length + 1) for k in texts)])
        return starts[marks[starts + PERIOD] > marks[starts]]


#: Kinds of names, and the bytes kept of each beside its group: a name of a sampled place only
#: leads to a closer look, the others decide.
SAMPLE, TEXT, STRING = 0, 1, 2
WIDTHS = {SAMPLE: 4, TEXT: 8, STRING: 6}


def _dealt(kind: int, block: int, names: np.ndarray, groups: int) -> Iterator[tuple]:
    """Rows of sorted names by group. Names that the block holds twice come first."""
    names, counts = np.unique(names, return_counts=True)
    order, group, short = _in_order(kind, names, counts, groups)
    twice = (counts > 1)[order]
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
    for a, b in zip(edges, [*edges[1:], len(group)]):
        yield kind, int(group[a]), block, int(twice[a:b].sum()), _packed(short[a:b], WIDTHS[kind])


def _in_order(kind: int, names: np.ndarray, counts: np.ndarray,
              groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which a block's names are dealt, and their groups and short names in it."""
    group, short = _split(kind, names, groups)
    order = np.lexsort((short, counts == 1, group))
    return order, group[order], short[order]


def _split(kind: int, names: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each name, and the part of it that is sorted there."""
    mixed = mix(names + np.uint64(kind))
    return mixed % np.uint64(groups), names & np.uint64((1 << 8 * WIDTHS[kind]) - 1)


def _in_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _packed(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return values.view(np.uint64).ravel()


def _found_twice(names: DataFrame) -> DataFrame:
    """``block, found``: which names of each block occur twice or more anywhere.

    That is a bit for each name, in the order in which the block dealt them, since the names
    themselves would be many times larger. Of the texts among them, ``first`` marks those that
    no earlier block holds.
    """

    def compare(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        table = table.sort_by("block")
        parts = [_unpacked(x.as_py(), WIDTHS[kind]) for x in table["names"]]
        twice = [p[:n] for p, n in zip(parts, table["twice"].to_pylist())]
        every = np.sort(np.concatenate([*parts, *twice]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        found = [_in_sorted(p, repeated) for p in parts]
        first = [np.zeros(0, dtype=bool)] * len(parts)
        if kind == TEXT:
            marked = np.flatnonzero(np.concatenate(found))
            _, at = np.unique(np.concatenate(parts)[marked], return_index=True)
            earliest = np.zeros(sum(map(len, parts)), dtype=bool)
            earliest[marked[at]] = True
            first = np.split(earliest, np.cumsum([len(p) for p in parts])[:-1])
        packed = ([np.packbits(x).tobytes() if x.any() else b"" for x in column] for column in (found, first))
        return pa.table([table["block"], table["kind"], table["bucket"],
                         *(pa.array(x, pa.binary()) for x in packed)],
                        names=["block", "kind", "bucket", "found", "first"])

    rows = names.groupBy("kind", "bucket").applyInArrow(
        compare, "block long, kind long, bucket long, found binary, first binary")
    return rows.where(F.length("found") > 0).groupBy("block").agg(
        F.collect_list(F.struct("kind", "bucket", "found", "first")).alias("found"))


def _among(names: np.ndarray, kind: int, found: list[dict] | None, groups: int,
           field: str = "found") -> np.ndarray:
    """Which names were marked. They have to be all those that the block dealt."""
    names, own, counts = np.unique(names, return_inverse=True, return_counts=True)
    order, group, _ = _in_order(kind, names, counts, groups)
    marked = np.zeros(len(names), dtype=bool)
    for row in found or []:
        if row["kind"] == kind and row[field]:
            a, b = np.searchsorted(group, np.array([row["bucket"], row["bucket"] + 1], np.uint64))
            marked[order[a:b]] = np.unpackbits(np.frombuffer(row[field], np.uint8), count=b - a)
    return marked[own]


def text_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in rows of some megabytes: ``block, ids, sizes, data``, the last compressed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays([0, len(ids)], ids),
                     pa.array([np.diff(offsets).tolist()], pa.list_(pa.int64())),
                     pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary())], names=["block", "ids", "sizes", "data"])
                number += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(gather, f"block long, ids array<{kind}>, sizes array<long>, data binary")


def _each_block(rows: DataFrame, use: Callable[[Block, dict], Iterator[tuple]], length: int,
                schema: str) -> DataFrame:
    """Rows that ``use`` gives for each block, which is loaded by itself."""
    names = [x.split()[0] for x in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                data = pa.decompress(row.pop("data"), sum(row["sizes"]), "zstd", asbytes=True)
                made = list(use(Block(data, row["sizes"], length), row))
                if made:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*made)))))

    return rows.mapInArrow(apply, schema)


def without_repeated_spans(docs: DataFrame, length: int = 200, text: str = "text",
                           doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each row, in bytes of UTF-8.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else,
    in the same text or another. ``n_spans`` counts the removed runs, ``kept`` is what is left.
    Null and empty texts have nothing to remove; all but one row's texts being gone changes
    nothing for the others, since strings are judged on the input.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    ship(docs.sparkSession)
    short = length - PERIOD + 1
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = saved(text_blocks(rows))
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    groups = 1 + (blocks.select(F.sum(size)).first()[0] or 0) // GROUP_BYTES
    dealt = "kind long, bucket long, block long, twice long, names binary"

    def name_samples(block: Block, row: dict) -> Iterator[tuple]:
        yield from _dealt(SAMPLE, row["block"], block.names(block.sampled(), short), groups)
        texts = block.texts()
        yield from _dealt(TEXT, row["block"], texts[texts > 0], groups)

    def searched(block: Block, found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Which texts are whole repeats, and the numbers of those to compare string by string."""
        names = block.texts()
        long = names > 0
        copies, first, earliest = (np.zeros(len(names), dtype=bool) for _ in range(3))
        copies[long] = _among(names[long], TEXT, found, groups)
        first[np.unique(names, return_index=True)[1]] = True
        earliest[long] = _among(names[long], TEXT, found, groups, "first")
        first &= earliest
        return copies, np.flatnonzero((names > 0) & (first | ~copies))

    def starts(block: Block, found: list[dict] | None, texts: np.ndarray) -> np.ndarray:
        places = block.sampled()
        repeated = _among(block.names(places, short), SAMPLE, found, groups)
        return block.near(places[repeated], texts)

    def name_strings(block: Block, row: dict) -> Iterator[tuple]:
        places = starts(block, row["found"], searched(block, row["found"])[1])
        yield from _dealt(STRING, row["block"], block.names(places, length), groups)

    def remove(block: Block, row: dict) -> Iterator[tuple]:
        copies, texts = searched(block, row["found"])
        places = starts(block, row["found"], texts)
        places = places[_among(block.names(places, length), STRING, row["strings"], groups)]
        change = np.bincount(places, minlength=len(block.data) + 1)
        change[length:] -= np.bincount(places, minlength=len(block.data) + 1)[:-length or None]
        gone = np.cumsum(change)[:-1] > 0
        for key, copied, a, b in zip(row["ids"], copies, block.bounds, block.bounds[1:]):
            lost = gone[a:b] | copied
            runs = int((lost & ~np.append(False, lost[:-1])).sum())
            yield key, int(b - a), int(lost.sum()), runs, block.data[a:b][~lost].tobytes()

    samples = saved(_found_twice(_each_block(blocks, name_samples, length, dealt)))
    near = blocks.join(samples, "block", "left")
    strings = _found_twice(_each_block(near, name_strings, length, dealt))
    strings = saved(strings.withColumnRenamed("found", "strings"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return _each_block(near.join(strings, "block", "left"), remove, length,
                       f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeated_spans(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
