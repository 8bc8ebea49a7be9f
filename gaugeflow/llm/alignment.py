"""Alignment of two tokenizers over the same texts, and how usual each link between their tokens is.

Places where tokens of both vocabularies end cut a text into groups. They are found by divide and
conquer: a common end near the middle splits an interval in two, and an interval without one is a
group. Neither vocabulary has tokens that run from a letter into a blank, so a worker aligns each distinct
word once and keeps its groups.

A link is a token of each side in one group. To count the documents of the whole corpus that hold a
link, texts are taken in blocks of a few megabytes, and each block sends every distinct link once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.piece_encoding import BLANK, Pieces, default_pieces
from gaugeflow.llm.shipping import ship
from gaugeflow.llm.storage import saved

#: Characters of text in a block, and words that a worker remembers before it starts afresh.
BLOCK_CHARS = 4 << 20
REMEMBERED = 400_000

# A word starts with a blank that follows neither white space nor the sign that stands for a blank.
_WORD = re.compile(rf" (?:[^ ]+|(?<![^\s{BLANK}]) )*")
#: What ``align_tokens`` adds for ``with_link_counts``: the number of the text's block, the text's links as
#: places in the block's list of links and how often each occurs; that list, and in how many texts each is.
_LINKED = "block long, places binary, repeats binary, links array<long>, texts array<int>"


def default_byte_pairs() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def common_ends(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indexes in ``left`` of the values that ``right`` has too. Both are in ascending order.

    The middle value of a range is looked up by bisection and splits the range; all ranges of the same
    depth are looked up together.
    """
    shared = np.zeros(len(left), bool)
    first, last = np.zeros(1, np.int64), np.full(1, len(left))
    while len(first := first[(some := first < last)]) and len(right):
        last = last[some]
        middle = (first + last) // 2
        at = np.minimum(np.searchsorted(right, left[middle]), len(right) - 1)
        shared[middle] = right[at] == left[middle]
        first, last = np.stack([first, middle + 1], 1).ravel(), np.stack([middle, last], 1).ravel()
    return np.flatnonzero(shared)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def joined(parts: pa.Array, sizes: np.ndarray, by: str) -> pa.Array:
    """Texts of so many neighbouring parts each."""
    lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), parts)
    return pc.binary_join(lists, pa.scalar(by, parts.type))


class Texts(NamedTuple):
    """Alignment of some texts: tokens on both sides, groups and their text, links, and the texts' links as
    numbers in the list ``links``, ``repeats`` times each. ``places`` has ``spans`` numbers a text."""

    counts: np.ndarray
    groups: pa.Array
    links: np.ndarray
    spans: np.ndarray
    places: np.ndarray
    repeats: np.ndarray


class Aligner:
    """Groups of the tokens of a byte-level vocabulary and of a SentencePiece vocabulary."""

    def __init__(self, byte_pairs: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._first = Tokenizer.from_file(byte_pairs)
        if self._first.normalizer is not None:
            raise ValueError(f"{byte_pairs} changes texts before it splits them, which is not supported")
        self._first.encode_special_tokens = True
        # A byte-level token has a character for each byte.
        self._sizes = np.array([len(self._first.id_to_token(k) or "")
                                for k in range(self._first.get_vocab_size())])
        self._second = SentencePieceProcessor(model_file=pieces)
        names = Pieces(pieces)
        texts = [name.replace(BLANK, " ").encode() for name in names.names]
        for value, k in enumerate(names.bytes):
            texts[k] = bytes([value])
        self._bytes, self._widths = pa.array(texts, pa.large_binary()), np.array(list(map(len, texts)))
        self._decimal = pa.array(map(str, range(max(len(texts), len(self._sizes)))), pa.large_string())
        self._blank = names.ids[BLANK]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        #: Of each known word: tokens on both sides, groups, links. A word without groups cannot be aligned.
        self._counts = np.empty((0, 4), np.int64)
        self._groups: list[pa.Array] = []
        self._links = np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align new words, all at once as if they were one text: the end of a word is a common end."""
        # The library's results take much more memory than their ids, so a few are made at a time.
        first = [x.ids for some in itertools.batched(words, 2000)
                 for x in self._first.encode_batch_fast(list(some), add_special_tokens=False)]
        # The library adds the first blank, but not to an empty text.
        second = [x or [self._blank] for x in self._second.encode([w[1:] for w in words], num_threads=1)]
        (a, a_sizes), (b, b_sizes) = (
            (np.fromiter(itertools.chain.from_iterable(x), np.int64), np.fromiter(map(len, x), np.int64, len(x)))
            for x in (first, second))
        same = pc.equal(joined(self._bytes.take(pa.array(b)), b_sizes, ""),
                        pa.array(words, pa.large_string()).cast(pa.large_binary())).to_numpy(False)
        a, b = a[np.repeat(same, a_sizes)], b[np.repeat(same, b_sizes)]
        a_sizes, b_sizes = a_sizes * same, b_sizes * same
        a_ends, b_ends = np.cumsum(self._sizes[a]), np.cumsum(self._widths[b])
        cuts = common_ends(a_ends, b_ends)
        a_cuts, b_cuts = cuts + 1, np.searchsorted(b_ends, a_ends[cuts]) + 1
        n_a, n_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        owner = np.searchsorted(np.cumsum(a_sizes), a_cuts)
        n_groups, n_links = (np.bincount(owner, x, len(words)).astype(np.int64) for x in (None, n_a * n_b))
        sides = (joined(self._decimal.take(pa.array(x)), n, ",") for x, n in ((a, n_a), (b, n_b)))
        texts = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        within = spread(np.zeros(len(cuts), np.int64), n_a * n_b)
        partners = np.repeat(n_b, n_a * n_b)
        left = np.repeat(a_cuts - n_a, n_a * n_b) + within // partners
        right = np.repeat(b_cuts - n_b, n_a * n_b) + within % partners
        self._known |= zip(words, itertools.count(len(self._known)))
        self._counts = np.concatenate([self._counts, np.stack([a_sizes, b_sizes, n_groups, n_links], 1)])
        self._groups.append(joined(texts, n_groups, ";"))
        self._links = np.concatenate([self._links, a[left] << 32 | b[right]])

    def __call__(self, texts: list[str | None]) -> Texts:
        """Align whole texts. A text that the two sides do not cover alike has no tokens."""
        if len(self._known) > REMEMBERED:
            self._forget()
        words = [_WORD.findall(f" {text}") if text else [] for text in texts]
        every = list(itertools.chain.from_iterable(words))
        if new := list(set(every) - self._known.keys()):
            self._learn(new)
        word = np.fromiter(map(self._known.__getitem__, every), np.int64, len(every))
        row = np.repeat(np.arange(len(texts)), list(map(len, words)))
        del words, every
        odd = np.bincount(row[self._counts[word, 2] == 0], minlength=len(texts)) > 0
        word, row = word[~odd[row]], row[~odd[row]]
        counts = np.stack([np.bincount(row, x, len(texts)).astype(np.int64) for x in self._counts[word].T], 1)
        groups = joined(pa.chunked_array(self._groups, pa.large_string()).take(pa.array(word)).combine_chunks(),
                        np.bincount(row, minlength=len(texts)), ";")

        n_links = self._counts[:, 3]
        starts = np.cumsum(n_links) - n_links
        met = np.flatnonzero(np.bincount(word, minlength=len(n_links)))
        own = spread(starts[met], n_links[met])
        links, found = np.unique(self._links[own], return_inverse=True)
        place = np.zeros(len(self._links), np.int64)
        place[own] = found
        keys = np.sort(np.repeat(row, n_links[word]) * len(links) + place[spread(starts[word], n_links[word])])
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        row, place = np.divmod(keys[firsts], max(1, len(links)))
        return Texts(counts, groups, links, np.bincount(row, minlength=len(texts)), place,
                     np.diff(firsts, append=len(keys)))


@functools.lru_cache(maxsize=1)
def _aligner(byte_pairs: str, pieces: str) -> Aligner:
    """One aligner for each worker process, kept between its tasks."""
    return Aligner(byte_pairs, pieces)


def _linked(number: int, found: Texts) -> list[pa.Array]:
    """The columns of ``_LINKED`` for a block."""
    spans = list(itertools.pairwise([0, *np.cumsum(found.spans).tolist()]))
    # Steps from place to place are small numbers, which compress well.
    steps = np.diff(found.places, prepend=0)
    begins = [a for a, b in spans if a < b]
    steps[begins] = found.places[begins]
    steps, repeats = steps.astype("<i4"), found.repeats.astype("<u4")
    texts = np.bincount(found.places, minlength=len(found.links)).astype(np.int32)
    # The block's own list goes with its first text.
    rest = [None] * (len(spans) - 1)
    return [pa.array([number] * len(spans), pa.int64()),
            pa.array([steps[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([repeats[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([found.links, *rest], pa.list_(pa.int64())), pa.array([texts, *rest], pa.list_(pa.int32()))]


def align_tokens(docs: DataFrame, byte_pairs: str, pieces: str, text: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` of each row with the alignment of its whole text, after a blank.

    ``n_a`` and ``n_b`` count the tokens of the two vocabularies, ``n_groups`` their groups and
    ``n_links`` the links. ``groups`` lists the ids of each group, as in ``1,2|7;3|8,9``. Null and empty
    texts have no tokens, nor have texts that one side cannot give back, such as those with the sign
    that stands for a blank. The other columns are for :func:`with_link_counts`.
    """
    ship(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        aligner, number = _aligner(byte_pairs, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(x.as_py() or "") for x in batch.column(0)])
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1
            for first, last in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
                part = batch.slice(first, last - first)
                found = aligner(part.column(0).to_pylist())
                counted = [pa.array(x) for x in found.counts.T]
                linked = _linked(number, found)
                number += 1
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *counted, found.groups.cast(pa.string()), *linked],
                                                 names=names)

    counted = "n_a long, n_b long, n_groups long, n_links long, groups string"
    added = {x.split()[0]: x.split()[1] for x in f"{counted}, {_LINKED}".split(", ")}
    kept = docs.select(*(c for c in keep if c not in added))
    schema = kept.withColumns({c: F.lit(None).cast(kind) for c, kind in added.items()}).schema
    names = schema.names
    return docs.select(F.col(text).alias("_text"), *kept.columns).mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the link columns of :func:`align_tokens` by how usual a text's links are in all rows.

    A link's count is the number of rows with it. ``count_sum`` adds up the counts of a text's links, and
    ``n_best`` is the number of links whose count is the highest that their first token has.
    """
    spark = aligned.sparkSession
    aligned = saved(aligned)
    asked = aligned.where("links is not null").select(
        F.col("block").alias("owner"), F.posexplode(F.arrays_zip("links", "texts")).alias("place", "at")).select(
        "owner", "place", F.col("at.links").alias("link"), F.col("at.texts").alias("texts"))
    # One token has no more partners than the other vocabulary has tokens.
    own = Window.partitionBy(F.shiftright("link", 32))
    counts = asked.groupBy("link").agg(F.sum("texts").alias("count")).select(
        "link", "count", (F.col("count") == F.max("count").over(own)).alias("best"))
    answers = asked.join(counts, "link").select("owner", "place", "count", "best")

    result = aligned.drop("places", "repeats", "links", "texts").withColumns(
        {"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    names = result.drop("block").columns

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["place"].to_numpy())
        count, best = (answers[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = []
        for steps, repeats in zip(texts["places"].to_pylist(), texts["repeats"].to_pylist()):
            places, times = np.cumsum(np.frombuffer(steps, "<i4")), np.frombuffer(repeats, "<u4")
            sums.append((int(best[places] @ times.astype(np.int64)), int(count[places] @ times.astype(np.int64))))
        added = [pa.array(x, pa.int64()) for x in zip(*sums)]
        return pa.table([*(texts[c] for c in names[:-2]), *added], names=names)

    ship(spark)
    return (aligned.drop("links", "texts").groupBy("block").cogroup(answers.groupBy("owner"))
            .applyInArrow(add_up, result.drop("block").schema))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public vocabularies line up over every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(docs, default_byte_pairs(), default_pieces(), keep=("doc_id",))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
