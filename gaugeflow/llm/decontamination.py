"""Benchmark items that occur in documents, also with small edits.

An item that may differ by ``k`` characters is cut into ``k + 1`` pieces: one of them must occur
unchanged. All pieces are looked up in one pass over each text, and every hit is verified with
Myers' bit-parallel edit distance around the place where the item would stand.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship

#: An item may differ by one character in so many. Its pieces are about as long.
CHARS_PER_EDIT = 24
#: Shorter items are reported, but a document is not contaminated by them alone: many texts say "yes".
LEAST_CHARS = 40
#: Characters of benchmark items that are searched for at once. More items take more passes.
BLOCK_CHARS = 20_000_000

_BREAKS = re.compile(r"[\W_]+")


class Item(NamedTuple):
    """A benchmark item in normal form, with the edits it may have."""

    item_id: int
    text: str
    budget: int


def normal(text: str | None) -> str:
    """Words in lower case with single blanks between and around them."""
    return f" {_BREAKS.sub(' ', (text or '').lower()).strip()} "


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[Item]]:
    """Items in blocks of bounded size, read one partition at a time.

    Items shorter than two pieces must occur unchanged. Items without words are left out.
    """
    block, size = [], 0
    rows = benchmark.select(item_id, text).distinct()
    for key, content in rows.toLocalIterator():
        form = normal(content)
        if form.strip():
            block.append(Item(key, form, max(0, len(form) // CHARS_PER_EDIT - 1)))
            size += len(form)
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """The item's ``budget + 1`` pieces with their places."""
    count = item.budget + 1
    cuts = [len(item.text) * k // count for k in range(count + 1)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, item.text[a:b]


def edit_end(masks: dict[str, int], length: int, text: str, budget: int) -> tuple[int, int] | None:
    """Least edits of a pattern anywhere in ``text`` and where that match ends, if within budget.

    ``masks`` has a bit for each place of a character in the pattern (Myers, 1999).
    """
    last, full = 1 << (length - 1), (1 << length) - 1
    up, down, distance, best = full, 0, length, None
    for place, char in enumerate(text):
        equal = masks.get(char, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, place + 1
    return best


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item]) -> None:
        self._items, starts = items, {}
        for k, item in enumerate(items):
            for place, piece in pieces(item):
                starts.setdefault(piece, []).append((k, place))
        self._pieces = ahocorasick.Automaton()
        for piece, found in starts.items():
            self._pieces.add_word(piece, (len(piece), found))
        if starts:
            self._pieces.make_automaton()

    @functools.cache
    def _masks(self, k: int) -> dict[str, int]:
        masks: dict[str, int] = {}
        for place, char in enumerate(self._items[k].text):
            masks[char] = masks.get(char, 0) | 1 << place
        return masks

    def __call__(self, text: str | None) -> dict[int, int]:
        """Items in the text, by number, with the least edits of each."""
        if not len(self._pieces):
            return {}
        text, found, tried = normal(text), {}, {}
        for end, (size, places) in self._pieces.iter(text):
            for k, place in places:
                item = self._items[k]
                start = end + 1 - size - place
                # Other pieces of the same occurrence often lead to the same place.
                if found.get(k) == 0 or tried.get(k) == start:
                    continue
                tried[k] = start
                window = text[max(0, start - item.budget):start + len(item.text) + item.budget]
                match = edit_end(self._masks(k), len(item.text), window, item.budget)
                if match and match[0] < found.get(k, item.budget + 1):
                    found[k] = match[0]
        return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   keep: tuple[str, ...] = (), item_id: str = "item_id", item_text: str = "text"
                   ) -> DataFrame:
    """Columns ``keep`` of each row with ``hits``: the items in its whole text, and their edits.

    ``hits`` is an array of ``item_id, edits, chars`` (the item's length), in the order of item ids, and empty for clean,
    empty and null texts. Texts are compared by their words in lower case. An item may differ by
    one character in 24; short items must occur unchanged. A hit of a very short item may be chance,
    which callers can weigh by the item's length.
    """
    spark = docs.sparkSession
    ship(spark)
    kind = benchmark.schema[item_id].dataType.simpleString()
    hits = f"array<struct<item_id:{kind},edits:int,chars:int>>"
    rows = docs.select(F.col(text).alias("_text"), *keep,
                       F.expr(f"cast(array() as {hits})").alias("hits"))
    for block in item_blocks(benchmark, item_id, item_text):
        shared = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value)
            for batch in batches:
                found = []
                for content, before in zip(batch.column(0), batch.column("hits")):
                    new = [{"item_id": shared.value[k].item_id, "edits": edits,
                            "chars": len(shared.value[k].text) - 2}
                           for k, edits in finder(content.as_py()).items()]
                    found.append(before.as_py() + new)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(found, batch.schema.field("hits").type)],
                    names=batch.schema.names)

        rows = rows.mapInArrow(find, rows.schema)
    return rows.select(*keep, F.array_sort("hits").alias("hits"))


def contaminated(hits: str = "hits") -> F.Column:
    """Whether any hit is of an item of at least ``LEAST_CHARS`` characters."""
    return F.exists(hits, lambda hit: hit["chars"] >= LEAST_CHARS)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it holds benchmark items, and which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=("doc_id",))
    return found.select("doc_id", contaminated().alias("contaminated"),
                        F.col("hits.item_id").alias("item_ids"), F.col("hits.edits").alias("edits"))
