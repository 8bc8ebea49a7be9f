"""SentencePiece token ids of whole texts, and the texts of token ids.

A merge-type vocabulary joins the best-scored neighbours until nothing fits. The same ids come out
of a search from left to right: take the longest piece at a place (found for all places in one
Aho-Corasick pass), if the piece before it and this one stay apart when their letters are merged
anew. Otherwise try shorter pieces, and where none is left, mark the place as failed and go back by
one piece. Pieces never run from a letter into a blank, so words are encoded one by one and a worker
keeps the ids of those it has met.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.shipping import ship

BLANK = "▁"
#: Words of up to so many characters that a worker remembers before it starts afresh.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 48
#: Pairs of pieces whose verdict a worker remembers.
PAIRS = 1 << 20

_NEVER = float("-inf")
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_PROBE = "é ﬁ  Å x "


def default_pieces() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of a model file, with their scores. The library only reads the file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(_PROBE) != BLANK + _PROBE.replace(" ", BLANK):
            raise ValueError(f"{path} changes texts before it splits them, which is not supported")
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(k) for k in every]
        self.bytes = [k for k in every if model.is_byte(k)]
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.unknown = model.unk_id()
        self.control = [k for k in every if model.is_control(k)]
        apart = {*self.bytes, *self.control, self.unknown}
        self.scores = {self.names[k]: model.get_score(k) for k in every if k not in apart}
        self.ids = {name: k for k, name in enumerate(self.names) if k not in apart}


class PieceEncoder:
    """Token ids of texts."""

    def __init__(self, path: str) -> None:
        self._pieces = pieces = Pieces(path)
        self._characters = {x for x in pieces.ids if len(x) == 1}
        self._cuts = not any(BLANK in x.lstrip(BLANK) for x in pieces.ids)
        self._matches = ahocorasick.Automaton()
        for name in pieces.ids:
            self._matches.add_word(name, (len(name) - 1, name))
        self._matches.make_automaton()
        self._known: dict[str, bytes] = {}
        self._apart = functools.lru_cache(PAIRS)(self._stay_apart)
        self._shorter = functools.cache(self._next_shorter)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best score first, of equals the leftmost."""
        parts, score = list(text), self._pieces.scores.get
        fits = [score(a + b, _NEVER) for a, b in itertools.pairwise(parts)]
        while fits and (best := max(fits)) > _NEVER:
            k = fits.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del fits[k]
            if k:
                fits[k - 1] = score(parts[k - 1] + parts[k], _NEVER)
            if k < len(fits):
                fits[k] = score(parts[k] + parts[k + 1], _NEVER)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def _next_shorter(self, piece: str) -> str:
        """The longest piece that this one begins with, or an empty string."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self._pieces.ids), "")

    def search(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest = [""] * (len(text) + 1)
        for end, (back, piece) in self._matches.iter(text):
            # Longer pieces from the same place end later.
            longest[end - back] = piece
        failed, chosen, at, piece = bytearray(len(text) + 1), [], 0, longest[0]
        apart, shorter = self._apart, self._shorter
        while at < len(text):
            before = chosen[-1] if chosen else ""
            while piece and (failed[at + len(piece)] or not apart(before, piece)):
                piece = shorter(piece)
            if piece:
                chosen.append(piece)
                at += len(piece)
                piece = longest[at]
            else:
                failed[at] = 1
                piece = chosen.pop()
                at -= len(piece)
        return chosen

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        runs = ([(True, word)] if self._characters.issuperset(word)
                else itertools.groupby(word, self._characters.__contains__))
        for known, run in runs:
            if known:
                ids += map(self._pieces.ids.__getitem__, self.search("".join(run)))
            else:
                ids += (self._pieces.bytes[b] for b in "".join(run).encode("utf-8", "replace"))
        return np.array(ids, np.int32).tobytes()

    def __call__(self, text: str | None) -> bytes:
        """The ids of a whole text as 32-bit integers. A null or empty text has none."""
        if not text:
            return b""
        text = BLANK + text.replace(" ", BLANK)
        known, parts = self._known, []
        for word in _WORD.findall(text) if self._cuts else [text]:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)


class PieceDecoder:
    """Texts of token ids, for whole Arrow columns."""

    def __init__(self, path: str) -> None:
        pieces = Pieces(path)
        texts = [name.replace(BLANK, " ").encode() for name in pieces.names]
        for value, k in enumerate(pieces.bytes):
            texts[k] = bytes([value])
        for k in pieces.control:
            texts[k] = b""
        texts[pieces.unknown] = " ⁇ ".encode()
        # The blank before the first word is not part of a text.
        first = [x[1:] if name.startswith(BLANK) else x for name, x in zip(pieces.names, texts)]
        self._texts, self._count = pa.array(texts + first, pa.large_binary()), len(texts)

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.cumsum(sizes)
        picked = ids.flatten().to_numpy().astype(np.int64)
        picked[(ends - sizes)[sizes > 0]] += self._count
        parts = pa.LargeListArray.from_arrays(np.append(0, ends), self._texts.take(pa.array(picked)))
        texts = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([readable(x) for x in texts.to_pylist()], pa.string())


def readable(data: bytes) -> str:
    """UTF-8 as text, with a replacement character for every byte that is not part of any."""
    parts = []
    while data:
        try:
            parts.append(data.decode())
            break
        except UnicodeDecodeError as error:
            parts.append(data[:error.start].decode() + "�")
            data = data[error.start + 1:]
    return "".join(parts)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, kept between its tasks."""
    return PieceEncoder(path)


@functools.lru_cache(maxsize=1)
def _decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ()
                  ) -> DataFrame:
    """Columns ``keep`` of each row with ``ids``, the token ids of its whole text.

    ``model`` is a SentencePiece file of the merge type with byte pieces, which every executor can
    read. Begin and end ids are not added. Null and empty texts have no ids; an earlier column
    ``ids`` is replaced. Repeated rows are encoded each on its own.
    """
    ship(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            found = [encoder(x.as_py()) for x in batch.column(0)]
            bounds = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids],
                                             names=[*batch.schema.names[1:], "ids"])

    keep = tuple(c for c in keep if c != "ids")
    rows = docs.select(F.col(text).alias("_text"), *keep)
    schema = docs.select(*keep).withColumn("ids", F.lit(None).cast("array<int>")).schema
    return rows.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids in each row. Null and empty lists give an empty text."""
    ship(rows.sparkSession)
    rows = rows.drop("decoded")
    at = rows.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder(batch.column(at))],
                                             names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit("")).schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of the text they give back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = decode_pieces(encode_pieces(docs, default_pieces(), keep=("doc_id",)), default_pieces())
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
