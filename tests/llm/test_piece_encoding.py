"""SentencePiece encoding and decoding against the library, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm.piece_encoding import (BLANK, PieceDecoder, PieceEncoder, decode_pieces, default_pieces,
                                          encode_pieces)

TEXTS = [None, "", " ", "  two  blanks ", "a\nb\tc\r\n", f"a{BLANK}b", "a\0b", "<s> </s> <0x0A> <unk>",
         "ﬁne Å é́ 漢字かな 🙂 \U00018f5c", "no" * 9000, "-" * 777, "the the the " * 900]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_pieces())


def test_random_texts_encode_as_in_the_library(library):
    encoder, rng = PieceEncoder(default_pieces()), random.Random(5)
    pieces = [library.id_to_piece(k).replace(BLANK, " ") for k in range(259, 32000)]
    for k in range(6000):
        options = (pieces, "aeinorst \n=-*_", [chr(rng.randint(1, 0xD7FF)) for _ in range(9)])[k % 3]
        text = "".join(rng.choices(options, k=rng.randint(1, 25)))
        assert np.frombuffer(encoder(text), np.int32).tolist() == library.encode(text), text


def test_any_ids_decode_as_in_the_library(library):
    decoder, rng = PieceDecoder(default_pieces()), random.Random(6)
    rows = [[rng.randint(3, 258 if k % 2 else 31999) for _ in range(k % 12)] for k in range(2000)]
    assert decoder(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in rows]


def test_texts_come_back_whole(spark, library):
    frame = spark.createDataFrame([(k, x, [9], "x") for k, x in enumerate(TEXTS)] + [(None, "no id", [], "x")],
                                  "doc_id long, text string, ids array<int>, decoded string")
    encoded = encode_pieces(frame, default_pieces(), keep=("doc_id", "text", "ids", "decoded"))
    rows = decode_pieces(encoded, default_pieces()).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == text.replace(BLANK, " ")
    assert decode_pieces(encode_pieces(frame.limit(0), default_pieces()), default_pieces()).count() == 0
