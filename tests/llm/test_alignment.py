"""Tokenizer alignment against a plain computation, on texts made up for these tests."""

from __future__ import annotations

import collections
import functools
import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeflow.llm.alignment import (align_tokens, common_ends, default_byte_pairs, default_pieces,
                                     with_link_counts)

TEXTS = [None, "", " ", "the end ", "it's  two   blanks\n\n then\t tabs", "a▁b c", "naïve 漢字かな 🙂🙂 x",
         "<|endoftext|> <s> 12345", "un" * 500, "the end of the end", "the end ", "a\x1f b  c  d"]


@functools.cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    first = Tokenizer.from_file(default_byte_pairs())
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=default_pieces())


def alignment(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, from both libraries' tokens."""
    if not text:
        return []
    first, second = libraries()
    a, b, data = first.encode(f" {text}").ids, second.encode(text), f" {text}".encode()
    sizes = [len(first.id_to_token(k)) for k in a]
    parts = [bytes([k - 3]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if b"".join(parts) != data:
        return []
    groups, i, j, left, right = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if left <= right and i < len(a):
            groups[-1][0].append(a[i])
            left, i = left + sizes[i], i + 1
        else:
            groups[-1][1].append(b[j])
            right, j = right + len(parts[j]), j + 1
        if left == right and groups[-1][0] and groups[-1][1]:
            groups.append(([], []))
    return groups[:-1]


def test_common_ends_are_all_found():
    rng = random.Random(3)
    for _ in range(2000):
        a, b = (sorted(rng.sample(range(40), rng.randint(0, 30))) for _ in range(2))
        found = common_ends(np.array(a, int), np.array(b, int))
        assert [a[k] for k in found] == sorted({*a} & {*b})


def test_alignment_matches_a_plain_one(spark):
    rng = random.Random(4)
    words = "the end it's naïve tion 12 , und 漢 <s> \n  . über".split(" ")
    texts = TEXTS + [" ".join(rng.choices(words, k=30)) for _ in range(30)]
    frame = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)] + [(None, "the", 1)],
                                  "doc_id long, text string, block int").repartition(3)
    expected = {k: alignment(x) for k, x in enumerate([*texts, "the"])}
    links = {k: [(x, y) for a, b in groups for x in a for y in b] for k, groups in expected.items()}
    counts = collections.Counter(pair for found in links.values() for pair in set(found))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    aligned = align_tokens(frame, default_byte_pairs(), default_pieces(), keep=("doc_id", "text", "block"))
    rows = with_link_counts(aligned).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        k = len(texts) if row["doc_id"] is None else row["doc_id"]
        groups = expected[k]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links[k]))
        assert row["count_sum"] == sum(counts[x] for x in links[k])
        assert row["n_best"] == sum(counts[x] == best[x[0]] for x in links[k])
    assert with_link_counts(align_tokens(frame.limit(0), default_byte_pairs(), default_pieces())).count() == 0
