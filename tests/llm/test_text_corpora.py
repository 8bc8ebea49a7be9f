"""Text-corpus operators against brute force, exact round trips and odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from gaugeflow.llm.decontamination import benchmark_hits, contaminated, edit_end
from gaugeflow.llm.languages import fit_languages, predicted_languages
from gaugeflow.llm.main_text import main_text_of, main_texts
from gaugeflow.llm.near_duplicates import near_duplicates
from gaugeflow.llm.packing import Encoder, pack_pieces, token_pieces
from gaugeflow.llm.quality import BASE, STANDARD, ablation, ledger, passes
from gaugeflow.llm import repeated_spans
from gaugeflow.llm.repeated_spans import COVER, PERIOD, without_repeated_spans
from gaugeflow.llm.token_counts import TokenCounter, token_counts
from gaugeflow.llm.toxicity import fit_toxicity, toxicity_scores
from gaugeflow.llm.vocabulary import default_vocabulary

SCHEMA = "doc_id long, text string, score string"
WORDS = [a + b for a in "ba do ki lu me no ra si tu ve".split() for b in "l n r s t lon mer".split()]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


LONG = prose(1, 3000)
ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, prose(2, 120)), (4, prose(2, 120)),
       (5, LONG), (6, "it's “Σας” 42 <|endoftext|> aaaa é"), (7, prose(2, 120) + " end")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x") for row in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert {(4, 4, True), (7, 4, False), (None, None, True), (1, 1, True), (2, 2, True)} <= found
    assert near_duplicates(empty).count() == 0


def test_an_original_links_copies_that_are_not_alike(spark):
    words = prose(3, 200).split()
    copies = [(100 + k, " ".join(words[:k * 5] + [f"new{k}"] + words[k * 5 + 1:]), "")
              for k in range(39)]
    frame = spark.createDataFrame([(7, " ".join(words), ""), *copies], SCHEMA)
    rows = near_duplicates(frame, size=5, percent=94).collect()
    assert {r["component_id"] for r in rows} == {7} and sum(r["kept"] for r in rows) == 1


def test_token_counts_match_the_tokenizer(docs, empty):
    library = Tokenizer.from_file(default_vocabulary())
    counted = token_counts(docs, default_vocabulary(), keep=("text",)).collect()
    assert len(counted) == len(ODD)
    for row in counted:
        text = row["text"] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
    assert token_counts(empty, default_vocabulary()).count() == 0


def test_packing_is_whole_and_gapless(docs, empty):
    library = Tokenizer.from_file(default_vocabulary())
    packed = pack_pieces(token_pieces(docs, default_vocabulary(), size=512), size=512).collect()
    ids = collections.Counter()
    for _, text in ODD:
        own = library.encode(text or "", add_special_tokens=False).ids + [0]
        for at in range(0, len(own), 512):
            raw = b"".join(x.to_bytes(4, "little") for x in own[at:at + 512])
            ids[at // 512, at, len(own[at:at + 512]), zlib.crc32(raw)] += 1
    assert ids == collections.Counter((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed)
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_pieces(token_pieces(empty, default_vocabulary())).count() == 0


def test_marks_of_repeated_strings_are_small(spark):
    # Made-up hashes of strings: two blocks share half of theirs.
    def names(start):
        return repeated_spans.mix(np.arange(start, start + 10_000, dtype=np.uint64))

    kind = repeated_spans.STRING
    rows = [row for block, start in enumerate((0, 5_000)) for row in repeated_spans._dealt(kind, block, names(start), 3)]
    dealt = spark.createDataFrame(
        [tuple(bytearray(x) if isinstance(x, bytes) else int(x) for x in row) for row in rows],
        "kind long, bucket long, block long, twice long, names binary")
    found = {r["block"]: [x.asDict() for x in r["found"]] for r in repeated_spans._found_twice(dealt).collect()}
    assert sum(len(x["found"]) for x in found[0]) < 10_000 / 7
    assert repeated_spans._among(names(0), kind, found[0], 3).tolist() == [k >= 5_000 for k in range(10_000)]
    assert repeated_spans._among(names(5_000), kind, found[1], 3).tolist() == [k < 5_000 for k in range(10_000)]


def test_repeated_spans_match_brute_force(spark, docs, empty):
    assert len({(a - b) % PERIOD for a in COVER for b in COVER}) == PERIOD
    shared = prose(9, 60)
    texts = [text for _, text in ODD] + [prose(5, 50) + shared + prose(6, 9), "é" + shared, shared * 3]
    frame = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA)
    raw = [(t or "").encode() for t in texts]
    counts = collections.Counter(x[i:i + 200] for x in raw for i in range(len(x) - 199))
    for row in without_repeated_spans(frame).collect():
        text, gone = raw[row["doc_id"]], set()
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row["kept"]) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert row["n_removed"] == len(gone)
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert without_repeated_spans(empty).count() == 0


def test_quality_ledger(docs, empty):
    rows = ledger(docs, keep=("text",)).collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_repeat_words"] == len(repeated)
    found = ledger(docs)
    failed = {r["rule"]: r["failed"] for r in ablation(found, STANDARD).collect()}
    assert failed["few_words"] == found.where("n_words < 10").count()
    assert found.where(passes(STANDARD)).count() <= found.where(passes(BASE)).count()
    assert ledger(empty).count() == 0


def test_edit_distance_against_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 25))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        masks = collections.defaultdict(int)
        for k, c in enumerate(pattern):
            masks[c] |= 1 << k
        assert edit_end(masks, len(pattern), text, 99)[0] == min(row[1:])


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = prose(8, 40)
    edited = item[:50] + "x" + item[51:120] + item[122:]
    rows = [(1, f"{prose(9, 30)} {item.upper()}, and on", ""), (2, f"A. {edited}", ""), (3, prose(10, 200), "")]
    benchmark = spark.createDataFrame([(11, item), (12, "short"), (13, None)], "item_id long, text string")
    found = benchmark_hits(spark.createDataFrame(rows, SCHEMA), benchmark, keep=("doc_id",)).collect()
    hits = {r["doc_id"]: [h["item_id"] for h in r["hits"]] for r in found}
    assert hits == {1: [11], 2: [11], 3: []}
    assert benchmark_hits(docs, benchmark).where("size(hits) > 0").count() == 0
    assert benchmark_hits(empty, benchmark).count() == 0


def test_toxicity_finds_held_out_documents(spark, docs, empty):
    rows = [(prose(k, 40) + (f" {random.Random(k).choice(['zork', 'blarg'])}" if k % 4 == 0 else ""),
             int(k % 4 == 0)) for k in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(k, prose(1000 + k, 40) + " zork" * (k % 2), "") for k in range(60)], SCHEMA)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in toxicity_scores(new, model).collect())
    assert toxicity_scores(docs, model).where("score between 0 and 1").count() == len(ODD)
    assert toxicity_scores(empty, model).count() == 0


def test_languages_are_told_apart(spark, docs, empty):
    def text(seed: int, lang: str) -> str:
        ends = {"aa": "ing ed ly", "ab": "ung ed ich", "ba": "cion os ar", "bb": "tion os er"}[lang]
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(ends.split()) for _ in range(40))

    rows = [(text(k, lang), lang) for k in range(40) for lang in ("aa", "ab", "ba", "bb")]
    machines = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(k, text(900 + k, lang), lang) for k in range(10)
                                 for lang in ("aa", "ab", "ba", "bb")], SCHEMA)
    found = predicted_languages(new.withColumnRenamed("score", "lang"), machines, keep=("lang",))
    assert found.where("lang = lang_pred").count() >= 38
    unknown = predicted_languages(docs, machines, keep=("doc_id",)).where("lang_pred = 'und'")
    assert {r["doc_id"] for r in unknown.collect()} == {1, 2, 3}
    assert predicted_languages(empty, machines).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies, as all do.</div><article><h1>A &amp; B</h1>"
            "<p>Some  text, with <b>bold</b> words.<p>More.</p></article><script>var x='</p>'</script>"
            "<div id=comments><p>Nice, very nice!</p></div><footer>(c)</footer>")
    assert main_text_of(page) == "A & B\nSome text, with bold words.\nMore."
    frame = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    assert main_texts(frame).count() == 4 and main_text_of(None) == ""


def test_the_vocabulary_folder_is_set():
    assert os.path.exists(default_vocabulary())


def test_short_sections_stay_with_their_article():
    long, short = (prose(k, n) for k, n in ((11, 900), (12, 40)))
    page = (f"<body><article><section id=a><h2>One</h2><p>{long}.</p></section>"
            f"<section id=b class=x><h2>Two</h2><p>{short}.</p></section></article></body>")
    assert main_text_of(page) == f"One\n{long}.\nTwo\n{short}."


def test_one_row_of_each_group_is_kept(spark):
    one, two, three = (prose(k, 60) for k in (21, 22, 23))
    rows = [(1, one, ""), (1, one, ""), (1, two, ""), (None, one, ""), (None, three, ""), (2, three, "")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, one), (1, two), (2, three)])


def test_short_benchmark_items_are_found(spark):
    frame = spark.createDataFrame([(1, "So: what is  Pi?", ""), (2, "what is pie", "")], SCHEMA)
    items = spark.createDataFrame([(7, "What is pi?"), (8, "?")], "item_id long, text string")
    found = {r["doc_id"]: [tuple(h) for h in r["hits"]]
             for r in benchmark_hits(frame, items, keep=("doc_id",)).collect()}
    assert found == {1: [(7, 0, 10)], 2: []}


def test_short_benchmark_items_drop_no_document(spark):
    item = prose(31, 30)
    items = spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string")
    frame = spark.createDataFrame([(1, "She said yes.", ""), (2, f"yes, {item}", "")], SCHEMA)
    rows = benchmark_hits(frame, items, keep=("doc_id",)).withColumn("leaked", contaminated()).collect()
    assert {r["doc_id"]: (len(r["hits"]), r["leaked"]) for r in rows} == {1: (1, False), 2: (2, True)}


def test_ids_stay_right_after_rare_letters(spark):
    rng, library = random.Random(8), Tokenizer.from_file(default_vocabulary())
    texts = ["\U00018f5c", "the river rises qwx"] + ["".join(
        chr(rng.choice((rng.randint(32, 0xD7FF), rng.randint(0xE000, 0x323AF)))) + rng.choice(("", "", " a", "'s"))
        for _ in range(12)) for _ in range(3000)] + ["the river rises again"]
    encoder, counter = Encoder(default_vocabulary()), TokenCounter(default_vocabulary())
    expected = [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder(texts)] == expected
    assert counter(texts).tolist() == list(map(len, expected))


def edited(rng: random.Random, line: str) -> str:
    """One or two small edits: letters changed, swapped or taken out, a word added or taken out, blanks moved."""
    words = line.split()
    if rng.random() < 0.3:
        k = rng.randrange(len(words))
        return " ".join(rng.choice((words[:k] + words[k + 1:], words[:k] + ["new"] + words[k:],
                                    words[:k] + ["".join(words[k:k + 2])] + words[k + 2:])))
    for _ in range(rng.choice((1, 2))):
        k = rng.randrange(len(words))
        at = rng.randrange(len(words[k]))
        words[k] = words[k][:at] + rng.choice(("x", "xy", words[k][at:at + 1] * 2)) + words[k][at + 1:]
    return " ".join(words)


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='post share-enabled'", "form action=/x"])
def test_wrappers_named_like_furniture_keep_their_article(wrapper):
    one, two = prose(41, 200), prose(42, 30)
    page = (f"<body><{wrapper}><div class=p1><p>{one}.</p></div><div class=p2><p>{two}.</p></div>"
            f"<div class=sidebar><p>{prose(43, 20)}.</p></div></{wrapper.split()[0]}>"
            f"<div id=comments><p>{prose(44, 500)}.</p></div></body>")
    assert main_text_of(page) == f"{one}.\n{two}."


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<a \"", "<!--", "<script>", "<p><div>", "<"])
def test_broken_pages_take_time_in_proportion(piece):
    started = time.monotonic()
    main_text_of(piece * (1_000_000 // len(piece)) + ">")
    assert time.monotonic() - started < 20
