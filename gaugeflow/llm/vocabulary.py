"""Pre-tokens of a lower-casing word BPE vocabulary, split as its tokenizer file asks.

The file drops white space, composes and lower-cases text, and cuts it into runs of letters,
single digits, runs of other characters and English contractions. Tokens never cross these
pre-tokens, so a worker encodes each distinct one only once. Splitting works on numpy arrays
of code points, for many texts at a time.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np

#: Characters split at a time (a longer text is still taken whole), and distinct pre-tokens
#: that a worker remembers before it starts afresh.
SLICE_CHARS = 1 << 20
REMEMBERED = 1_500_000

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
# Letters outside common scripts, and marks that combine: there the library follows another version of
# Unicode than Python. Its own functions are right everywhere, but much slower.
_RARE = re.compile("[^\\x00-\u02ff\u0370-\u0482\u048a-\u052f\u2000-\u206f\u3000-\u3029\u3041-\u3096\u4e00-\u9fff\uac00-\ud7a3]")


class Vocabulary:
    """A tokenizer file: its merges and special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.model = content["model"]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own patterns have it."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split
    every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _DIGIT), (r"\s+", _SPACE)):
        for _, (first, last) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            classes[first:last] = kind
    return classes


def _starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks the first character of every pre-token."""
    starts = kinds != _SPACE
    starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    # An apostrophe alone before s, t, m, d, re, ve or ll takes these letters with it.
    quote = np.flatnonzero(starts[:-3] & (points[:-3] == ord("'")) & (kinds[1:-2] == _LETTER))
    one, two = points[quote + 1], points[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pair = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))
            | (one == ord("l")) & (two == ord("l")))
    starts[quote[short | pair] + 1] = False
    for taken, size in ((quote[short], 2), (quote[pair], 3)):
        starts[taken + size] |= kinds[taken + size] == _LETTER
    return starts


class Pretokens:
    """Numbers the distinct pre-tokens that a worker has met.

    ``encode`` gets the new ones, in the order of their numbers; ``forget`` is called when
    numbering starts afresh.
    """

    def __init__(self, special: dict[str, int], encode: Callable[[list[str]], None],
                 forget: Callable[[], None]) -> None:
        self._encode, self._forget = encode, forget
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int64)

    def numbered(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for runs of texts, their pre-tokens' numbers and the bounds of each text."""
        run, size = [], 0
        for k, text in enumerate(texts):
            run.append(text or "")
            size += len(run[-1])
            if size >= SLICE_CHARS or k == len(texts) - 1:
                yield self._numbers_of(run)
                run, size = [], 0

    def _numbers_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > REMEMBERED:
            self._clear()
            self._forget()
        parts, rows, written = [], [], []
        for row, text in enumerate(texts):
            pieces = self._special.split(text) if "<|" in text else [text]
            # Special tokens inside a text stay whole; a private character keeps their place.
            for k, piece in enumerate(pieces):
                if k % 2:
                    written.append((len(parts), piece))
                parts.append("" if k % 2 else _normal(piece))
                rows.append(row)
        points = np.frombuffer("\n".join([*parts, "\n\n"]).encode("utf-32-le", "replace"),
                               dtype=np.uint32)
        kinds = _classes()[points]
        starts = np.flatnonzero(_starts(points, kinds))
        inside = np.flatnonzero(kinds != _SPACE)
        at = np.searchsorted(inside, starts)
        lengths = np.diff(np.append(at, len(inside)))
        hashes = _hashes(points[inside], at, lengths)
        limits = np.cumsum([len(p) + 1 for p in parts])
        owner = np.searchsorted(limits, starts, "right")
        text = None
        if written:
            places = np.searchsorted(owner, [p for p, _ in written])
            hashes = np.insert(hashes, places, [hash_of_special(s) for _, s in written])
            starts = np.insert(starts, places, [-1 - k for k in range(len(written))])
            lengths = np.insert(lengths, places, 0)
            owner = np.insert(owner, places, [p for p, _ in written])

        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._hashes, unique)
        known = np.zeros(len(unique), dtype=bool)
        if len(self._hashes):
            known = self._hashes[np.minimum(place, len(self._hashes) - 1)] == unique
        new = np.flatnonzero(~known)
        if len(new):
            text = points.tobytes()
            self._encode([
                text[4 * s:4 * (s + n)].decode("utf-32-le") if s >= 0 else written[-1 - s][1]
                for s, n in zip(starts[first[new]].tolist(), lengths[first[new]].tolist())])
            count = len(self._hashes)
            self._hashes = np.insert(self._hashes, place[new], unique[new])
            self._numbers = np.insert(self._numbers, place[new],
                                      np.arange(count, count + len(new)))
            place = np.searchsorted(self._hashes, unique)
        numbers = self._numbers[place][inverse] if len(unique) else np.empty(0, np.int64)
        bounds = np.searchsorted(np.array(rows)[owner], np.arange(len(texts) + 1))
        return numbers, bounds


def _normal(text: str) -> str:
    """The text composed and in lower case, as the tokenizer library does it."""
    if text.isascii():
        return text.lower()
    if _RARE.search(text):
        from tokenizers.normalizers import NFC, Lowercase
        return Lowercase().normalize_str(NFC().normalize_str(text))
    # A capital sigma becomes a plain small one, also at the end of a word.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def hash_of_special(token: str) -> np.uint64:
    """A number for a special token, apart from the hashes of the same characters in a text."""
    return np.uint64(int.from_bytes(token.encode()[2:10].ljust(8, b"|"), "little"))


def _hashes(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of code points."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(int(lengths.max()), 0x5851F42D4C957F2D, dtype=np.uint64))
    place = np.arange(len(points)) - np.repeat(starts, lengths)
    return np.add.reduceat((points + np.uint64(0x9E3779B9)) * powers[place], starts)
