"""Word hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

White space is ASCII only (space and 0x09 to 0x0D), so splitting bytes gives the same words
as splitting characters. Lower-casing touches A to Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = (np.arange(256) >= 128) | ((_LOWER >= 97) & (_LOWER <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` for runs of rows of about ``most`` bytes.

    A longer text gets a slice of its own, whole. Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


class Words:
    """The words of a slice: hash, owning row and byte span of each, in text order."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> None:
        inside = _LETTER[data] if letters_only else ~_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        final = inside.copy()
        final[:-1] &= ~inside[1:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        first[edges] = inside[edges]
        edges = offsets[1:][np.diff(offsets) > 0] - 1
        final[edges] = inside[edges]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(final) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        #: Index of each row's first word, and one more for the end.
        self.bounds = np.searchsorted(self.start, offsets)
        self._data = data
        self.hash = self.hashes()

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``most`` bytes."""
        if not len(self.start):
            return np.empty(0, dtype=np.uint64)
        length = self.end - self.start
        if most:
            length = np.minimum(length, most)
        begins = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(begins, length)
        powers = np.cumprod(np.full(int(length.max()), 0x5851F42D4C957F2D, dtype=np.uint64))
        data = self._data[np.repeat(self.start, length) + place]
        values = _BYTE_VALUES[_LOWER[data]] * powers[place]
        return mix(np.add.reduceat(values, begins) + length.astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the bounds of each row's hashes.

    A row with fewer words gives its whole sequence as one shingle; one without words none.
    """
    counts = np.diff(words.bounds)
    full = np.maximum(counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(full)])
    place = np.repeat(words.bounds[:-1] - bounds[:-1], full) + np.arange(bounds[-1])
    left = np.repeat(words.bounds[1:], full) - place
    padded = np.concatenate([words.hash, np.zeros(size, dtype=np.uint64)])
    joined = np.zeros(len(place), dtype=np.uint64)
    for k in range(size):
        next_word = np.where(left > k, padded[place + k], np.uint64(0))
        joined = mix(joined * np.uint64(3) + next_word + np.uint64(k + 1))
    return joined, bounds
