"""Hashes of the words of many texts at once, by array operations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together, unless one text is longer.
BYTES_AT_ONCE = 1 << 21

BASE = 0x9E3779B97F4A7C15
_CODES = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
_CODES = (_CODES ^ (_CODES >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, BYTES_AT_ONCE + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:size]


def word_bytes(text: bool) -> np.ndarray:
    """Which byte values belong to words: all but white space, or only letters and digits.

    Bytes above 127 are parts of non-ASCII characters and count as letters.
    """
    codes = np.arange(256)
    if text:
        return ~np.isin(codes, [0x20, *range(0x09, 0x0E)])
    chars = [c for c in range(128) if chr(c).isalnum()]
    return np.isin(codes, chars) | (codes > 127)


PLAIN_WORDS = word_bytes(False)
SPACED_WORDS = word_bytes(True)


def groups(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` of bounded size, each with its first row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """The words of several texts: byte ranges, and sums that hash any range at once."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    #: Where each text's words start, with one entry more than there are texts.
    first: np.ndarray
    total: np.ndarray

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each range.

        The hash is a polynomial in the bytes; differences of prefix sums give
        that of any range, as in a Karp-Rabin search.
        """
        back = _power_table(pow(BASE, -1, 1 << 64), len(self.total))
        hashes = (self.total[stop] - self.total[start]) * back[start]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
        return hashes ^ (hashes >> np.uint64(29))


def find_words(texts: pa.Array, inside: np.ndarray = PLAIN_WORDS) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    none = np.zeros(0, np.int64)
    if not len(texts):
        return Words(np.empty(0, np.uint8), none, none, np.zeros(1, np.int64), np.zeros(1, np.uint64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    part = np.zeros(size + 2, dtype=bool)
    part[1:-1] = inside[data]
    starts, ends = part[1:-1] & ~part[:-2], part[1:-1] & ~part[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    starts[edges] = part[1:-1][edges]  # a text's first word starts there, whatever stands before it
    ends[edges - 1] = part[1:-1][edges - 1]
    start, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _power_table(BASE, size), out=total[1:])
    return Words(data, start, stop, np.searchsorted(start, offsets), total)


def hashed_words(texts: pa.Array, inside: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where each text's words start."""
    words = find_words(texts, inside)
    return words.hashes(words.start, words.stop), words.first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; runs may cross from one text to the next."""
    runs = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for place in range(length):
        runs = runs * np.uint64(BASE) + words[place : place + len(runs)]
    return runs ^ (runs >> np.uint64(32))
