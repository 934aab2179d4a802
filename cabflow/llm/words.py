"""Vectorised word and word-sequence hashing over UTF-8 bytes.

A word is a longest run of characters other than space and the ASCII controls
tab to carriage return. None of these occurs inside a multi-byte UTF-8
character, so words are found on the bytes without decoding them. Hashes are
64 bits wide and depend only on the words, not on where a document has them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(steps, axis=1))
    return _powers


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds, from one running sum."""
    up, down = _powers_to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    start, end = word_bounds(text)
    return range_hashes(_BYTE_VALUE[np.frombuffer(text, np.uint8)], start, end)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per window of ``width`` consecutive words; none if there are fewer."""
    start = np.arange(max(0, len(words) - width + 1))
    return range_hashes(words, start, start + width)


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """The sorted distinct word windows of a text.

    A text of fewer than ``width`` words has one shingle, all its words; a text
    without words has none.
    """
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, max(1, len(words)))))


def word_count(text: Column) -> Column:
    """Number of words, computed by Spark itself; NULL counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes; NULL as no bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")
