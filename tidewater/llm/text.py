"""Texts of an Arrow column as flat numpy arrays: words, word hashes, sequences.

A column of strings already is one byte buffer with offsets, so words are found
and hashed for many documents at once. All hashes are 64-bit and depend on the
content alone, so equal words and equal sequences meet from any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # text handled at once; a longer document makes a block of its own

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SPACES = [9, 10, 11, 12, 13, 32]
_DIGITS_LETTERS = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]

#: Byte classes: 0 separates words, and a change of class starts a new word.
WHITESPACE = np.ones(256, np.uint8)
WHITESPACE[_SPACES] = 0
LETTERS = np.zeros(256, np.uint8)
LETTERS[_DIGITS_LETTERS] = 1
LETTERS_AND_SYMBOLS = np.full(256, 2, np.uint8)
LETTERS_AND_SYMBOLS[_DIGITS_LETTERS] = 1
LETTERS_AND_SYMBOLS[_SPACES] = 0

_LOWER = np.arange(256)
_LOWER[65:91] += 32


@dataclass
class Block:
    """Consecutive rows of a column: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of about ``most`` bytes of whole texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n, (_, offsets, data) = len(texts), texts.buffers()
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to ``n`` at least."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Prefixes:
    """Hashes of any stretch of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _power_tables(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def rolling(self, size: int) -> np.ndarray:
        """The hashes of all stretches of ``size`` codes."""
        n = max(len(self._sums) - size, 0)
        return mix((self._sums[size : size + n] - self._sums[:n]) * self._inverse[:n])


@dataclass
class Words:
    """The words of a block in order; ``first[i]:first[i + 1]`` are those of its row ``i``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    prefixes: Prefixes
    hash: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, classes: np.ndarray = WHITESPACE, lower: bool = False) -> Words:
    kind = classes[block.data]
    begins, ends = np.zeros(len(kind), bool), np.zeros(len(kind), bool)
    if len(kind):
        change = kind[1:] != kind[:-1]
        begins[1:], ends[:-1] = change, change
        filled = np.diff(block.offsets) > 0
        begins[block.offsets[:-1][filled]] = True
        ends[block.offsets[1:][filled] - 1] = True
        begins &= kind > 0
        ends &= kind > 0
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    prefixes = Prefixes((_BYTE_CODES[_LOWER] if lower else _BYTE_CODES)[block.data])
    return Words(start, end, np.searchsorted(start, block.offsets), prefixes, prefixes.stretch(start, end))


def sequences(found: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one row, and the bounds of each row's runs.

    With ``whole_if_short`` a row of fewer words (one at least) gives its whole word sequence as one run.
    """
    counts = np.diff(found.first)
    n = np.maximum(counts - size + 1, 0)
    if whole_if_short:
        n[(counts > 0) & (counts < size)] = 1
    bounds = np.concatenate(([0], np.cumsum(n)))
    start = np.arange(bounds[-1]) + np.repeat(found.first[:-1] - bounds[:-1], n)
    end = np.minimum(start + size, np.repeat(found.first[1:], n))
    return Prefixes(found.hash).stretch(start, end), bounds


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start[i] .. start[i] + length[i] - 1``, range after range."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of the positions 0 .. ``size`` - 1 lie in one of the intervals."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
