"""Hashes of words and word sequences for whole Arrow batches of text, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All hashes are 64-bit, depend on the bytes alone and are the same in every
process, so they can be shuffled on and compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of one odd number modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * CHUNK_BYTES), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(values) + 1)[starts])


@dataclass
class Words:
    """The words of some consecutive texts of a batch.

    ``first_row`` is the batch row of the first text; text i has the words
    ``offsets[i]:offsets[i + 1]``; word j has the bytes ``data[starts[j]:ends[j]]``.
    """

    first_row: int
    offsets: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_values: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies in one text."""
        last = np.repeat(self.offsets[1:], np.diff(self.offsets)) - n
        first = np.nonzero(np.arange(len(self.hashes)) <= last)[0]
        return first, _range_hashes(self.hashes, first, first + n)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words start to end - 1, for every pair."""
        return _range_hashes(self.hashes, starts, ends)

    def whole_texts(self) -> np.ndarray:
        """Hash of every text's complete word sequence."""
        return self.ranges(self.offsets[:-1], self.offsets[1:])

    def prefixes(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Word and hash of its first ``n_bytes`` bytes, for every longer word."""
        words = np.nonzero(self.ends - self.starts > n_bytes)[0]
        return words, _range_hashes(self.byte_values, self.starts[words], self.starts[words] + n_bytes)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of all texts, about ``CHUNK_BYTES`` of text at a time; null has none.

    ``lower``: A to Z hash like a to z. A text is never split over two chunks.
    """
    if not len(texts):
        return
    offsets, data = _buffers(texts)
    table = _LOWER_VALUES if lower else _BYTE_VALUES
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[row:end + 1] - offsets[row]
        part = data[offsets[row]:offsets[end]]
        space = _SPACE[part]
        before, after = np.ones(len(part), bool), np.ones(len(part), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        inner = bounds[(bounds > 0) & (bounds < len(part))]
        before[inner] = True
        after[inner - 1] = True
        starts, ends = np.nonzero(~space & before)[0], np.nonzero(~space & after)[0] + 1
        values = table[part]
        yield Words(row, np.searchsorted(starts, bounds), _range_hashes(values, starts, ends),
                    part, starts, ends, values)
        row = end


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling; empty when there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])
