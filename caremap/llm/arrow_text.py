"""Vectorised reading of text columns inside Arrow batches.

A word is a run of characters outside space, tab, line feed, vertical tab, form feed and
carriage return. Hashes and word boundaries are computed on the UTF-8 bytes with numpy, a
bounded block at a time, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_ODD_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_ODD_BASE, 2 * BLOCK_BYTES)
_DOWN = _powers(pow(_ODD_BASE, -1, 1 << 64), 2 * BLOCK_BYTES)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty, and where each row starts and the last ends."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `size` bytes each; a longer row stands alone."""
    row, n = 0, len(bounds) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield row, min(stop, n)
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a row's boundary."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (
        _powers(_ODD_BASE, len(data)), _powers(pow(_ODD_BASE, -1, 1 << 64), len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each row's words start and the last row's end.

    With fold_case, A-Z count as a-z. Long data is hashed in blocks cut between words.
    """
    starts, ends = word_spans(data, bounds)
    codes = _FOLDED if fold_case else _CODES
    out = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        at = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right")))
        out[word:stop] = _hash_block(data[at : ends[stop - 1]], starts[word:stop] - at, ends[word:stop] - at, codes)
        word = stop
    return out, np.searchsorted(starts, bounds).astype(np.int64)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values between each pair of neighbouring bounds, 0 where nothing lies between."""
    if values.dtype.kind == "f":
        filled = np.flatnonzero(np.diff(bounds))
        out = np.zeros(len(bounds) - 1, dtype=np.float64)
        if len(filled):
            out[filled] = np.add.reduceat(values, bounds[:-1][filled])
        return out
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each range, one after the other."""
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - firsts, lengths)
