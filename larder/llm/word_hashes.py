"""Vectorised word hashing over Arrow string columns.

Several jobs compare texts by their words.  Hashing word by word in Python
would dominate them, so this module hashes all words of many documents with a
few numpy passes over the column's UTF-8 bytes.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Word hashes are 64-bit
and depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts hashed together, which take about 20 times as much memory; one longer text is a slice of its own
BLOCK_BYTES = 1 << 18  # bytes whose running sums are held at once

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_SEPARATOR = np.isin(np.arange(256), _SEPARATORS)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        factor = 0x5851F42D4C957F2D
        for name, base in (("up", factor), ("down", pow(factor, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        block = data[base:ends[last - 1]]
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * up[:len(block)], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


def string_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; null texts are empty."""
    column = pa.array(column) if not isinstance(column, pa.Array) else column
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets.astype(np.int64)


def word_spans(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, starts, ends, bounds) for successive slices of a string column.

    Word k of a slice is ``bytes[starts[k]:ends[k]]``; the words of row
    ``first row + i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    if not len(column):
        return
    data, offsets = string_parts(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        texts = offsets[row:end + 1] - offsets[row]
        part = data[offsets[row]:offsets[end]]
        inside = np.zeros(len(part) + 1, bool)
        np.logical_not(_IS_SEPARATOR[part], out=inside[:-1])
        # A word starts after a separator or where a text starts, and ends likewise.
        opens = inside[:-1].copy()
        opens[1:] &= ~inside[:-2]
        edges = texts[:-1][texts[:-1] < len(part)]
        opens[edges] = inside[edges]
        closes = inside[:-1] & ~inside[1:]
        closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield row, part, starts, ends, np.searchsorted(starts, texts)
        row = end


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, bounds) for successive slices of a string column.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the hashes of the words of row
    ``first row + i``, in order.  Null and empty texts have no words.
    """
    for row, part, starts, ends, bounds in word_spans(column):
        yield row, hash_spans(part, starts, ends), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words make one run of them all."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[:len(words) - size + 1] * _FACTOR
    factor = _FACTOR
    for k in range(1, size):
        factor = np.uint64(int(factor) * 0xD1342543DE82EF95 % (1 << 64))
        total = total + words[k:len(words) - size + 1 + k] * factor
    return mix(total + np.uint64(size))
