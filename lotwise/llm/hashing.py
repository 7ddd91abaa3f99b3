"""Hashes of bytes, words and runs of them over whole Arrow batches, without a loop per word.

All hashes are 64-bit polynomial hashes of position-free content: equal content
has an equal hash wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 4_000_000
SPACES = b" \t\n\x0b\x0c\r"

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        _powers, _inverses = (np.full(size, b, np.uint64) for b in (BASE, BASE_INVERSE))
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


class Runs:
    """Hash of any run of symbols ``[start, end)`` in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _grown(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` symbols, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes one after another, and each row's bounds in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``limit`` text bytes, to bound the memory of a step."""
    for batch in batches:
        bounds = utf8(batch.column(text))[1] if batch.num_rows else [0]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


class Words:
    """The words of a text column: runs of bytes other than ASCII white space.

    ``start`` and ``end`` are byte positions in ``data``, ``bounds`` each row's first word, and
    ``hashes`` the words' content; with ``lower``, A-Z count as a-z.
    """

    def __init__(self, column: pa.Array, lower: bool):
        self.data, offsets = utf8(column)
        inside = ~IS_SPACE[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.start = np.flatnonzero(inside & (~before | first[:-1]))
        self.end = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        values = (LOWER_BYTE_VALUES if lower else BYTE_VALUES)[self.data]
        self.hashes = Runs(values).hash(self.start, self.end)
