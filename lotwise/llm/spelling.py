"""The words of a text column as an Arrow array, cut out for whole batches at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lotwise.llm.hashing import IS_SPACE, utf8

#: Byte tables: which bytes belong to a word, and how a byte is spelled when case is ignored.
NO_SPACE = ~IS_SPACE
LETTERS_AND_DIGITS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32


def spelled_words(column: pa.Array, in_word: np.ndarray = NO_SPACE,
                  spelling: np.ndarray = SAME_CASE) -> tuple[pa.Array, np.ndarray]:
    """All words of the column, one after another, and each row's bounds among them.

    A word is a longest run of UTF-8 bytes for which ``in_word`` holds; null texts have none.
    """
    data, offsets = utf8(column)
    inside = in_word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = inside[first]
    bounds = np.concatenate(([0], np.cumsum(start)))[offsets]
    letters = spelling[data[inside]]
    ends = np.append(np.flatnonzero(start[inside]), len(letters)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters))])
    return words, bounds
