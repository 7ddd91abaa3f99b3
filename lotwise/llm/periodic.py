"""Stretches of text that repeat themselves: the same words again and again, one copy after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.grammar import Grammar
from lotwise.llm.hashing import chunks
from lotwise.llm.spelling import spelled_words

MIN_WORDS = 12
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _grid(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that may lie in a run: a run with period q holds two neighbouring multiples of q.

    There are about n ln(n) such places for n symbols. Each step takes the periods of one range,
    and keeps those places whose symbol, and that beside it, comes again a period later.
    """
    n, low = len(symbols), 1
    while low <= longest // 2:
        high = min(longest // 2, low + low // 8) + 1
        period = np.arange(low, high)[:, None]
        place = (period * np.arange(1, (n - 2) // low + 1)).ravel()
        period = np.broadcast_to(period, (high - low, (n - 2) // low)).ravel()
        inside = place + period < n - 1
        place, period = place[inside], period[inside]
        same = symbols[place] == symbols[place + period]
        place, period = place[same], period[same]
        beside = (symbols[place + 1] == symbols[place + period + 1]) | (symbols[place - 1] == symbols[place + period - 1])
        yield place[beside], period[beside]
        low = high


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same places and periods in blocks of about ``size``, none of them empty."""
    held = []
    for part in parts:
        held.append(part)
        if sum(len(place) for place, _ in held) >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if any(len(place) for place, _ in held):
        yield tuple(map(np.concatenate, zip(*held)))


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each run once, sorted: it is found in several places, also with multiples of its period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def find_runs(symbols: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """Rows of (start, end, smallest period) of all runs, sorted, in a sequence that a Grammar takes.

    A run repeats its period at least twice, has at least ``least`` symbols (4 or more) and cannot be
    extended. ``longest`` is the greatest number of symbols between two negative ones.
    """
    grammar, found = None, [np.zeros((0, 3), np.int64)]
    for place, period in _gathered(_grid(symbols, longest), len(symbols)):
        grammar = grammar or Grammar(symbols)
        start = place - grammar.extension(place, place + period, -1)
        end = place + period + grammar.extension(place, place + period)
        run = end - start >= np.maximum(least, 2 * period)
        found.append(_distinct(np.stack([start, end, period], axis=1)[run]))
    return _distinct(np.concatenate(found))


def _collapse(column: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and the text without their repeats."""
    words, bounds = spelled_words(column)
    rows, sizes = len(column), np.diff(bounds)
    symbols = np.full(len(words) + rows + 1, -1, np.int64)
    own = np.arange(len(words)) + np.repeat(np.arange(1, rows + 1), sizes)  # a mark stands before each text
    symbols[own] = words.dictionary_encode().indices.to_numpy()
    marks = np.append(bounds[:-1] + np.arange(rows), len(symbols) - 1)
    symbols[marks] = -1 - np.arange(rows + 1)
    runs = find_runs(symbols, int(sizes.max(initial=0)), least)
    row = np.searchsorted(marks, runs[:, 0], "right") - 1

    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1])[own] == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - marks[row] - 1), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        names=["start", "length", "period"])
    at = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), listed), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Return key, ``runs`` and ``text``: the periodic stretches of every text, and the text without their repeats.

    Words are runs of characters other than ASCII white space, numbered from 0. A run is a stretch
    of at least ``least`` words that repeats its first ``period`` words at least twice, the last time
    perhaps in part, and that no neighbouring word extends; ``runs`` has (start, length, period),
    sorted. A word goes if some run holds it after that run's first period. The words that stay are
    joined by one space.

    Null and empty texts have no runs and an empty text. Rows with equal or null keys are searched
    one by one; other columns are ignored. Memory grows with the longest single text.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            runs, texts = _collapse(batch.column("text"), least)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), runs.cast(RUNS), texts.cast(pa.string())],
                                             names=["doc", "runs", "text"])

    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(
        collapse, f"doc {kind}, runs array<struct<start:long,length:long,period:long>>, text string"
    ).withColumnRenamed("doc", key)


def run_digests(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the longest one, and digests of all runs and of the text that is left.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(key, "runs", "text", longest.alias("top")).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
        (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.expr("1000 * -top.less div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
