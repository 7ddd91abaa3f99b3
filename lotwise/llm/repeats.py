"""Where long runs of bytes or words repeat: candidates for exact comparison, found by anchors.

Every window of ``span`` symbols has an anchor: the run of ``gram`` symbols in it with the least
hash. Equal windows have equal anchors at equal places, so a window can only repeat where its
anchor does. Consecutive windows of one document with the same anchor form a stretch. Stretches
number about two for each ``span - gram`` symbols, so only they are shuffled, never all windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.hashing import BYTE_VALUES, Runs, Words, chunks, utf8
from lotwise.llm.storage import saved

STRETCH = pa.schema([("anchor", pa.int64()), ("body", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()),
                     ("windows", pa.int64())])


def symbols(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash value for each byte or word of the column, and each row's bounds among them."""
    if unit == "byte":
        data, bounds = utf8(column)
        return BYTE_VALUES[data], bounds
    words = Words(column, lower=False)
    return words.hashes, words.bounds


def _stretches(values: np.ndarray, bounds: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, row, start and number of windows of each stretch."""
    n = len(values) - span + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    runs = Runs(values)
    grams = runs.grams(gram)
    place = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first counts
    width, most = 1, span - gram + 1
    while 2 * width <= most:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if most > width:
        least = np.minimum(least[: len(least) - (most - width)], least[most - width :])
    at = (least & place).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:n] == row[span - 1 :]
    joined = inside[1:] & inside[:-1] & (at[1:] == at[:-1])
    first = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    last = np.flatnonzero(inside & ~np.concatenate((joined, [False])))
    body = runs.hash(first, last + span)
    return grams[at[first]].view(np.int64), body.view(np.int64), row[first], first - bounds[row[first]], last - first + 1


def repeated_stretches(docs: DataFrame, unit: str, span: int, gram: int) -> DataFrame:
    """Every stretch of ``docs`` (doc, text) whose anchor occurs more than once.

    ``copies`` counts the stretches of equal content and ``lead`` marks the first of them by
    (doc, start). ``mixed`` tells that the anchor also has stretches of other content, which may
    share single windows with this one; their leads must be compared window by window.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            anchor, body, row, start, windows = _stretches(*symbols(batch.column("text"), unit), span, gram)
            doc = batch.column("doc").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(body), doc, pa.array(start), pa.array(windows)],
                                             schema=STRETCH)

    found = saved(docs.mapInArrow(cut, "anchor long, body long, doc long, start long, windows long"))
    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("body") != F.max("body")).alias("mixed"))
              .where("n > 1").drop("n"))
    found = saved(found.join(shared, "anchor"))
    alike = found.groupBy("anchor", "body").agg(F.count("*").alias("copies"),
                                                F.min(F.struct("doc", "start")).alias("first"))
    return found.join(alike, ["anchor", "body"]).withColumn("lead", F.struct("doc", "start") == F.col("first")).drop("first")


def read_stretches(docs: DataFrame, wanted: DataFrame, read: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Join ``wanted`` stretches to their texts by document and apply ``read`` to (doc, text, wanted) batches."""
    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows", "copies")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield from read(batch)

    return docs.join(asked, "doc").select("doc", "text", "wanted").mapInArrow(run, schema)


def flat_wanted(batch: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, anchor, start in the batch, number of windows and copies of each wanted stretch of a batch."""
    lists = batch.column("wanted")
    row = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    anchor, start, windows, copies = (np.asarray(x) for x in lists.flatten().flatten())
    return row, anchor, start + bounds[row], windows, copies


def window_hashes(docs: DataFrame, wanted: DataFrame, unit: str, span: int) -> DataFrame:
    """(window hash, doc, start, copies) of every window in the wanted stretches."""
    schema = pa.schema([("window", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("copies", pa.int64())])

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, bounds = symbols(batch.column("text"), unit)
        row, _, start, windows, copies = flat_wanted(batch, bounds)
        which = np.repeat(np.arange(len(row)), windows)
        at = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = Runs(values).hash(at, at + span).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), batch.column("doc").take(pa.array(row[which])), pa.array(at - bounds[row[which]]),
             pa.array(copies[which])], schema=schema)

    return read_stretches(docs, wanted, read, "window long, doc long, start long, copies long")


def removed_spans(spans: DataFrame) -> DataFrame:
    """All (start, end) spans of each doc in one sorted array."""
    return spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))


def merged(found: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for span in found or ():
        start, end = span["start"], span["end"]
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
