"""Benchmark items that stand in training texts, also with words changed, added or left out.

A random walk (the CGK embedding) copies the words of a sequence, repeating each a random number
of times, such that few edits apart means few places apart. Places sampled from it serve as hash
keys: an item and a window of its length that agree on one of several keys are compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lotwise.llm.hashing import Words, chunks, mix

#: Edited words per item word up to which a text still contains the item.
MAX_EDITS = 0.2
#: Items that are compared in one pass over the corpus.
ITEMS_PER_PASS = 20_000
WALKS = 8
SAMPLED_PLACES = 2
RECALL = 0.999
#: Share of places that agree for two sequences MAX_EDITS apart, as measured on random edits.
AGREEMENT = 0.3


def embed(sequences: np.ndarray, places: int, walk: int) -> np.ndarray:
    """Embed padded word sequences, one a row, into ``places`` places by the given random walk."""
    at = np.zeros(len(sequences), np.int64)
    rows, last = np.arange(len(sequences)), sequences.shape[1] - 1
    out = np.zeros((len(sequences), places), np.uint64)
    for j in range(places):
        word = sequences[rows, np.minimum(at, last)]
        out[:, j] = np.where(at <= last, word, 0)
        at += (mix(word ^ np.uint64((walk << 32) + j + 1)) & np.uint64(1)).astype(np.int64)
    return out


def best_edits(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Fewest word edits between the item and any part of the text, with that part's start and end."""
    row = [(0, j) for j in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        above, row = row, [(i, 0)]
        for j, other in enumerate(text, 1):
            d, s = above[j - 1]
            row.append(min((d + (word != other), s), (above[j][0] + 1, above[j][1]), (row[-1][0] + 1, row[-1][1])))
    edits, end = min((d, j) for j, (d, _) in enumerate(row))
    return edits, row[end][1], end


class Items:
    """Benchmark items indexed by their short word runs and by sampled places of their embeddings."""

    def __init__(self, ids: list, texts: list[str]):
        words = Words(pa.array(texts, pa.string()), lower=True)
        own = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        self.ids, self.words = zip(*[(i, w) for i, w in zip(ids, own) if len(w)]) if any(map(len, own)) else ((), ())
        self.edits = [int(MAX_EDITS * len(w)) for w in self.words]
        # With k edits an item falls into at most k + 1 untouched runs, so one has at least this many words.
        self.run = min((ceil((len(w) - k) / (k + 1)) for w, k in zip(self.words, self.edits)), default=1)
        found = defaultdict(list)
        for i, w in enumerate(self.words):
            for at, run in enumerate(self.runs(w).tolist()):
                found[run].append((i, at))
        self.places = dict(found)
        self.known_runs = np.array(sorted(found), np.uint64)
        rng = np.random.default_rng(5)
        keys = ceil(log(1 - RECALL) / log(1 - AGREEMENT**SAMPLED_PLACES))
        self.samples = [(k % WALKS, rng.random(SAMPLED_PLACES)) for k in range(keys)]
        self.longest = max(map(len, self.words), default=0)
        self.sampled = self.keys(self.padded(self.words), np.arange(len(self.words)))

    def runs(self, words: np.ndarray) -> np.ndarray:
        """A hash of each run of ``self.run`` words."""
        n = max(0, len(words) - self.run + 1)
        out = np.zeros(n, np.uint64)
        for k in range(self.run):
            out = mix(out + words[k : k + n])
        return out

    def padded(self, sequences: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sequences), self.longest), np.uint64)
        for row, words in zip(out, sequences):
            row[: len(words)] = words
        return out

    def keys(self, windows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The sampled places of each window's embeddings, at the places that belong to its item."""
        places = 2 * np.array([len(w) for w in self.words], np.int64)[item]
        out = np.zeros((len(windows), len(self.samples), SAMPLED_PLACES), np.uint64)
        for walk in range(WALKS):
            walked = embed(windows, 2 * self.longest, walk)
            for k in range(walk, len(self.samples), WALKS):
                at = (self.samples[k][1][None, :] * places[:, None]).astype(np.int64)
                out[:, k] = np.take_along_axis(walked, at, axis=1)
        return out

    def alike(self, windows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which windows share a sampled key with their item."""
        found = [(self.keys(windows[i : i + 4096], item[i : i + 4096]) == self.sampled[item[i : i + 4096]]).all(axis=2).any(axis=1)
                 for i in range(0, len(windows), 4096)]
        return np.concatenate(found) if found else np.zeros(0, bool)


def _matches(words: np.ndarray, bounds: np.ndarray, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of the best place of every item in every row that contains it."""
    runs = items.runs(words)
    near = np.searchsorted(items.known_runs, runs)
    hits = np.flatnonzero(items.known_runs[np.minimum(near, len(items.known_runs) - 1)] == runs)
    starts = defaultdict(set)
    for at, row in zip(hits.tolist(), (np.searchsorted(bounds, hits, "right") - 1).tolist()):
        for item, offset in items.places[int(runs[at])]:
            starts[row, item].add(at - offset)
    tried = [(row, item, at) for (row, item), places in starts.items() for at in sorted(places)]
    if not tried:
        return []
    row, item, start = np.array(tried, np.int64).T
    length = np.array([len(w) for w in items.words], np.int64)[item]
    place = start[:, None] + np.arange(items.longest)
    inside = (place >= bounds[row][:, None]) & (place < np.minimum(bounds[row + 1], start + length)[:, None])
    windows = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
    alike = items.alike(windows, item)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for k in np.flatnonzero(alike).tolist():
        r, i, at = tried[k]
        own, most = items.words[i], items.edits[i]
        if best.get((r, i), (1,))[0] == 0:
            continue
        low, high = int(bounds[r]), int(bounds[r + 1])
        if (windows[k, : len(own)] == own).all():
            best[r, i] = (0, at - low, at - low + len(own))
            continue
        first, last = max(low, at - most), min(high, at + len(own) + most)
        near = words[first:last].tolist()
        there = set(near)
        if sum(w not in there for w in own.tolist()) > most:  # each such word costs an edit
            continue
        edits, s, e = best_edits(own.tolist(), near)
        if edits <= most and ((r, i) not in best or edits < best[r, i][0]):
            best[r, i] = (edits, first + s - low, first + e - low)
    return [(r, i, s, e, edits) for (r, i), (edits, s, e) in best.items()]


def _by_length(ids: list, texts: list[str]) -> list[Items]:
    """The items with words, those of similar length together.

    One very short item would otherwise make all others search by single words, and one very long
    item would pad all their windows.
    """
    groups = defaultdict(lambda: ([], []))
    for item, text, n in zip(ids, texts, np.diff(Words(pa.array(texts, pa.string()), lower=True).bounds).tolist()):
        if n:
            own_ids, own_texts = groups[n.bit_length()]
            own_ids.append(item)
            own_texts.append(text)
    return [Items(*groups[n]) for n in sorted(groups)]


def _passes(items: DataFrame, item_key: str, item_text: str) -> Iterator[list[Items]]:
    """The items in blocks of bounded size, so that a pass over the corpus carries one block at a time."""
    ids, texts = [], []
    for row in items.select(item_key, item_text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        if len(ids) == ITEMS_PER_PASS:
            yield _by_length(ids, texts)
            ids, texts = [], []
    if ids:
        yield _by_length(ids, texts)


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return (key, item key, start, end, edits) for every benchmark item that a text contains.

    Words are runs of characters other than ASCII white space, in lower case. A text contains an
    item when some part of it is at most a fifth of the item's words away in word edits; ``start``
    and ``end`` bound the nearest part, in words. Null and empty texts contain nothing, and null or
    empty items are nowhere. Rows with equal keys are searched one by one.
    """
    schema = docs.select(key).schema.add("_item", items.schema[item_key].dataType).add("start", "long").add(
        "end", "long").add("edits", "long")

    def search(block: list[Items]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, text) if block else ():
                words = Words(batch.column(text), lower=True)
                found = [(row, group.ids[i], *place) for group in block
                         for row, i, *place in _matches(words.hashes, words.bounds, group)]
                rows, item, *rest = zip(*found) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows, pa.int64())), pa.array(item, id_type),
                                                  *(pa.array(c, pa.int64()) for c in rest)], names=schema.names)
        return run

    id_type = to_arrow_type(items.schema[item_key].dataType)
    found = None
    for block in _passes(items, item_key, item_text):
        part = docs.select(key, text).mapInArrow(search(block), schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("_item", item_key)


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    def drop(block: list[Items]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, text):
                clean = np.ones(batch.num_rows, bool)
                words = Words(batch.column(text), lower=True)
                for group in block:
                    clean[[m[0] for m in _matches(words.hashes, words.bounds, group)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for block in _passes(items, item_key, item_text):
        docs = docs.mapInArrow(drop(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item in every document, with its place and the number of edited words."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
