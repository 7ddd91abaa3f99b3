"""Ranked lexical search: the documents that share the most telling words with each query text.

Many documents look the same to a set of queries: they have the same counts of the queries' words
and are about equally long. Such documents form a class, which is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.hashing import chunks
from lotwise.llm.spelling import LETTERS_AND_DIGITS, LOWER_CASE, spelled_words
from lotwise.llm.storage import saved

MOST = 50
ITEMS_PER_PASS = 1000
CLASSES_AT_ONCE = 512


@dataclass
class Queries:
    """A block of queries: its distinct terms and, for each term, the queries that have it."""

    ids: list
    terms: pa.Array
    bounds: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        words, bounds = spelled_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, LOWER_CASE)
        coded = words.dictionary_encode()
        pairs = np.unique(np.stack([coded.indices.to_numpy(), np.repeat(np.arange(len(ids)), np.diff(bounds))], axis=1), axis=0)
        return cls(ids, coded.dictionary, np.searchsorted(pairs[:, 0], np.arange(len(coded.dictionary) + 1)), pairs[:, 1])


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; each is searched in a pass of its own."""
    ids, texts = [], []
    for row in items.select(F.col(key), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_PER_PASS:
            yield Queries.of(ids, texts)
            ids, texts = [], []
    if ids:
        yield Queries.of(ids, texts)


def _bags(queries: Queries):
    """Each text's number of terms, and a bag: pairs of a query term and its count, as 32-bit integers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, bounds = spelled_words(batch.column("text"), LETTERS_AND_DIGITS, LOWER_CASE)
            term = pc.index_in(words, value_set=queries.terms)
            known = term.is_valid().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[known]
            pair, n = np.unique(row * len(queries.terms) + term.drop_null().to_numpy(), return_counts=True)
            row, term = np.divmod(pair, max(1, len(queries.terms)))
            ends = 8 * np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            bags = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(ends), pa.py_buffer(np.stack([term, n], axis=1).astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.diff(bounds)), bags], names=["doc", "n", "bag"])
    return count


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bags' rows, terms and counts, one entry for each pair."""
    ends = np.frombuffer(bags.buffers()[1], np.int32)[bags.offset : bags.offset + len(bags) + 1] // 8
    both = np.frombuffer(bags.buffers()[2] or b"", "<u4", 2 * int(ends[-1])).reshape(-1, 2)[ends[0] :].astype(np.int64)
    return np.repeat(np.arange(len(bags)), np.diff(ends)), both[:, 0], both[:, 1]


def _documents_by_term(n_terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(_pairs(batch.column("bag"))[1], minlength=n_terms)
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], names=["term", "documents"])
    return count


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """The positions of each item's highest scores; of equal ones, those with the smallest first id."""
    order = np.lexsort((first, -score, item))
    place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return order[place < most]


def _scored(queries: Queries, weight: np.ndarray, most: int):
    """The best classes of a task for each query."""
    n_items = len(queries.ids)

    def scores(m: np.ndarray, bags: pa.Array) -> np.ndarray:
        row, term, tf = _pairs(bags)
        value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        held = np.diff(queries.bounds)[term]
        posting = np.arange(held.sum()) + np.repeat(queries.bounds[term] - (np.cumsum(held) - held), held)
        cell = np.repeat(row * n_items, held) + queries.holders[posting]
        # The sums stay far below 2**53, so doubles add them exactly.
        return np.bincount(cell, np.repeat(value, held), len(bags) * n_items).reshape(-1, n_items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, first, digest = best = [np.zeros(0, np.int64)] * 4
        least = np.ones(n_items)  # what a class must reach to count
        for batch in batches:
            for at in range(0, batch.num_rows, CLASSES_AT_ONCE):
                part = batch.slice(at, CLASSES_AT_ONCE)
                found = scores(part.column("m").to_numpy(), part.column("bag"))
                row, new = np.nonzero(found >= least)
                columns = new, found[row, new].astype(np.int64), *(part.column(c).to_numpy()[row] for c in ("first", "digest"))
                item, score, first, digest = best = [np.concatenate(c) for c in zip(best, columns)]
                kept = _best(item, score, first, most)
                item, score, first, digest = best = [c[kept] for c in best]
                full = np.flatnonzero(np.bincount(item, minlength=n_items) == most)
                least[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["item", "score", "first", "digest"])
    return search


def _search_block(docs: DataFrame, queries: Queries, most: int) -> DataFrame | None:
    """(item, rank, doc, score) for one block of queries, by their number in it."""
    bags = saved(docs.mapInArrow(_bags(queries), "doc long, n long, bag binary"))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    if not total["terms"] or not len(queries.terms):
        return None
    known = bags.where(F.length("bag") > 0)
    having = np.zeros(len(queries.terms), np.int64)
    counts = known.select("bag").mapInArrow(_documents_by_term(len(having)), "term long, documents long")
    for row in counts.groupBy("term").agg(F.sum("documents")).collect():  # a row for each term of the block
        having[row[0]] = row[1]
    weight = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in having.tolist()])

    length = F.expr(f"50L + (50L * n * {total['documents']}L) div {total['terms']}L")
    known = known.where("doc is not null").select("doc", length.alias("m"), "bag").withColumn("digest", F.xxhash64("m", "bag"))
    classes = known.groupBy("digest", "m", "bag").agg(F.min("doc").alias("first"))
    top = classes.mapInArrow(_scored(queries, weight, most), "item long, score long, first long, digest long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first", "digest")
    top = saved(top.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place"))

    # Only the first members of the best classes can be among the results: find them by digest, then by content.
    near = known.join(top.select("digest").distinct(), "digest", "left_semi")
    shown = near.join(top.select(F.col("first").alias("doc"), "digest").distinct(), ["doc", "digest"])
    shown = shown.select(F.col("doc").alias("first"), "digest", "m", "bag").distinct()
    members = near.join(shown, ["digest", "m", "bag"]).select("first", "digest", "doc")
    order = Window.partitionBy("first", "digest").orderBy("doc")
    members = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return top.join(members, ["first", "digest"]).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select("item", "rank", "doc", "score")


def search(docs: DataFrame, items: DataFrame, most: int = MOST, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return (item key, rank, key, score): the ``most`` best documents for each row of ``items``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. With N
    documents that have terms, L terms in all of them, n in this one, and a term in df documents and
    tf times in this one, the score sums w * (10**9 * tf div (1000 * tf + 20 * m)) over the item's
    distinct terms, where w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and
    m = 50 + (50 * n * N) div L. Rank 1 has the highest score; equal scores are in order of the key,
    which must be an integer. Only scores above 0 count.

    Null and empty texts have no terms: as documents they are never found, as items they find
    nothing. Documents without a key count in N, L and df but are not returned. Equal rows are ranked
    one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    id_type = items.schema[item_key].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    result = None
    for queries in _blocks(items, item_key, item_text):
        found = _search_block(docs, queries, most)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(queries.ids)), f"item long, item_id {id_type}")
            found = found.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
            result = found if result is None else result.unionByName(found)
    result = spark.createDataFrame([], schema) if result is None else result
    return result.withColumnsRenamed({"item_id": item_key, "doc_id": key})


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
