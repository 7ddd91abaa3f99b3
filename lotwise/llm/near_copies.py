"""Near copies: texts whose sets of five-word runs have a Jaccard similarity of at least 0.8.

Sets that cannot have a partner are skipped early, by a bound that no linked set fails. Lists of the
index are skipped by position and size, and instead of comparing all members of a list with one
another, each is compared with the list's leader; the other pairs' answers mostly follow from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.components import components
from lotwise.llm.hashing import Words, chunks, mix
from lotwise.llm.storage import saved

SHINGLE_WORDS = 5
PERCENT = 80


def _spare(n: int | Column) -> int | Column:
    """The most hashes of a set of n that a similar set can lack."""
    return n - (F.ceil(PERCENT * n / 100) if isinstance(n, Column) else -(-PERCENT * n // 100))


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of five words; shorter texts are one run."""
    words = Words(column, lower=True)
    n = max(0, len(words.hashes) - SHINGLE_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = mix(runs + words.hashes[k : k + n])
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole + words.hashes[k])
            yield whole


def _sets(docs: DataFrame, whole: bool) -> DataFrame:
    """(doc, n, digest, tokens) of each (doc, text): the set's size, hash and hashes.

    Unless ``whole``, only the smallest hashes are given: half as many again as a similar set can lack, and two.
    """
    schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("digest", pa.int64()), ("tokens", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = list(_shingle_sets(batch.column("text")))
            digests = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            kept = sets if whole else [s[: _spare(len(s)) + _spare(len(s)) // 2 + 2] for s in sets]
            offsets = np.cumsum([0, *map(len, kept)])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(kept).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests), tokens], schema=schema)

    return docs.mapInArrow(run, "doc long, n long, digest long, tokens array<long>")


def _may_have_partner(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """The docs with enough of their smallest hashes among the others' smallest ones; no linked set is left out.

    In two similar sets, the k-th smallest common hash comes after k - 1 common ones and at most
    ``spare`` others. Of the hashes kept, spare + spare / 2 + 2, more than spare / 2 are therefore
    kept in both sets, also where the sets differ in size.
    """
    # Both uses read the same columns, so that the sets are shuffled once; sizes come in afterwards.
    tokens = sets.select("doc", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    counts = tokens.join(shared, "token", "left_semi").groupBy("doc").agg(F.count("*").alias("both"))
    return counts.join(sizes, "doc").where(F.col("both") > F.floor(_spare(F.col("n")) / 2)).select("doc")


def _ordered(sets: DataFrame) -> DataFrame:
    """(doc, n, own, tokens): how many hashes no other set has, and the shared ones from rare to frequent."""
    tokens = sets.select("doc", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    rows = tokens.join(shared, "token").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "token"))).alias("t"))
    return rows.select("doc", "n", (F.col("n") - F.size("t")).alias("own"), F.col("t.token").alias("tokens"))


def _needed(n: Column, m: Column) -> Column:
    """The least overlap with which sets of n and m hashes are similar enough."""
    return F.ceil(PERCENT * (n + m) / (100 + PERCENT))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add both sets' sizes and their overlap to pairs (a, b)."""
    side = lambda c: sets.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"t_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").withColumn(
        "both", F.size(F.array_intersect("t_a", "t_b"))).drop("t_a", "t_b")


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets that are similar enough, directly or through others.

    Two similar sets have their rarest common hash among the first ``n - needed + 1`` of either, so
    only those are listed. In each list, every set meets the leader, the one with the fewest hashes
    of its own. A set that isn't linked to its leader can overlap another member by no more than
    what either shares with the leader and what either has outside of it; only pairs that could
    still be similar are compared.
    """
    listed = F.col("n") - F.ceil(PERCENT * F.col("n") / 100) + 1 - F.col("own")
    lists = saved(sets.where(listed > 0).select(
        "doc", "n", "own", F.posexplode(F.slice("tokens", F.lit(1), listed.cast("int"))).alias("at", "token")))
    leaders = lists.groupBy("token").agg(F.count("*").alias("docs"), F.min(F.struct(F.col("own") / F.col("n"), "doc"))["doc"].alias("b"))
    members = lists.join(leaders.where("docs > 1"), "token").groupBy(F.col("doc").alias("a"), "b").agg(
        F.min(F.col("at") + F.col("own")).alias("first"), F.first("own").alias("own"))
    members = saved(_verified(members, sets))
    similar = 100 * F.col("both") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))
    linked = members.where(similar).select("a", "b")
    # What a member shares with any other set lies in the leader (both) or outside of it (more).
    known = members.select("b", "a", F.col("n_a").alias("n"), "both", "first", similar.alias("linked"),
                           (F.col("n_a") - F.col("own") - F.col("both")).alias("more"))
    smallest = known.groupBy("b").agg(F.min("n").alias("smallest"))
    loose = known.where("not linked").join(smallest, "b").where(
        F.col("both") + F.col("more") >= _needed(F.col("n"), F.greatest("smallest", F.ceil(PERCENT * F.col("n") / 100))))
    u, v = loose.alias("u"), known.alias("v")
    c = F.col
    most = F.least(F.least(c("u.both"), c("v.both")) + F.least(c("u.more"), c("v.more")),
                   c("u.n") - c("u.first"), c("v.n") - c("v.first"))
    pairs = u.join(v, (c("u.b") == c("v.b")) & (c("u.a") != c("v.a")) & (c("v.linked") | (c("u.a") < c("v.a")))
                   & (most >= _needed(c("u.n"), c("v.n"))))
    pairs = pairs.select(F.least("u.a", "v.a").alias("a"), F.greatest("u.a", "v.a").alias("b")).distinct()
    return linked.unionByName(_verified(pairs, sets).where(similar).select("a", "b"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, n_shingles, component_id): the set's size and the smallest key reachable by links.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of
    fewer than five words has one shingle, the whole of it. Two texts are linked when their sets'
    intersection is at least 80 % of their union; texts without words are linked with nothing.

    The key must be an integer that no two rows share; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = saved(_sets(docs, whole=False))
    alike = found.groupBy("n", "digest").agg(F.min("doc").alias("first"))
    classes = saved(found.drop("tokens").join(alike, ["n", "digest"]).select("doc", "n", "first"))
    distinct = found.join(classes.where("doc = first and n > 1").select("doc"), "doc", "left_semi")
    likely = docs.join(saved(_may_have_partner(distinct, classes.select("doc", "n"))), "doc", "left_semi")
    sets = saved(_ordered(saved(_sets(likely, whole=True))))
    groups = components(_links(sets))
    joined = classes.join(groups, classes["first"] == groups["id"], "left")
    return joined.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(
        F.col("n") == 0, F.col("doc")).otherwise(F.coalesce("component", "first")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
