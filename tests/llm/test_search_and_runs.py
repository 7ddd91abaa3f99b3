"""Ranked search, nearest neighbours and periodic runs against plain versions, on made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from lotwise.llm import neighbours, periodic, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, most):
    bags = [(i, collections.Counter(_terms(t))) for i, t in docs]
    documents, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    having = collections.Counter(t for _, b in bags for t in b)
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) for t in _terms(text)}
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * bag.total() * documents // max(1, total)
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t, w in weight.items() if bag[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("block", [ranking.ITEMS_PER_PASS, 3])
def test_ranks_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "ITEMS_PER_PASS", block)
    monkeypatch.setattr(ranking, "CLASSES_AT_ONCE", 7)
    rng = random.Random(2)
    words = ["Ünder", "a1", "THE", "of", "ß", "x"] + [f"w{i}" for i in range(60)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    texts = [None, "", "?!", prose(3000), *(prose(rng.randint(1, 40)) for _ in range(80))]
    texts += [texts[5]] * 30 + ["w1 w2"] * 9  # large classes, of which only the first members rank
    docs = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, prose(9)), (3, "of x"), (3, "of x")]
    items = [(1, prose(12)), (2, None), (3, ""), (4, "nowhere"), (5, texts[5]), (5, "w1 W2 w1"), (6, prose(300))]
    table = spark.createDataFrame([(*d, "y") for d in docs], "doc_id long, text string, item string").repartition(4)
    found = ranking.search(table, spark.createDataFrame(items, "item_id long, text string"), most=8).collect()
    assert sorted(map(tuple, found)) == sorted(_ranked(docs, items, 8))


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id int, text string")
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranking.search(docs, items).collect() == []
    assert ranking.search(docs.where("false"), items).collect() == []
    assert ranking.search(docs, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_nearest_neighbours_are_exact_in_distance_and_nearly_all_found(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((1500, 16)).astype("f4").astype(float)
    matrix[200:800] = matrix[200]  # one vector holds more than a third of the rows
    rows = [(i, v) for i, v in enumerate(matrix.tolist())]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] * 16), (2004, [math.nan] * 16),
           (2005, [math.inf] + [1.0] * 15), (None, [1.0] * 16), (2010, [1.0, 2.0]), (2020, [1.0, 3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id int, embedding array<float>, id string").repartition(3)
    index = neighbours.build_index(table, shard_rows=400)
    found = collections.defaultdict(list)
    for r in neighbours.search_index(index, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 10):
        distance = np.sqrt(np.square(matrix - matrix[query]).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(1500), distance)).tolist() if i != query][:10]
        hits += len({i for i, _ in found[query]} & set(near))
        assert all(distance[i] == score for i, score in found[query])
        assert found[query] == sorted(found[query], key=lambda x: (x[1], x[0])) and len(found[query]) == 10
    assert hits >= 0.9 * 1500
    assert found[2010] == [(2020, 1.0)] and found[2020] == [(2010, 1.0)] and set(found) == {*range(0, 1500, 10), 2010, 2020}
    assert neighbours.search_index(index, table.where("false")).collect() == []
    assert neighbours.search_index(neighbours.build_index(table.where("false")), table.where("vec_id = 10")).collect() == []


def _runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_periodic_runs_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = [None, "", "  \n", "one", "a " * 700, "a b\t" * 6, "x " + "a b c " * 40 + "a b y", "é ü " * 30 + "é é " * 9]
    for _ in range(250):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(0, 90))]
        if rng.random() < 0.6 and len(words) > 5:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    collapsed = periodic.collapse_runs(docs.repartition(3))
    digests = collections.Counter(map(tuple, periodic.run_digests(collapsed).collect()))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = collections.Counter()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        expected[(i if i % 9 else None, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                  sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                  sha(" ".join(w for k, w in enumerate(words) if k not in gone)))] += 1
    assert digests == expected
    assert periodic.collapse_runs(docs.where("false")).collect() == []
