"""Approximate nearest neighbours by forests of random-projection trees.

The vectors are dealt into shards of bounded size as they are read, and each shard gets a forest of
its own, so that no vector, however often it occurs, can crowd a tree or a task. Queries go to all
shards in blocks, and each shard's best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import saved

SHARD_ROWS = 1 << 16
TREES = 10
LEAF_ROWS = 128
#: Rows that a query visits in a shard's leaves, those of all trees together, as a share of the shard's rows.
#: Vectors without any structure in 64 dimensions need this many for a recall above 0.9, also in shards of a
#: few hundred rows; clustered ones need less.
VISITED = 1.4
QUERIES_PER_PASS = 1 << 15
QUERIES_AT_ONCE = 256

INDEX = "rows int, size int, depth int, ids binary, vectors binary, planes binary, cuts binary, leaves binary"


def _usable(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors that can be compared, in one matrix for each number of components."""
    length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    start = np.cumsum(length) - length
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null components become NaN
    named = ids.is_valid().to_numpy(zero_copy_only=False)
    for size in np.unique(length[length > 0]).tolist():
        rows = np.flatnonzero((length == size) & named)
        matrix = values[start[rows][:, None] + np.arange(size)]
        good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        yield ids.take(pa.array(rows[good])).to_numpy(), matrix[good]


def _bounds(rows: int, level: int) -> np.ndarray:
    """Where each node's rows begin when all rows are halved ``level`` times."""
    bounds = np.array([0, rows])
    for _ in range(level):
        bounds = np.insert(bounds, np.arange(1, len(bounds)), (bounds[1:] + bounds[:-1]) // 2)
    return bounds


def _grown(vectors: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree: each node's direction and cut, and the rows in the order of the leaves.

    A node halves its rows by their projections on the line through two of them.
    """
    order, planes, cuts = np.arange(len(vectors)), [], []
    for level in range(depth):
        bounds = _bounds(len(vectors), level)
        for low, high in zip(bounds, bounds[1:]):
            own = order[low:high]
            a, b = vectors[rng.choice(own, 2, replace=False)]
            plane = a - b if (a != b).any() else rng.standard_normal(len(a))
            plane = plane / np.abs(plane).max()
            plane /= np.linalg.norm(plane)
            along, half = vectors[own] @ plane, (high - low) // 2
            split = np.argpartition(along, half)
            order[low:high] = own[split]
            planes.append(plane)
            cuts.append((along[split[:half]].max() + along[split[half]]) / 2)
    return np.array(planes).reshape(-1, vectors.shape[1]), np.array(cuts), order


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", trees: int = TREES,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Deal vectors into shards, each with a forest over all its rows, and store them in the shared folder.

    Vectors that are null, empty, all zero, or hold null or non-finite components are left out, and
    so are rows without a key, which must be an integer. Vectors of different lengths get shards of
    their own.
    """
    def shard(size: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> dict:
        ids, matrix = (np.concatenate(c) for c in zip(*parts))
        depth = max(0, int(np.ceil(np.log2(len(ids) / LEAF_ROWS))))
        rng = np.random.default_rng(len(ids))
        planes, cuts, leaves = (np.concatenate(c) for c in zip(*(_grown(matrix, depth, rng) for _ in range(trees))))
        return {"rows": len(ids), "size": size, "depth": depth, "ids": ids.astype("<i8").tobytes(),
                "vectors": matrix.tobytes(), "planes": planes.tobytes(), "cuts": cuts.tobytes(),
                "leaves": leaves.astype("<i4").tobytes()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for ids, matrix in _usable(batch.column("id"), batch.column("vector")):
                parts = waiting.setdefault(matrix.shape[1], [])
                parts.append((ids, matrix))
                if sum(len(i) for i, _ in parts) >= shard_rows:
                    yield pa.RecordBatch.from_pylist([shard(matrix.shape[1], parts)], SCHEMA)
                    parts.clear()
        for size, parts in waiting.items():
            if any(len(i) for i, _ in parts):
                yield pa.RecordBatch.from_pylist([shard(size, parts)], SCHEMA)

    columns = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return saved(columns.mapInArrow(build, INDEX))


SCHEMA = pa.schema([(name, pa.int32() if kind == "int" else pa.binary()) for name, kind in map(str.split, INDEX.split(", "))])


class Forest:
    """A shard of the index with its trees."""

    def __init__(self, row: dict):
        self.depth, size = row["depth"], row["size"]
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
        self.planes = np.frombuffer(row["planes"]).reshape(-1, size)
        self.cuts = np.frombuffer(row["cuts"])
        self.leaves = np.frombuffer(row["leaves"], "<i4")
        self.trees = len(self.leaves) // len(self.ids)
        bounds = _bounds(len(self.ids), self.depth)
        self.start = (np.arange(self.trees)[:, None] * len(self.ids) + bounds[:-1]).ravel()
        self.sizes = np.tile(np.diff(bounds), self.trees)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """The leaves of all trees in the order in which one priority queue gives them out, for each query.

        A leaf's priority is the least margin by which the query lies on its side of the cuts above
        it; those on the other side count as negative.
        """
        margin = (queries @ self.planes.T - self.cuts).reshape(len(queries), self.trees, -1)
        priority = np.full((len(queries), self.trees, 1), np.inf)
        for level in range(self.depth):
            own = margin[:, :, (1 << level) - 1 : (2 << level) - 1]
            sides = np.minimum(priority, -own), np.minimum(priority, own)
            priority = np.stack(sides, axis=3).reshape(len(queries), self.trees, -1)
        return np.argsort(-priority.reshape(len(queries), -1), axis=1, kind="stable")

    def nearest(self, own_id: int, query: np.ndarray, queue: np.ndarray, most: int, visited: float):
        """Ids and exact distances of the ``most`` nearest rows in the leaves that a query visits."""
        last = np.searchsorted(np.cumsum(self.sizes[queue]), visited * len(self.ids)) + 1
        seen = np.zeros(len(self.ids), bool)
        for leaf in queue[:last].tolist():
            seen[self.leaves[self.start[leaf] : self.start[leaf] + self.sizes[leaf]]] = True
        rows = np.flatnonzero(seen & (self.ids != own_id))
        if len(rows) > most:  # leave out what is farther even if rounding errors favour it
            length = self.squares[rows] + query @ query
            square, error = length - 2 * (self.vectors[rows] @ query), 1e-12 * length
            rows = rows[square - error <= np.partition(square + error, most - 1)[most - 1]]
        distance = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
        best = np.lexsort((self.ids[rows], distance))[:most]
        return self.ids[rows[best]], distance[best]


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Comparable queries in blocks of bounded size and equal length."""
    def gathered(rows: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, vectors = zip(*rows)
        return _usable(pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64())))

    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERIES_PER_PASS:
            yield from gathered(rows)
            rows = []
    if rows:
        yield from gathered(rows)


def search_index(index: DataFrame, queries: DataFrame, most: int = 10, visited: float = VISITED,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return (query_id, rank, key, score): the ``most`` nearest indexed vectors found for each query.

    ``score`` is the Euclidean distance in double precision; equal ones are in order of the key. A
    query never finds rows with its own key. Each shard's trees give out their leaves through one
    shared priority queue until ``visited`` times the shard's rows have been visited; a row counts
    each time that a tree gives it. Then all rows seen are compared exactly. Queries that cannot be
    compared (see ``build_index``) find nothing; equal queries are answered one by one.
    """
    def search(ids: np.ndarray, matrix: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["size"] != matrix.shape[1]:
                        continue
                    forest = Forest(row)
                    for at in range(0, len(ids), QUERIES_AT_ONCE):
                        block = slice(at, at + QUERIES_AT_ONCE)
                        found = [(n, i, *forest.nearest(i, q, leaves, most, visited)) for n, (i, q, leaves) in enumerate(
                            zip(ids[block].tolist(), matrix[block], forest.queue(matrix[block])), at)]
                        number, query, near, score = zip(*found)
                        times = [len(x) for x in near]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                            np.repeat(number, times), np.repeat(query, times), np.concatenate(near), np.concatenate(score))],
                            names=["number", "query_id", "id", "score"])
        return run

    result = None
    for ids, matrix in _blocks(queries.select(F.col(key).cast("long"), F.col(vector))):
        found = index.mapInArrow(search(ids, matrix), "number long, query_id long, id long, score double")
        order = Window.partitionBy("number").orderBy("score", "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        found = found.select("query_id", "rank", F.col("id").alias(key), "score")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return index.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    return result


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by its id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0))
