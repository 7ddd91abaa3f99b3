"""Removal of long repeated byte strings by longest-previous-factor arrays.

Anchors bring every text that may share a string of ``span`` bytes together. There, a suffix array
is built; for each suffix, the nearest ones in suffix order that stand earlier in the text (the
previous and next smaller positions) hold its longest earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.hashing import chunks, utf8
from lotwise.llm.repeats import (flat_wanted, merged, read_stretches, removed_spans, repeated_stretches,
                                 window_hashes)
from lotwise.llm.storage import saved

SPAN_BYTES = 400
ANCHOR_BYTES = 80
MAX_BODIES = 2000
BLOCK_BYTES = 1_000_000


def suffix_classes(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix among all, compared over its first ``depth`` symbols; equal ones share a rank.

    Ranks over k symbols give those over up to 2k: a pair of ranks orders the joined runs.
    """
    rank, known = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        later = np.zeros(len(rank), np.int64)
        later[: len(rank) - step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1]
        known += step
    return rank


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the last place before it with a smaller value, or -1.

    A candidate that is too large is replaced by its own candidate: all values between are larger still.
    """
    near = np.arange(-1, len(values) - 1)
    todo = np.arange(len(values))
    while len(todo := todo[(near[todo] >= 0) & (values[near[todo]] > values[todo])]):
        near[todo] = near[near[todo]]
    return near


def factor_matches(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position, whether ``depth`` symbols from there on also start earlier, and later, in the text.

    The longest previous factor of a suffix is shared with the nearest suffix on either side, in
    suffix order, that stands earlier in the text; the longest next factor likewise.
    """
    rank = suffix_classes(text, depth)
    order = np.argsort(rank, kind="stable")

    def matched(position: np.ndarray) -> np.ndarray:
        before = _nearest_smaller(position)
        after = len(order) - 1 - _nearest_smaller(position[::-1])[::-1]
        found = np.zeros(len(text), bool)
        for near, there in ((before, before >= 0), (after, after < len(order))):
            own, other = order[there], order[near[there]]
            found[own] |= rank[own] == rank[other]
        return found

    return matched(order), matched(-order)


def _block_spans(rows: list[tuple], span: int, keep_first: bool) -> list[tuple[int, int, int]]:
    """Matched (doc, start, end) spans among bodies given as (anchor, doc, start, windows, copies, body)."""
    rows.sort(key=lambda r: r[:3])
    # Each body ends in a symbol of its own, which no match crosses.
    text = np.concatenate([x for i, r in enumerate(rows) for x in (np.frombuffer(r[5], np.uint8), [256 + i])])
    earlier, later = factor_matches(text, span)
    found = earlier if keep_first else earlier | later
    out, at = [], 0
    for _, doc, start, windows, copies, body in rows:
        if keep_first or copies == 1:
            hit = np.concatenate(([False], found[at : at + windows], [False]))
            edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
            out += [(doc, start + a, start + b - 1 + span) for a, b in zip(edges[::2], edges[1::2])]
        at += len(body) + 1
    return out


BODY = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()),
                  ("copies", pa.int64()), ("body", pa.binary())])
SPAN = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _bodies(docs: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = utf8(batch.column("text"))
        data, (row, anchor, start, windows, copies) = data.tobytes(), flat_wanted(batch, bounds)
        bodies = [data[a : a + n + span - 1] for a, n in zip(start.tolist(), windows.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), batch.column("doc").take(pa.array(row)), pa.array(start - bounds[row]), pa.array(windows),
             pa.array(copies), pa.array(bodies, pa.binary())], schema=BODY)

    return read_stretches(docs, wanted, read, "anchor long, doc long, start long, windows long, copies long, body binary")


def _compared_by_suffix(bodies: DataFrame, span: int, keep_first: bool) -> DataFrame:
    """Sort bodies by anchor and compare them in blocks of whole anchors."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            spans = list(zip(*_block_spans(rows, span, keep_first))) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in spans], schema=SPAN)

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield result(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[5])
        if rows:
            yield result(rows)

    return bodies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "doc long, start long, end long")


def repeated_strings(docs: DataFrame, span: int = SPAN_BYTES, keep_first: bool = True) -> DataFrame:
    """Byte spans of each doc made of repeated strings of ``span`` bytes or more, as (doc, found).

    With ``keep_first``, the first occurrence by (doc, position) is no repeat. An anchor with over
    ``MAX_BODIES`` different surroundings is too much for one suffix array; its windows are then
    spread over all tasks by their hash and grouped there.
    """
    found = saved(repeated_stretches(docs, "byte", span, min(ANCHOR_BYTES, span)))
    whole = found.where("not lead" if keep_first else "copies > 1").select(
        "doc", "start", (F.col("start") + F.col("windows") + span - 1).alias("end"))
    leads = found.where("lead and mixed")
    crowded = leads.groupBy("anchor").agg(F.count("*").alias("bodies")).where(F.col("bodies") > MAX_BODIES).drop("bodies")
    compared = _compared_by_suffix(_bodies(docs, leads.join(crowded, "anchor", "left_anti"), span), span, keep_first)
    windows = saved(window_hashes(docs, leads.join(crowded, "anchor", "left_semi"), "byte", span))
    alike = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
    repeat = F.struct("doc", "start") != F.col("first") if keep_first else F.col("copies") == 1
    spread = windows.join(alike.where("n > 1"), "window").where(repeat).select(
        "doc", "start", (F.col("start") + span).alias("end"))
    return removed_spans(whole.unionByName(compared).unionByName(spread))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN_BYTES,
                            keep_first: bool = True) -> DataFrame:
    """Return key, kept (the bytes left), n_bytes, n_removed and spans, without repeated strings.

    A byte goes when it lies in a string of ``span`` bytes that also starts elsewhere in the table:
    earlier, with ``keep_first``, so that one copy stays; anywhere, without it. Strings never cross
    texts, and are compared as given, not as left over.

    The key must be an integer that no two rows share. Rows with a null key keep their text; a null
    text counts as empty. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = pa.schema([(key, pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            data, rows = data.tobytes(), []
            for i, (doc, found) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("found").to_pylist())):
                own, spans = data[bounds[i] : bounds[i + 1]], merged(found)
                starts, ends = [0, *(e for _, e in spans)], [*(s for s, _ in spans), len(own)]
                left = b"".join(own[a:b] for a, b in zip(starts, ends))
                rows.append((doc, left, len(own), len(own) - len(left), [{"start": s, "end": e} for s, e in spans]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.join(repeated_strings(docs, span, keep_first), "doc", "left").mapInArrow(
        cut, f"`{key}` long, kept binary, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document lie in strings found elsewhere too, and a digest of the others."""
    left = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
