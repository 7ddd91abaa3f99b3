"""Removal of long word passages that an earlier text already has, by hashed stretches of words.

An edge is a run of ``span`` consecutive words, a path a stretch of edges with the same anchor in
one document. Paths that repeat as a whole are found by the hash of their content; only where the
same anchor has different surroundings are single edges compared, and edges that follow one
another join into spans again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.hashing import Words, chunks
from lotwise.llm.repeats import merged, removed_spans, repeated_stretches, window_hashes
from lotwise.llm.storage import saved

SPAN_WORDS = 20
ANCHOR_WORDS = 4


def _joined_edges(edges: DataFrame, span: int) -> DataFrame:
    """Spans of words covered by edges (doc, start) whose starts follow one another."""
    starts = edges.groupBy("doc").agg(F.sort_array(F.collect_list("start")).alias("s"))
    begins = F.filter("s", lambda x, i: (i == 0) | (F.get("s", i - 1) != x - 1))
    ends = F.filter("s", lambda x, i: F.coalesce(F.get("s", i + 1) != x + 1, F.lit(True)))
    return starts.select("doc", F.explode(F.arrays_zip(begins.alias("b"), ends.alias("e"))).alias("z")).select(
        "doc", F.col("z.b").alias("start"), (F.col("z.e") + span).alias("end"))


def repeated_passages(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Word spans of each doc that repeat ``span`` or more words found earlier, as (doc, found).

    Earlier means a smaller doc, or the same doc and an earlier word; ``docs`` has (doc, text).
    """
    paths = repeated_stretches(docs, "word", span, min(ANCHOR_WORDS, span))
    paths = saved(paths)
    later = paths.where("not lead").select("doc", "start", (F.col("start") + F.col("windows") + span - 1).alias("end"))
    edges = saved(window_hashes(docs, paths.where("lead and mixed"), "word", span))
    first = edges.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
    again = edges.join(first.where("n > 1"), "window").where(F.struct("doc", "start") != F.col("first"))
    return removed_spans(later.unionByName(_joined_edges(again, span)))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             span: int = SPAN_WORDS) -> DataFrame:
    """Return key, text, n_words, n_removed and spans, without the words of passages found earlier.

    Words are runs of characters other than ASCII white space. A word goes when it lies in ``span``
    consecutive words that also start earlier, in a row with a smaller key or further up in the same
    text; the corpus keeps the first copy. Texts are compared as given, not as left over. The
    remaining words are joined by one space.

    The key must be an integer that no two rows share. Rows with a null key keep their text; a null
    text has no words. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kept = pa.schema([(key, pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = []
            words = Words(batch.column("text"), lower=False)
            data = words.data.tobytes()
            for i, (doc, found) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("found").to_pylist())):
                a, b = words.bounds[i], words.bounds[i + 1]
                own = data[words.start[a] : words.end[b - 1]].split() if b > a else []
                spans, left, at = merged(found), [], 0
                for start, end in spans:
                    left += own[at:start]
                    at = end
                left += own[at:]
                rows.append((doc, b" ".join(left).decode(), len(own), len(own) - len(left),
                             [{"start": s, "end": e} for s, e in spans]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kept)], schema=kept)

    return docs.join(repeated_passages(docs, span), "doc", "left").mapInArrow(
        cut, f"`{key}` long, text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
                       F.size("spans").alias("n_spans"))
