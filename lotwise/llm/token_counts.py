"""Exact token totals of a corpus for every context limit, from one histogram of document lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.hashing import chunks
from lotwise.llm.packing import TOKENIZER
from lotwise.llm.storage import saved
from lotwise.llm.tokens import word_tokenizer


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """How many documents encode to each number of tokens, as (length, documents).

    ``tokenizer`` is the path of a tokenizer definition, read on the driver. Null and empty texts
    have length 0; equal rows count each; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in chunks(batches, "text"):
            ids = encoder.encode(t or "" for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64())], names=["length"])

    lengths = docs.select(F.col(text).alias("text")).mapInArrow(count, "length long")
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at every length in the histogram.

    ``longer`` documents exceed the limit; ``truncated_total`` is the number of tokens left when
    they are cut to it, ``full_total`` the tokens of documents that fit, and ``share`` the part of
    documents that fit, so that the first length with a share of at least q is the q-quantile.
    The sums run over distinct lengths, which are few however many documents there are.
    """
    up = Window.orderBy("length")
    after = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.select(
        "length", "documents", F.sum("documents").over(up).alias("fitting"),
        F.sum(F.col("length") * F.col("documents")).over(up).alias("full_total"),
        F.coalesce(F.sum("documents").over(after), F.lit(0)).alias("longer"))
    return sums.withColumn("truncated_total", F.col("full_total") + F.col("length") * F.col("longer")).withColumn(
        "share", F.col("fitting") / (F.col("fitting") + F.col("longer")))


def total_at(totals: DataFrame, limit: int) -> int:
    """The corpus's tokens when every document is cut to ``limit``, from ``context_totals``.

    0 for an empty corpus.
    """
    below = totals.where(F.col("length") <= limit).orderBy(F.col("length").desc()).first()
    if below:
        return below["full_total"] + limit * below["longer"]
    least = totals.orderBy("length").first()
    return limit * (least["documents"] + least["longer"]) if least else 0


def document_token_totals(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return context_totals(saved(length_histogram(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)))
