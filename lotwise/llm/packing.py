"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.hashing import chunks
from lotwise.llm.storage import saved
from lotwise.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
MERGED_TASKS = 256
END = (1).to_bytes(4, "little")
TOKENIZER = "word_bpe_49k.json"


class Windows:
    """A fixed number of open windows; each piece goes to the one that it fills best.

    ``place`` returns the piece's window and offset. When no window has room and all are open,
    the fullest one is closed for a new one.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most, self.made = size, most, 0
        self.free: list[tuple[int, int]] = []  # (free tokens, window), ascending

    def place(self, length: int) -> tuple[int, int]:
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                self.free.pop(0)
            room, window = self.size, self.made
            self.made += 1
        if room > length:
            insort(self.free, (room - length, window))
        return window, self.size - room


PIECES = "start long, length long, ids binary, doc_tokens long, window long, offset long, task long, open boolean"


def _first_pass(definition: str, size: int, most: int):
    """Pieces with their windows, then one row for each window still open, with its tokens as length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows, task, key = word_tokenizer(definition), Windows(size, most), TaskContext.get().partitionId(), None
        for batch in chunks(batches, "text"):
            key, rows = batch.column("key"), []
            texts = (t or "" for t in batch.column("text").to_pylist())
            for k, ids in enumerate(tokenizer.encode(texts)):
                ids += END
                n = len(ids) // 4
                for start in range(0, n, size):
                    length = min(size, n - start)
                    rows.append((k, start, length, ids[4 * start : 4 * (start + length)], n, *windows.place(length)))
            yield _pieces(key, rows, task, False)
        if windows.free:
            yield _pieces(key, [(None, 0, size - room, None, 0, window, 0) for room, window in windows.free], task, True)
    return pack


def _pieces(key: pa.Array, rows: list[tuple], task: int, still_open: bool) -> pa.RecordBatch:
    row, start, length, ids, *rest = zip(*rows)
    whole = lambda values: pa.array(values, pa.int64())
    columns = [key.take(whole(row)), whole(start), whole(length), pa.array(ids, pa.binary()), *map(whole, rest),
               whole([task] * len(rows)), pa.array([still_open] * len(rows))]
    return pa.RecordBatch.from_arrays(columns, names=["key", *(c.split()[0] for c in PIECES.split(", "))])


def _merged(left: pd.DataFrame, size: int) -> pd.DataFrame:
    """Lay the windows left open into new ones, the fullest first."""
    left = left.sort_values(["filled", "task", "window"], ascending=[False, True, True])
    windows = Windows(size, len(left))
    places = [windows.place(n) for n in left["filled"]]
    left["merged"], left["shift"] = [w for w, _ in places], [o for _, o in places]
    return left[["task", "window", "part", "merged", "shift"]]


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document's token ids, each followed by an end id of 1, into sequences of ``size``.

    Each task reads its documents once and keeps ``open_windows`` windows open. Documents longer
    than a sequence are cut into full sequences and a rest. The windows that a task leaves open are
    merged afterwards, for up to ``MERGED_TASKS`` tasks together, by their lengths alone.

    ``tokenizer`` is the path of a tokenizer definition, read on the driver. Returns one row for
    each piece: key, start and length in the document's ids, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset there. A null text counts as empty and has the end id
    alone; rows with equal keys are packed one by one; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {docs.schema['key'].dataType.simpleString()}, {PIECES}"
    pieces = saved(docs.mapInArrow(_first_pass(definition, size, open_windows), schema))
    left = pieces.where("open").select(
        "task", "window", F.col("length").alias("filled"), F.floor(F.col("task") / MERGED_TASKS).alias("part"))
    merged = left.groupBy("part").applyInPandas(
        lambda left: _merged(left, size), "task long, window long, part long, merged long, shift long")
    # The highest bits tell merged windows from those that one task filled.
    own = F.shiftleft(F.col("task"), 32) + F.col("window")
    joint = F.lit(1 << 62) + F.shiftleft(F.col("part"), 32) + F.col("merged")
    return pieces.where("not open").join(merged, ["task", "window"], "left").select(
        F.col("key").alias(key), "start", "length", "ids", "doc_tokens", F.coalesce(joint, own).alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
