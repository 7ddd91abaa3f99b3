"""Training shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import saved

SHARDS = 16
SEED = 20240117
HASH_RANGES = 1024
RANK_RANGES = 4096


def _numbered(rows: DataFrame, groups: list[str], part: str, order: list[Column], out: str) -> DataFrame:
    """Number the rows of each group from 0, in ``part`` order and then in ``order``.

    Each part is sorted by itself; only the parts' row counts meet, so a group of any size is
    spread over as many tasks as it has parts.
    """
    counts = rows.groupBy(*groups, part).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order))
    return (rows.withColumn("_place", place).join(offsets, [*groups, part])
            .withColumn(out, F.col("_before") + F.col("_place") - 1).drop("_before", "_place"))


def interleave(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
               shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Put every row into one of ``shards`` shards that all match the mixture of sources.

    Rows are shuffled within their source by a seeded hash of the key and ranked there. Sorted by
    rank divided by the source's size, the sources interleave in proportion, so equal cuts of that
    order are shards of the same mixture, with row counts at most one apart.

    Returns key, source, size (UTF-8 bytes and a separator), text_crc32, shard and slot, which
    counts from 0 in each shard. A null source is a source of its own, a null text is empty, and
    rows with equal keys are placed one by one. An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(key).alias("_key"), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"),
        (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_mixed"),
    ).withColumn("_part", F.pmod("_mixed", F.lit(HASH_RANGES))))
    order = [F.col(c) for c in ("_mixed", "_key", "size", "text_crc32")]
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_of"))
    ranked = _numbered(rows, ["_source"], "_part", order, "_rank").join(sizes, "_source")
    ranked = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_of"))
    ranked = ranked.withColumn("_range", F.floor(F.col("_share") * RANK_RANGES)).withColumn("_all", F.lit(0))
    placed = _numbered(ranked, ["_all"], "_range", [F.col("_share"), F.col("_source"), *order], "_position")
    total = rows.agg(F.count("*").alias("_total"))
    placed = placed.join(F.broadcast(total))  # one row
    shard = F.floor(F.col("_position") * shards / F.col("_total"))
    first = F.ceil(F.col("shard") * F.col("_total") / shards)
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("_key").alias(key), F.when(F.col("_source") != "", F.expr("substr(_source, 2)")).alias(source),
        "size", "text_crc32", "shard", (F.col("_position") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, balanced by rows and by source."""
    placed = interleave(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
