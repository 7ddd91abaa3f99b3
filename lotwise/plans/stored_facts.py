"""Jobs that write the facts they return into the warehouse.

Each takes an existing warehouse folder or starts a fresh one under the session's shared folder.
Running a job again replaces what it wrote and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import quality as Q
from lotwise.plans import market, quality_reports, ratings
from lotwise.plans.ledger_reports import latest_trade_batch
from lotwise.plans.lot_batches import apply_batches
from lotwise.session import scratch_root
from lotwise.sources.cycles import CycleTables
from lotwise.sources.raw import feeds, scalar
from lotwise.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_root(spark))


def portfolio_balance_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the balance snapshot by what each portfolio is worth now."""
    return _warehouse(spark, warehouse).written(market.portfolio_balance_fact(spark, root), "portfolio_balance_fact")


def recommendation_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the consensus rating snapshot."""
    return _warehouse(spark, warehouse).written(ratings.recommendation_fact(spark, root), "recommendation_fact")


def watchlist_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Writes the watched symbols' daily returns under the batches that delivered them."""
    return _warehouse(spark, warehouse).written(market.watchlist_fact(spark, root), "watchlist_fact", "batch_id")


def portfolio_value_fact(spark: SparkSession, root: str, batch: int | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Writes the daily value facts of one batch of bars, by default the latest, under that batch."""
    batch = batch or latest_trade_batch(spark, root)
    facts = market.portfolio_value_fact(spark, root, batch)
    written = _warehouse(spark, warehouse).written(facts, "portfolio_value_fact", "batch_id", single=True)
    return written.where(F.col("batch_id") == batch)


def apply_transactions(spark: SparkSession, root: str, batch: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Applies one weekly batch of trades, by default the latest, and stores the resulting lots.

    Batches not yet applied in this warehouse are applied first. A batch counts as applied once its
    lots are published; applying it again changes nothing. Returns the lots open after the batch and
    those that its sells closed.
    """
    batch = batch or latest_trade_batch(spark, root)
    tables, f = CycleTables(spark, warehouse or scratch_root(spark), job="trades"), feeds(spark, root)
    state = tables.state() or {"batch": -1, "newest_trade": None}
    if state["batch"] > batch:
        raise ValueError(f"trades are applied up to batch {state['batch']} already")
    earlier = scalar(f.trade_log.where(F.col("batch_id") < batch).agg(F.max("batch_id").alias("b")), "b")
    for upto in (earlier, batch):
        if upto is not None and upto > state["batch"]:
            cycle = tables.begin()
            _, newest = apply_batches(cycle, f, state["batch"], upto, state["newest_trade"])
            cycle.publish(batch=upto, newest_trade=newest)
            state = tables.state()
    lots = tables.read("open_lots").select(
        "lot_id", "portfolio_id", "symbol", F.lit("open").alias("state"), "cost",
        F.lit(None).cast("decimal(12,2)").alias("sale_price"), "buy_batch", F.lit(None).cast("long").alias("sell_batch"))
    closed = tables.read("closed_lots").where(F.col("sell_batch") == batch).select(
        "lot_id", "portfolio_id", "symbol", F.lit("closed").alias("state"), F.col("buy_price").alias("cost"), "sale_price",
        "buy_batch", "sell_batch")
    return lots.unionByName(closed)


def conform_types(spark: SparkSession, root: str, strict: bool = False, warehouse: str | None = None) -> DataFrame:
    """Splits every feed into rows that fit the declared types and rejected rows with their reasons.

    Each feed is written in partitions by ``valid``. Returns the count of misfits by column and
    reason; ``strict`` fails the job on any.
    """
    wh = _warehouse(spark, warehouse)
    tables = quality_reports.raw_tables(spark, root)
    for name, rows in tables.items():
        reasons = F.array_compact(F.array(*[
            F.when(failed, F.lit(f"{column}: {reason}")) for column, reason, failed in Q.type_rules(name)],
            F.lit(None).cast("string")))
        tagged = rows.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
        for valid in (True, False):  # one write each needs no sorting by validity
            wh.overwrite(tagged.where(F.col("valid") == valid).drop("valid"), f"typed/{name}/valid={str(valid).lower()}")
    counts = Q.type_counts(tables)
    if strict and not counts.isEmpty():
        raise ValueError("rows do not conform to the warehouse types")
    return counts
