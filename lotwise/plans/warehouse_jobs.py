"""Warehouse loads: the first load, the weekly cycle and a full replay of the history.

Every load is one cycle of the warehouse's tables (see ``sources.cycles``): its trades, then its
bars, then the snapshots, published together at the end with the last applied batch. A stop before
that leaves the previous state current, and the next run resumes from there.

A cycle may cover several batches at once, and trade ids may come in any order: matching is first
in first out by trade id, every fact is keyed by the batch that delivered its bar, and where a late
trade changes earlier matches, the lots and daily facts already stored are corrected. So any split
of the log gives the same tables.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import dimensions as D
from lotwise.operators import facts as X
from lotwise.operators import feeds as FD
from lotwise.operators import ledger as L
from lotwise.operators import ratings as R
from lotwise.operators.schemas import TABLES, WAREHOUSE_TABLES
from lotwise.plans.lot_batches import apply_batches
from lotwise.session import scratch_root
from lotwise.sources.cycles import Cycle, CycleTables
from lotwise.sources.raw import HISTORY_BATCH, Feeds, feeds, scalar

CYCLE_TABLES = ("transactions", "prices", "open_lots", "closed_lots", "portfolio_value_fact",
                "watchlist_fact", "portfolio_balance_fact", "recommendation_fact")
#: The tables that a first load leaves empty.
FILLED_BY_CYCLES = tuple(t for t in CYCLE_TABLES if t != "prices")


def table_counts(wh: CycleTables, tables) -> DataFrame:
    """(table_name, rows) for each named table."""
    state = wh.state()
    counts = [wh._read(t, state).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in tables]
    return wh.spark.createDataFrame(reduce(DataFrame.unionByName, counts).collect(), "table_name string, rows bigint")


def _store_prices(cycle: Cycle, bars: DataFrame, newest_id: int) -> int:
    """Store typed bars with ids after ``newest_id``; returns the highest id now given."""
    prices, rejected = FD.typed_prices(bars, start=newest_id + 1)
    cycle.set_aside(rejected, "prices")
    cycle.add(prices, "prices")
    return scalar(cycle.read("prices").agg(F.max("price_id").alias("m")), "m") or newest_id


def bootstrap(spark: SparkSession, root: str, wh: CycleTables) -> None:
    """Starts every table afresh: master data, dimensions and the price history."""
    f, cycle = feeds(spark, root), wh.begin(fresh=True)
    for table, rows in {
        "stocks": D.load_stocks(f.stock_info),
        "customers": D.load_customers(f.customer_info),
        "portfolios": f.customer_portfolio.select("portfolio_id", "cust_id"),
        "watchlist": f.watchlist.select("watchlist_id", "symbol"),
        "recommendations": FD.typed_recommendations(f.analyst_ratings),
        "date_dim": D.date_dim(spark),
        "customer_dim": D.customer_dim(f.customer_info),
        "stock_dim": D.stock_dim(f.stock_info),
        "portfolio_dim": D.portfolio_dim(f.customer_portfolio, f.customer_info),
    }.items():
        cycle.replace(rows, table)
    for table in FILLED_BY_CYCLES:
        cycle.replace(spark.createDataFrame([], TABLES[table]), table)
    newest_price = _store_prices(cycle, f.price_bars.where(F.col("batch_id") == HISTORY_BATCH), 0)
    cycle.publish(batch=HISTORY_BATCH, newest_price=newest_price, newest_trade=None)


def run_cycle(spark: SparkSession, root: str, wh: CycleTables, batch: int) -> None:
    """Applies every batch after the last published one up to ``batch``: trades, then bars."""
    state = wh.state()
    if state is None:
        raise RuntimeError("the warehouse has not been bootstrapped")
    last = state["batch"]
    if batch <= last:
        return
    f, cycle = feeds(spark, root), wh.begin()
    in_range = (F.col("batch_id") > last) & (F.col("batch_id") <= batch)

    typed, rejected = FD.typed_transactions(f.trade_log.where(in_range))
    cycle.set_aside(rejected, "transactions")
    cycle.add(typed, "transactions", arranged=True)
    lots, newest_trade = apply_batches(cycle, f, last, batch, state["newest_trade"])

    newest_price = _store_prices(cycle, f.price_bars.where(in_range), state["newest_price"])
    owners = L.single_portfolios(f.customer_info, f.customer_portfolio)
    now = cycle.read("open_lots").join(owners, "portfolio_id").withColumn("sell_batch", F.lit(None).cast("long"))
    _add_value_facts(cycle, f, now, lots, last, batch, state["newest_trade"] is not None)
    cycle.add(X.watchlist_facts(f.price_bars.where(in_range), f.watchlist), "watchlist_fact")

    # Snapshots as of the batch: the holdings now, valued at the latest bars so far.
    seen = f.price_bars.where(F.col("batch_id") <= batch)
    cycle.replace(X.portfolio_balances(X.lot_values(now, X.latest_bars(seen))), "portfolio_balance_fact")
    rated = R.listed_ratings(f.analyst_ratings, L.listed_symbols(f.stock_info))
    cycle.replace(R.recommendation_facts(now, R.latest_recommendations(rated)), "recommendation_fact")
    _extend_dates(spark, cycle)
    cycle.publish(batch=batch, newest_price=newest_price, newest_trade=newest_trade)


def _add_value_facts(cycle: Cycle, f: Feeds, now: DataFrame, lots: DataFrame, last: int, batch: int,
                     traded_before: bool) -> None:
    """The daily value facts of the new bars, and of all earlier bars for pairs that were matched again.

    Unless earlier cycles ``traded_before``, this cycle's ``lots`` are all there are.
    """
    columns = ["portfolio_id", "cust_id", "symbol", "buy_batch", "sell_batch"]
    sold = lots.where(F.col("sell_batch") > last)
    held = now.select(*columns).unionByName(sold.select(*columns)) if traded_before else lots.select(*columns)
    new = F.col("batch_id") > last
    bars = f.price_bars.where(F.col("batch_id") <= batch)
    facts = X.value_history(held, bars.where(new), to_write=True)
    again = lots.where("again")
    corrected = None if again.isEmpty() else again.select("portfolio_id", "symbol").distinct()
    if corrected is not None:
        facts = facts.unionByName(X.value_history(again, bars.where(~new), to_write=True))
    cycle.add(facts, "portfolio_value_fact", instead_of=corrected, arranged=True)


def _as_date(key: int) -> date:
    return datetime.strptime(str(key), "%Y%m%d").date()


def _extend_dates(spark: SparkSession, cycle: Cycle) -> None:
    """Makes the calendar cover every fact's date."""
    dated = [cycle.read(t).select("date_key") for t in ("portfolio_value_fact", "watchlist_fact", "recommendation_fact")]
    range_of = lambda df: df.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last")).first()
    facts, calendar = range_of(reduce(DataFrame.unionByName, dated)), range_of(cycle.read("date_dim"))
    if facts["first"] is not None and (facts["first"] < calendar["first"] or facts["last"] > calendar["last"]):
        first, last = min(facts["first"], calendar["first"]), max(facts["last"], calendar["last"])
        cycle.replace(D.date_dim(spark, _as_date(first), _as_date(last)), "date_dim")


def _latest_batch(spark: SparkSession, root: str) -> int:
    f = feeds(spark, root)
    both = f.trade_log.select("batch_id").unionByName(f.price_bars.select("batch_id"))
    return scalar(both.agg(F.max("batch_id").alias("b")), "b")


def bootstrap_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """First load of a fresh warehouse; returns each table's row count."""
    wh = CycleTables(spark, warehouse or scratch_root(spark))
    bootstrap(spark, root, wh)
    return table_counts(wh, WAREHOUSE_TABLES)


def weekly_load_cycle(spark: SparkSession, root: str, batch: int | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """One weekly cycle for ``batch`` (default the latest); returns the eight tables it touches.

    Without an existing warehouse it bootstraps a fresh one and catches up
    on every earlier batch first, then runs the cycle for ``batch`` alone.
    """
    wh = CycleTables(spark, warehouse or scratch_root(spark))
    if batch is None:
        batch = _latest_batch(spark, root)
    if wh.state() is None:
        bootstrap(spark, root, wh)
    earlier = scalar(feeds(spark, root).trade_log.where(F.col("batch_id") < batch)
                     .agg(F.max("batch_id").alias("b")), "b")
    if earlier is not None:
        run_cycle(spark, root, wh, earlier)
    run_cycle(spark, root, wh, batch)
    return table_counts(wh, CYCLE_TABLES)


def full_history_replay(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds every table from the raw feeds: the first load, then all weekly batches at once."""
    wh = CycleTables(spark, warehouse or scratch_root(spark))
    bootstrap(spark, root, wh)
    run_cycle(spark, root, wh, _latest_batch(spark, root))
    return table_counts(wh, WAREHOUSE_TABLES)
