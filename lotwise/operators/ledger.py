"""First-in first-out lot ledger as windows, joins and aggregates.

Per portfolio and symbol, in ascending transaction id, a buy opens a lot whose
id is the buy's transaction id, and a sell closes the oldest open lot or is
ignored when nothing is held, so nobody goes short.

Lots held follow ``held = max(0, held + d)`` with ``d = +1`` for a buy and
``-1`` for a sell (Lindley's recursion).  Its closed form needs only two prefix
scans per group: ``net``, the running sum of ``d``, and ``floor``, the smaller
of 0 and the running minimum of ``net``.  Then

* ``held after a row = net - floor``;
* a sell is ignored exactly when it lowers ``floor``;
* ``floor = -(ignored sells so far)``, so effective sells so far are
  ``sells + floor``;
* the n-th effective sell closes the n-th buy.

Pairing the n-th buy with the n-th effective sell groups on
``(cust_id, symbol, n)``.  A customer's trades meet in one task, where the scans
and the pairing need no other shuffle.  Only customers with more trades than a
chunk may hold are cut into chunks, each a fixed span of transaction ids and so
a bounded number of trades, however ids cluster; a second scan over these
customers' trades supplies each chunk's offsets.  No task ever holds a busy
group whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import norm_action, norm_symbol
from lotwise.operators.tasks import deal

# Transaction ids that one chunk of a busy customer's (customer, symbol) group spans.
CHUNK_IDS = 1 << 20
# Reports count a lot once for each week it is held, about this often, in the task that matched it.
WEEKS_HELD = 16
# Longest symbol the warehouse stores.
MAX_SYMBOL_CHARS = 7

ACTIONS = ("buy", "sell")
TRADE_FIELDS = ("cust_id", "symbol", "action", "price", "action_date")
KEY = ["cust_id", "symbol"]


def normalised_trades(trade_log: DataFrame) -> DataFrame:
    """Trade rows with symbol and action normalised; copies are still present."""
    return trade_log.select(
        F.col("txn_id").alias("transaction_id"),
        "cust_id",
        norm_symbol("symbol").alias("symbol"),
        norm_action("action").alias("action_type"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("action_date").cast("timestamp_ntz").alias("action_date"),
        "batch_id",
    )


def complete_trade() -> Column:
    """A normalised trade row has every field an instruction needs and a storable symbol."""
    return (F.col("cust_id").isNotNull() & F.col("symbol").isNotNull() & F.col("action_type").isNotNull()
            & F.col("price").isNotNull() & F.col("action_date").isNotNull()
            & (F.length("symbol") <= MAX_SYMBOL_CHARS))


def listed_symbols(stock_info: DataFrame) -> DataFrame:
    """Distinct normalised listed symbols.

    The listed universe is a few thousand symbols and does not grow with the
    trade volume, so joins broadcast it.
    """
    return stock_info.select(norm_symbol("symbol").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def single_portfolios(customer_info: DataFrame, customer_portfolio: DataFrame) -> DataFrame:
    """(cust_id, portfolio_id) for every existing customer owning exactly one portfolio.

    A grouped count with partial aggregation; no group is held whole.
    """
    known = customer_info.select("cust_id").where(F.col("cust_id").isNotNull())
    return (customer_portfolio.join(known, "cust_id", "left_semi")
            .groupBy("cust_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("portfolio_id").alias("portfolio_id"))
            .where(F.col("_n") == 1)
            .select("cust_id", "portfolio_id"))


def acting_trades(trade_log: DataFrame, stock_info: DataFrame) -> DataFrame:
    """Complete buy and sell instructions in listed symbols; copies still present.

    Missing fields are tested as delivered, which the file scan can do, and the
    symbol's length on the listed symbols, so that no text is normalised twice.
    """
    present = [F.col(c).isNotNull() for c in ("cust_id", "symbol", "price", "action_date")]
    t = normalised_trades(trade_log.where(reduce(Column.__and__, present)))
    listed = listed_symbols(stock_info).where(F.length("symbol") <= MAX_SYMBOL_CHARS)
    return t.where(F.col("action_type").isin(*ACTIONS)).join(F.broadcast(listed), "symbol", "left_semi")


@dataclass
class Volume:
    """How many trades a log has, and its customers with more trades than one chunk may hold."""

    trades: int
    busy: list[int]


def volume(trades: DataFrame, chunk_ids: int = CHUNK_IDS) -> Volume:
    """Counts trades by customer; at most one customer for every ``chunk_ids`` trades is busy."""
    busy = F.collect_list(F.when(F.col("count") > chunk_ids, F.col("cust_id")))
    row = trades.groupBy("cust_id").count().agg(F.sum("count").alias("trades"), busy.alias("busy")).first()
    return Volume(row["trades"] or 0, row["busy"])


def _chunk(busy: list[int], chunk_ids: int) -> Column:
    """The chunk of a busy customer's trade; everyone else has only one."""
    chunk = F.coalesce(F.floor(F.col("transaction_id") / chunk_ids), F.lit(-1 << 62))
    return F.when(F.col("cust_id").isin(busy), chunk).otherwise(0) if busy else F.lit(0).cast("long")


def _local_scans(trades: DataFrame) -> DataFrame:
    """Drops delivered copies and sums the steps inside each chunk of a group.

    Adds the step of +1 or -1, and the chunk's running net and count.
    """
    w = Window.partitionBy(*KEY, "_chunk").orderBy("transaction_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(F.col("action_type") == "buy", 1).otherwise(-1)
    return (trades.select("*", F.lag("transaction_id").over(w).alias("_prev_id"))
            .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("transaction_id")))
            .select("*", step.alias("_d"), F.sum(step).over(upto).alias("_lnet"), F.row_number().over(w).alias("_lcnt")))


def _chunk_offsets(trades: DataFrame) -> DataFrame:
    """Per chunk after a group's first: net, row count and lowest net of all its earlier chunks."""
    chunks = (_local_scans(trades).groupBy(*KEY, "_chunk")
              .agg(F.sum("_d").alias("_tot"), F.count(F.lit(1)).alias("_cnt"), F.min("_lnet").alias("_cmin")))
    earlier = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks
            .withColumn("_off_net", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)))
            .withColumn("_off_cnt", F.sum("_cnt").over(earlier))
            .withColumn("_abs_min", F.col("_off_net") + F.col("_cmin"))
            .withColumn("_off_min", F.min("_abs_min").over(earlier))
            .where(F.col("_off_cnt").isNotNull())
            .select(*KEY, "_chunk", "_off_net", "_off_cnt", "_off_min"))


def classify(trades: DataFrame, chunk_ids: int = CHUNK_IDS, size: Volume | None = None) -> DataFrame:
    """Every acting trade once, with its place in the ledger of its (customer, symbol).

    Input: acting trades (copies allowed) keyed by cust_id and symbol.  Adds
    ``is_buy``, ``is_effective`` (a sell that closed a lot), ``lots_held`` (lots
    open just before the row) and ``seq``: the buy's number among the group's
    buys, or the effective sell's number among its effective sells.  Trades
    without an id come first.  ``size`` is the :class:`Volume` of the trades or of a
    log that holds them all; they are counted when it is not given.
    """
    size = size or volume(trades, chunk_ids)
    trades = trades.withColumn("_chunk", _chunk(size.busy, chunk_ids))
    dealt = deal(trades, size.trades * WEEKS_HELD, "cust_id", *(["_chunk"] if size.busy else []))
    before = Window.partitionBy(*KEY, "_chunk").orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = _local_scans(dealt).withColumn("_lmin", F.min("_lnet").over(before))
    if size.busy:
        offsets = _chunk_offsets(trades.where(F.col("cust_id").isin(size.busy)))
        rows = rows.join(offsets, [*KEY, "_chunk"], "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast("long").alias(c) for c in ("_off_net", "_off_cnt", "_off_min")])
    off_net = F.coalesce(F.col("_off_net"), F.lit(0))
    net = off_net + F.col("_lnet")
    cnt = F.coalesce(F.col("_off_cnt"), F.lit(0)) + F.col("_lcnt")
    floor_excl = F.least(F.lit(0), F.col("_off_min"), off_net + F.col("_lmin"))
    floor_incl = F.least(floor_excl, net)

    is_buy = F.col("_d") == 1
    effective = ~is_buy & (floor_incl == floor_excl)
    return rows.select(
        "transaction_id", *KEY, "action_type", "price", "action_date", "batch_id",
        is_buy.alias("is_buy"),
        effective.alias("is_effective"),
        (net - F.col("_d") - floor_excl).cast("long").alias("lots_held"),
        F.when(is_buy, ((cnt + net) / 2).cast("long"))
         .when(effective, ((cnt - net) / 2 + floor_incl).cast("long"))
         .alias("seq"),
    )


def pair_lots(classified: DataFrame) -> DataFrame:
    """Each buy with the effective sell that closed it, if any.

    The n-th buy and the n-th effective sell of a group share the key
    (cust_id, symbol, n); a grouped aggregate puts them in one row.  Each key
    holds one buy and at most one sell, so no group is large.
    """
    buy = F.col("is_buy")
    sell = ~F.col("is_buy")

    def of(cond, c):
        return F.max(F.when(cond, F.col(c)))

    return (classified.where(F.col("seq").isNotNull())
            .groupBy(*KEY, "seq")
            .agg(of(buy, "transaction_id").alias("lot_id"),
                 of(buy, "price").cast("decimal(12,2)").alias("cost"),
                 of(buy, "action_date").alias("transaction_date"),
                 of(buy, "batch_id").alias("buy_batch"),
                 of(sell, "price").cast("decimal(12,2)").alias("sale_price"),
                 of(sell, "action_date").alias("sell_date"),
                 of(sell, "batch_id").alias("sell_batch"),
                 of(sell, "transaction_id").alias("sell_transaction_id"))
            .drop("seq"))


@dataclass
class Ledger:
    """The ledger of a trade log: every acting trade and every lot.

    ``trades``: each acting trade once with portfolio_id, is_buy, is_effective,
    lots_held.  ``lots``: every lot (one per buy) with its portfolio, cost and
    buy fields and, once closed, its sale fields.  Both are lazy DataFrames.
    """

    trades: DataFrame
    lots: DataFrame


def build_ledger(trade_log: DataFrame, stock_info: DataFrame, customer_info: DataFrame,
                 customer_portfolio: DataFrame, chunk_ids: int = CHUNK_IDS) -> Ledger:
    """Runs the ledger over a raw trade log.

    Groups are (cust_id, symbol): for the customers the ledger can place, who
    own exactly one portfolio, that is the same as (portfolio_id, symbol).
    Groups of other customers are matched too and dropped afterwards, which
    cannot change any other group; it lets the portfolio join run on the
    smaller matched output instead of on every trade.
    """
    classified = classify(acting_trades(trade_log, stock_info), chunk_ids, volume(trade_log, chunk_ids))
    owners = single_portfolios(customer_info, customer_portfolio)
    return Ledger(trades=classified.join(owners, "cust_id"),
                  lots=pair_lots(classified).join(owners, "cust_id"))


def late_pairs(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """The (cust_id, symbol) pairs with a fresh trade that belongs before a known one, or repeats it.

    Such a trade can change which sell closed which lot, so its pair has to be matched again from
    the first trade on. Both inputs are acting trades.
    """
    first = fresh.groupBy(*KEY).agg(F.min("transaction_id").alias("_first"))
    return known.join(first, KEY).where(F.col("transaction_id") >= F.col("_first")).select(*KEY).distinct()


def apply_to_holdings(open_lots: DataFrame, trades: DataFrame, chunk_ids: int = CHUNK_IDS,
                      size: Volume | None = None) -> DataFrame:
    """Applies acting trades to holdings from before all of them.

    ``open_lots`` (lot_id, cust_id, symbol, cost, transaction_date, buy_batch)
    re-enter the ledger as the earlier buys they were, so first in first out
    carries over batch boundaries.  For a pair of :func:`late_pairs`, ``trades``
    must hold all its trades and ``open_lots`` none.  Returns every resulting
    lot in the shape of :func:`pair_lots`.
    """
    earlier = open_lots.select(
        F.col("lot_id").alias("transaction_id"), *KEY, F.lit("buy").alias("action_type"),
        F.col("cost").cast("decimal(10,2)").alias("price"),
        F.col("transaction_date").alias("action_date"), F.col("buy_batch").alias("batch_id"))
    trades = trades.select("transaction_id", *KEY, "action_type", "price", "action_date", "batch_id")
    return pair_lots(classify(earlier.unionByName(trades), chunk_ids, size))


def open_lots_of(lots: DataFrame) -> DataFrame:
    """Lots with no closing sell, in the warehouse's open-lot shape."""
    return lots.where(F.col("sell_transaction_id").isNull()).select(
        "lot_id", "portfolio_id", "symbol", F.lit(None).cast("int").alias("num_shares"),
        "cost", "transaction_date", "buy_batch")


def closed_lots_of(lots: DataFrame) -> DataFrame:
    """Lots a sell closed, with both prices, dates and batches."""
    return lots.where(F.col("sell_transaction_id").isNotNull()).select(
        "lot_id", "portfolio_id", "symbol", F.col("cost").alias("buy_price"), "sale_price",
        F.col("transaction_date").alias("buy_date"), "sell_date", "buy_batch", "sell_batch",
        "sell_transaction_id")
