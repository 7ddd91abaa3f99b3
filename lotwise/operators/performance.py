"""What lots earned through splits and dividends, and whether accounts trade just ahead of price moves.

``lots`` are those of the ledger.  A symbol's splits and dividends are few, a handful a year, so
they travel to its lots as one list and no lot becomes several rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import SHARES_PER_LOT, half_away
from lotwise.operators.accounts import OWNER, executed_trades, first_bars, positive

#: A trade is well timed when the price then moves the customer's way by at least this share.
GOOD_MOVE = 0.1


def _symbol_events(price_bars: DataFrame, today: date | None) -> DataFrame:
    """Each symbol's splits and dividends by day, and its close of ``today``."""
    split, dividend = positive("stock_splits"), positive("dividends")
    event = F.struct("bar_date", F.coalesce(split, F.lit(1.0)).alias("split"),
                     F.coalesce(dividend, F.lit(0.0)).alias("dividend"))
    return first_bars(price_bars).groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.when(split.isNotNull() | dividend.isNotNull(), event))).alias("events"),
        F.max(F.when(F.col("bar_date") == F.lit(today), positive("close_price"))).alias("last_close"))


def split_adjusted_lots(lots: DataFrame, price_bars: DataFrame, today: date | None) -> DataFrame:
    """Each lot's shares after splits, its dividends, and its sale or present value against its cost.

    Events count from the day after the buy up to the day of the sale.  A dividend is paid on the
    shares held after that day's split.  An open lot whose symbol has no close above 0 on ``today``,
    the last day of any bar, has neither value nor gain.
    """
    day = lambda c: F.to_date(F.col(c))
    met = F.filter("events", lambda e: (e["bar_date"] > day("transaction_date"))
                   & (F.col("sell_date").isNull() | (e["bar_date"] <= day("sell_date"))))
    state = lambda shares, paid: F.struct(shares.alias("shares"), paid.alias("paid"))

    def held_through(s, e):
        shares = s["shares"] * e["split"]
        return state(shares, s["paid"] + shares * e["dividend"])

    start = state(F.lit(float(SHARES_PER_LOT)), F.lit(0.0))
    end = F.aggregate(F.coalesce(met, F.array()), start, held_through)
    money = lambda c: half_away(c, 2).cast("decimal(18,2)")
    is_open = F.col("sell_transaction_id").isNull()
    price = F.when(is_open, F.col("last_close")).otherwise(F.col("sale_price").cast("double"))
    return (lots.join(_symbol_events(price_bars, today), "symbol", "left")
            .select("lot_id", *OWNER, "symbol", is_open.alias("is_open"), end.alias("end"), price.alias("price"),
                    (F.col("cost") * SHARES_PER_LOT).cast("decimal(18,2)").alias("cost"))
            .select("lot_id", *OWNER, "symbol", "is_open", F.col("end.shares").alias("shares"), "cost",
                    money(F.col("end.paid")).alias("dividends"), money(F.col("end.shares") * F.col("price")).alias("value"))
            .withColumn("gain", (F.col("value") + F.col("dividends") - F.col("cost")).cast("decimal(18,2)")))


def _moves_ahead(prices: DataFrame, days: int, first_day: date) -> DataFrame:
    """For every symbol and calendar day from ``first_day``, the growth over the next ``days`` days that have one.

    A day with growth serves all calendar days since the one before it, so that trades meet it by
    symbol and day instead of by a range.
    """
    order = Window.partitionBy("symbol").orderBy("bar_date")
    ahead = order.rowsBetween(Window.currentRow, days - 1)
    since = F.coalesce(F.lag("bar_date").over(order), F.least(F.lit(first_day), F.date_sub("bar_date", 1)))
    return (prices.where(F.col("growth").isNotNull())
            .select("symbol", F.product("growth").over(ahead).alias("growth"), F.count("*").over(ahead).alias("n"),
                    F.sequence(since, F.date_sub("bar_date", 1)).alias("served"))
            .where(F.col("n") == days)
            .select("symbol", "growth", F.explode("served").alias("trade_date")))


def trade_timing(lots: DataFrame, prices: DataFrame, days: int, first_day: date) -> DataFrame:
    """How far prices moved each portfolio's way in the ``days`` trading days after its trades.

    ``prices`` come from :func:`lotwise.operators.accounts.adjusted_prices`, and no trade is older
    than ``first_day``.  Trades with fewer days of growth after them are not judged.  The score is
    the mean move in standard errors; it is NULL for a single trade and for moves that are all equal.
    """
    growth = F.col("growth")
    move = F.round(F.when(F.col("action") == "buy", growth - 1).otherwise(1 - growth), 6)
    judged = executed_trades(lots).join(_moves_ahead(prices, days, first_day), ["symbol", "trade_date"])
    spread = F.when(F.min("move") < F.max("move"), F.stddev_samp("move"))
    return (judged.select(*OWNER, move.alias("move")).groupBy(*OWNER)
            .agg(F.count("*").alias("trades"), F.count_if(F.col("move") >= GOOD_MOVE).alias("well_timed"),
                 F.avg("move").alias("mean_move"), (F.avg("move") * F.sqrt(F.count("*")) / spread).alias("score")))
