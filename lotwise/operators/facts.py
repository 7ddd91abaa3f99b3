"""Price bars, daily value and watchlist facts, lot values and balances.

Price bars, the watchlist and the listed universe stay the same size however
many customers and trades there are, while lots grow with the trade log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import (
    SHARES_PER_LOT,
    daily_gain,
    daily_return,
    date_key,
    half_away,
    norm_symbol,
    position_value,
    to_money,
)
from lotwise.operators.tasks import ROWS_PER_TASK, meet
from lotwise.sources.raw import HISTORY_BATCH, scalar

#: Bars that a symbol usually gets in one batch.
DAYS_A_WEEK = 5
#: Weeks of facts that are arranged together; a lot is moved once for all of them.
WEEKS_A_QUARTER = 13
#: Facts that one task sorts by batch before it writes them.
FACTS_PER_TASK = 2 * ROWS_PER_TASK


def bars(price_bars: DataFrame) -> DataFrame:
    """Bars with normalised symbols and the columns facts use."""
    return price_bars.select(
        "batch_id", "line_no", norm_symbol("symbol").alias("symbol"), "bar_date",
        "open_price", "close_price")


def daily_returns(price_bars: DataFrame) -> DataFrame:
    """Unrounded return and per-lot money gain of every delivered bar."""
    return price_bars.select(
        "batch_id", "line_no", norm_symbol("symbol").alias("symbol"),
        date_key("bar_date").alias("date_key"),
        daily_return("open_price", "close_price").alias("daily_return"),
        daily_gain("open_price", "close_price").alias("daily_gain"))


def latest_price_date(price_bars: DataFrame) -> DataFrame:
    """One row: the greatest bar_date of any bar, NULL for no bars."""
    return price_bars.agg(F.max("bar_date").alias("last_date"))


def latest_bars(price_bars: DataFrame) -> DataFrame:
    """Bars dated the table-wide latest day.

    The day is one value, so it becomes a literal filter that reaches the
    Parquet scan and prunes row groups by their statistics.
    """
    last = scalar(latest_price_date(price_bars), "last_date")
    b = bars(price_bars)
    if last is None:
        return b.where(F.lit(False))
    return b.where(F.col("bar_date") == F.lit(last))


def latest_prices(price_bars: DataFrame) -> DataFrame:
    return latest_bars(price_bars).select("batch_id", "line_no", "symbol", "close_price")


def lot_values(lots_with_owner: DataFrame, latest: DataFrame) -> DataFrame:
    """Each open lot paired with every bar of its symbol on the latest day, valued at close x 100.

    One day of bars holds at most a bar or two per listed symbol, so it is
    broadcast and the lots are never shuffled.
    """
    day = latest.select("symbol", "close_price")
    return (lots_with_owner.join(F.broadcast(day), "symbol")
            .select("lot_id", "portfolio_id", "cust_id", "symbol", "cost", "close_price",
                    position_value("close_price").alias("value")))


def portfolio_balances(values: DataFrame) -> DataFrame:
    """Sum of lot values per portfolio, rounded once to cents.

    Partial aggregation runs before the shuffle, so a portfolio with many lots
    sends one row per task, not one per lot.
    """
    return (values.groupBy("portfolio_id", "cust_id")
            .agg(F.sum("value").alias("_v"))
            .select("portfolio_id", "cust_id", to_money("_v").alias("balance")))


def fact_columns(b: DataFrame) -> list:
    """Date key, rounded prices and rounded return of a bar, as the daily facts store them."""
    return [
        date_key("bar_date").alias("date_key"),
        to_money("open_price").alias("open_price"),
        to_money("close_price").alias("current_price"),
        half_away(daily_return("open_price", "close_price"), 2).cast("decimal(12,2)").alias("daily_return"),
    ]


def held_at(batch) -> F.Column:
    """The lot was bought in a batch up to ``batch`` and not closed by then."""
    return (F.col("buy_batch") <= batch) & (F.col("sell_batch").isNull() | (F.col("sell_batch") > batch))


def weekly(lots: DataFrame, batches: list[int], when=held_at) -> DataFrame:
    """Each lot once for every batch after which it is held, or for which ``when`` holds, as ``batch_id``.

    The batches are one value for each week of the calendar, so every task compares its own lots with them.
    """
    weeks = lots.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, batches)).cast("array<bigint>")).alias("batch_id"))
    return lots.join(F.broadcast(weeks), when(F.col("batch_id")))


def meet_to_write(lots: DataFrame, prices: DataFrame, batches: list[int]) -> DataFrame:
    """Lots with the prices of every batch at which they are held, arranged for files partitioned by batch.

    A lot is moved once for a quarter instead of once for each day's fact, and meets the quarter's prices
    of its symbol in one row.  Facts with equal prices come to lie together, which makes the files several
    times smaller.  Tasks grow in number with the facts, so that each can sort its own in memory.
    """
    held = {r["batch_id"]: r["count"] for r in weekly(lots, batches).groupBy("batch_id").count().collect()}
    price = F.struct("batch_id", *[c for c in prices.columns if c not in ("symbol", "batch_id")])

    def quarter(weeks: list[int]) -> DataFrame:
        tasks = sum(held.get(b, 0) for b in weeks) * DAYS_A_WEEK // FACTS_PER_TASK + 1
        some = (F.col("buy_batch") <= weeks[-1]) & (F.col("sell_batch").isNull() | (F.col("sell_batch") > weeks[0]))
        bars = (prices.where(F.col("batch_id").between(weeks[0], weeks[-1])).repartition(tasks, "symbol")
                .groupBy("symbol").agg(F.sort_array(F.collect_list(price)).alias("_prices")))
        return (lots.where(some).repartition(tasks, "symbol").sortWithinPartitions("symbol", "portfolio_id")
                .join(bars, "symbol").select(*lots.columns, F.inline("_prices")).where(held_at(F.col("batch_id"))))

    batches = batches or [HISTORY_BATCH]  # without new bars, no lot meets any
    return reduce(DataFrame.unionByName, [quarter(batches[i:i + WEEKS_A_QUARTER]) for i in range(0, len(batches), WEEKS_A_QUARTER)])


def value_history(lots: DataFrame, price_bars: DataFrame, to_write: bool = False) -> DataFrame:
    """Daily value facts: every arriving bar meets every lot of its symbol held when it arrives.

    ``lots``: lot_id, portfolio_id, cust_id, symbol, buy_batch, sell_batch
    (NULL while open).  A batch's trades come before its bars, so a lot bought
    in batch B meets B's bars and a lot sold in B does not.  The history batch
    yields nothing.

    Lots and bars join by symbol and batch, each lot once for every week it is held.

    ``to_write`` arranges the facts for files partitioned by batch, see :func:`meet_to_write`.
    """
    b = bars(price_bars).where(F.col("batch_id") != HISTORY_BATCH)
    sizes = {r["batch_id"]: r["count"] for r in b.groupBy("batch_id").count().collect()}
    lots = lots.select("portfolio_id", "cust_id", "symbol", "buy_batch", "sell_batch")
    prices = b.select("symbol", "batch_id", *fact_columns(b))
    if to_write:
        met = meet_to_write(lots, prices, sorted(sizes))
    else:
        held = weekly(lots, sorted(sizes)).select("portfolio_id", "cust_id", "symbol", "batch_id")
        met = meet(held, prices, sum(sizes.values()))
    return met.select(
        "date_key", "portfolio_id", "cust_id", "symbol",
        F.lit(SHARES_PER_LOT).cast("int").alias("num_shares"),
        "open_price", "current_price", "daily_return", "batch_id")


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    return watchlist.select(norm_symbol("symbol").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def watchlist_facts(price_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One return row per bar of a watched symbol outside the history batch."""
    b = bars(price_bars).where(F.col("batch_id") != HISTORY_BATCH)
    return (b.join(F.broadcast(watched_symbols(watchlist)), "symbol", "left_semi")
            .select(fact_columns(b)[0], "symbol", *fact_columns(b)[1:], "batch_id"))


def watchlist_summary(price_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Days covered, mean return and best and worst day per watched symbol.

    Best and worst come from max/min over (return, date) structs, which
    aggregate partially like any other max, so ties resolve to the earliest
    date without sorting a symbol's rows.
    """
    b = bars(price_bars).where(F.col("batch_id") != HISTORY_BATCH)
    facts = (b.join(F.broadcast(watched_symbols(watchlist)), "symbol", "left_semi")
             .select("symbol", date_key("bar_date").alias("date_key"),
                     daily_return("open_price", "close_price").alias("r")))
    has_r = F.col("r").isNotNull()
    best = F.max(F.when(has_r, F.struct(F.col("r"), (-F.col("date_key")).alias("k"))))
    worst = F.min(F.when(has_r, F.struct(F.col("r"), F.col("date_key").alias("k"))))
    return (facts.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("r").alias("mean_return"),
                 best.alias("_best"), worst.alias("_worst"))
            .select("symbol", "days", "mean_return",
                    (-F.col("_best.k")).cast("int").alias("best_date_key"),
                    F.col("_worst.k").cast("int").alias("worst_date_key")))


def unpriced_lots(open_lots: DataFrame, price_bars: DataFrame, latest: DataFrame) -> DataFrame:
    """Open lots whose symbol has no bar on the latest day, with the symbol's last bar date."""
    last_seen = bars(price_bars).groupBy("symbol").agg(F.max("bar_date").alias("last_bar_date"))
    priced = latest.select("symbol").distinct()
    return (open_lots.join(F.broadcast(priced), "symbol", "left_anti")
            .join(F.broadcast(last_seen), "symbol", "left")
            .select("lot_id", "portfolio_id", "symbol", "last_bar_date"))


def closes_as_of(price_bars: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """(as_of, symbol, close_price): the latest day's closes known after every batch in ``batch_ids``.

    For a batch, the bars are those of batches up to it and the latest day is
    their greatest bar_date.
    """
    b = bars(price_bars)
    per_batch = b.groupBy(F.col("batch_id").alias("bar_batch")).agg(F.max("bar_date").alias("_day"))
    wanted = batch_ids.select(F.col("batch_id").alias("as_of")).distinct()
    # Latest day seen by each wanted batch: the max over bar batches up to it.
    reach = (wanted.join(F.broadcast(per_batch), F.col("bar_batch") <= F.col("as_of"))
             .groupBy("as_of").agg(F.max("_day").alias("_day")))
    return (b.join(F.broadcast(reach), b.bar_date == reach._day)
            .where(F.col("batch_id") <= F.col("as_of"))
            .select("as_of", "symbol", "close_price"))


def balance_history(lots: DataFrame, price_bars: DataFrame, batches: list[int], values: int = 0) -> DataFrame:
    """The balance snapshot as of every batch in ``batches``.

    ``values`` is about how many lots are valued in all.
    """
    day_bars = closes_as_of(price_bars, lots.sparkSession.createDataFrame([(b,) for b in batches], "batch_id long"))
    held = weekly(lots.select("portfolio_id", "cust_id", "symbol", "buy_batch", "sell_batch"), batches)
    owner = ("batch_id", "portfolio_id", "cust_id")
    met = meet(held, day_bars.withColumnRenamed("as_of", "batch_id"), price_bars.count(), values, owner)
    return (met.groupBy(*owner)
            .agg(F.sum(position_value("close_price")).alias("_v"))
            .select("batch_id", "portfolio_id", "cust_id", to_money("_v").alias("balance")))
