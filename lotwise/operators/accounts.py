"""Adjusted prices and what portfolios earned, risked and traded.

``lots`` are those of the ledger: portfolio_id, cust_id, symbol, cost, buy_batch and, once closed,
the sale's fields.  Lots are counted per portfolio and symbol before they meet prices, and lists of
weekly batch ids, one value for each week of the calendar, go into the plan as constants.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import SHARES_PER_LOT, date_key, half_away, norm_symbol, period_date, position_value, to_money
from lotwise.operators.facts import held_at, weekly
from lotwise.operators.tasks import everywhere, meet
from lotwise.sources.raw import HISTORY_BATCH

OWNER = ["portfolio_id", "cust_id"]
#: A symbol bought again within this many days of a loss-making sale replaces what was sold.
WASH_DAYS = 30


def _number(c: str) -> Column:
    """The value, or 0 when it is NULL or NaN."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def positive(c: str) -> Column:
    """The value if it is above 0, else NULL; NaN counts as missing."""
    return F.when(_number(c) > 0, F.col(c))


def _month(batch) -> Column:
    return (batch / 100).cast("int")


def _batch_ids(batches: list[int]) -> Column:
    return F.array(*map(F.lit, batches)).cast("array<bigint>")


def first_bars(price_bars: DataFrame) -> DataFrame:
    """One bar for each symbol and day: the first delivered."""
    bar = F.struct("batch_id", "line_no", "close_price", "dividends", "stock_splits")
    return (price_bars.groupBy(norm_symbol("symbol").alias("symbol"), "bar_date")
            .agg(F.min_by(bar, F.struct("batch_id", "line_no")).alias("bar"))
            .select("symbol", "bar_date", "bar.*"))


def adjusted_prices(price_bars: DataFrame) -> DataFrame:
    """Closes comparable over time, and each day's growth with dividends reinvested.

    A close is divided by all later splits, so a split alone is no growth.  Closes that are NULL,
    NaN or not positive are missing; growth then spans to the next day that has one.
    """
    days = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("symbol").orderBy(F.desc("bar_date")).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(_number("stock_splits") > 0, F.col("stock_splits")).otherwise(1.0)
    return (first_bars(price_bars)
            .withColumn("close_price", F.when(_number("close_price") > 0, F.col("close_price")))
            .withColumn("split_factor", F.coalesce(F.product(split).over(later), F.lit(1.0)))
            .withColumn("adj_close", F.col("close_price") / F.col("split_factor"))
            .withColumn("prev_close", F.last("close_price", ignorenulls=True).over(days))
            .withColumn("growth", (F.col("adj_close") + _number("dividends") / F.col("split_factor"))
                        / F.last("adj_close", ignorenulls=True).over(days))
            .select("symbol", "bar_date", "batch_id", "close_price", "split_factor", "adj_close", "prev_close", "growth"))


def lots_after(lots: DataFrame, batches: list[int]) -> DataFrame:
    """How many lots of each symbol a portfolio holds after each batch; no row where it holds none."""
    return (weekly(lots.select(*OWNER, "symbol", "buy_batch", "sell_batch"), batches)
            .groupBy(*OWNER, "symbol", "batch_id").agg(F.count("*").alias("lots")))


def value_by_day(held: DataFrame, price_bars: DataFrame, facts: int = 0) -> DataFrame:
    """Market value and gain per portfolio and trading day, exact in decimals.

    ``held`` comes from :func:`lots_after`; each arriving bar values the lots held at that moment.
    ``facts`` is about how many values that gives.
    """
    price = to_money("close_price")
    days = price_bars.select(norm_symbol("symbol").alias("symbol"), "batch_id", date_key("bar_date").alias("date_key"),
                             price.alias("price"), (price - to_money("open_price")).alias("rise"))
    shares = (F.col("lots") * SHARES_PER_LOT).cast("decimal(12,0)")
    total = lambda c: F.sum(F.col(c) * shares).cast("decimal(18,2)")
    return (meet(held, days, price_bars.count(), facts // 4, (*OWNER, "date_key"))
            .groupBy(*OWNER, "date_key")
            .agg(F.sum("lots").alias("positions"), total("price").alias("market_value"), total("rise").alias("day_gain")))


def dividend_income(lots: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Cash that each portfolio's lots earn on each dividend day, paid once however often it is delivered."""
    paying = (first_bars(price_bars).where((_number("dividends") > 0) & (F.col("batch_id") != HISTORY_BATCH))
              .select("symbol", "bar_date", "batch_id", "dividends"))
    paid = (lots.select(*OWNER, "symbol", "buy_batch", "sell_batch").join(everywhere(paying, price_bars.count()), "symbol")
            .where(held_at(F.col("batch_id")))
            .groupBy(*OWNER, "symbol", "bar_date", "batch_id", "dividends").agg(F.count("*").alias("lots")))
    income = half_away(F.col("lots") * SHARES_PER_LOT * F.col("dividends"), 2).cast("decimal(18,2)")
    return paid.select(*OWNER, "symbol", "bar_date", "batch_id", "lots", income.alias("income"))


def portfolio_returns(held: DataFrame, prices: DataFrame, bars: int, facts: int = 0) -> DataFrame:
    """Each portfolio's growth per month, chained from its days, whatever it bought or sold.

    ``held`` comes from :func:`lots_after`, ``prices`` from :func:`adjusted_prices`.  A day's growth
    is the mean over the lots held, weighted by their previous close.  ``bars`` is how many prices there
    are at most, and ``facts`` about how many lots meet one.
    """
    weight = F.col("lots") * F.col("prev_close")
    month = (F.year("bar_date") * 100 + F.month("bar_date")).alias("month")
    grown = prices.where(F.col("growth").isNotNull()).select("symbol", "batch_id", "bar_date", month, "prev_close", "growth")
    days = (meet(held, grown, bars, facts // 4, (*OWNER, "month", "bar_date")).groupBy(*OWNER, "month", "bar_date")
            .agg((F.sum(weight * F.col("growth")) / F.sum(weight)).alias("growth")))
    return days.groupBy(*OWNER, "month").agg(F.count("*").alias("days"), F.product("growth").alias("growth"))


def value_at_risk(values: DataFrame, prices: DataFrame, days: int, bars: int) -> DataFrame:
    """The loss that today's holdings exceed on one day in twenty, and the mean loss on those days.

    ``values`` are lots at today's prices and ``days`` the number of days with any growth in
    ``prices``, which has at most ``bars`` rows.  A symbol without growth on a day adds nothing to it.
    Both figures are NULL when there are no such days.
    """
    tail = -(-days // 20)
    moves = (prices.where(F.col("growth").isNotNull()).groupBy("symbol")
             .agg(F.collect_list(F.struct("bar_date", "growth")).alias("moves")))
    results = (values.groupBy(*OWNER, "symbol").agg(F.sum(_number("value")).alias("value"))
               .join(everywhere(moves, bars), "symbol", "left").select(*OWNER, "value", F.inline_outer("moves"))
               .groupBy(*OWNER, "bar_date").agg(F.sum(F.col("value") * (F.col("growth") - 1)).alias("result"))
               .groupBy(*OWNER).agg(F.collect_list("result").alias("results")))
    still = F.array_repeat(F.lit(0.0), F.lit(days) - F.size("results"))
    worst = results.select(*OWNER, F.slice(F.sort_array(F.concat("results", still)), 1, tail).alias("worst"))
    money = lambda c: half_away(-c, 2).cast("decimal(18,2)")
    mean = F.aggregate("worst", F.lit(0.0), lambda total, x: total + x) / F.nullif(F.lit(tail), F.lit(0))
    return worst.select(*OWNER, F.lit(days).cast("long").alias("scenarios"),
                        money(F.get("worst", F.lit(tail - 1))).alias("var_95"), money(mean).alias("expected_shortfall"))


def wash_sales(lots: DataFrame, bought: DataFrame) -> DataFrame:
    """Lots closed at a loss whose portfolio bought the symbol again within ``WASH_DAYS`` of the sale.

    Sales and purchases meet by portfolio, symbol and a stretch of the calendar, so that a busy
    portfolio's history is never compared as a whole.  ``bought`` are all lots with their owners; where
    both inputs come from one ledger, a customer's rows are together already.
    """
    stretch = lambda day: F.floor(day / (2 * WASH_DAYS + 1))
    sold, day = F.unix_date(F.to_date("sell_date")), F.unix_date(F.to_date("transaction_date"))
    losses = lots.where(F.col("sale_price") < F.col("cost")).select(
        "lot_id", *OWNER, "symbol", "sell_date", sold.alias("sold"),
        ((F.col("cost") - F.col("sale_price")) * SHARES_PER_LOT).cast("decimal(18,2)").alias("loss"),
        F.explode(F.array_distinct(F.array(stretch(sold - WASH_DAYS), stretch(sold + WASH_DAYS)))).alias("stretch"))
    again = bought.select(*OWNER, "symbol", F.col("lot_id").alias("again"), day.alias("day"),
                          stretch(day).alias("stretch"))
    return (losses.join(again, [*OWNER, "symbol", "stretch"])
            .where((F.col("again") > F.col("lot_id")) & (F.abs(F.col("day") - F.col("sold")) <= WASH_DAYS))
            .groupBy("lot_id", *OWNER, "symbol", "sell_date", "loss")
            .agg(F.count("*").alias("replacements"), F.min("again").alias("replacement_lot_id")))


def executed_trades(lots: DataFrame) -> DataFrame:
    """Every buy, and every sell that closed a lot, with its own day and price."""
    trade = lambda key, action, time, price: F.struct(
        F.col(key).alias("transaction_id"), F.lit(action).alias("action"), F.to_date(time).alias("trade_date"),
        F.col(price).alias("price"))
    return lots.select(*OWNER, "symbol", F.inline(F.array(
        trade("lot_id", "buy", "transaction_date", "cost"),
        trade("sell_transaction_id", "sell", "sell_date", "sale_price")))).where("transaction_id is not null")


def off_market_trades(lots: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Executed trades priced below the day's low or above its high; days without both are not judged."""
    trades = executed_trades(lots)
    price = lambda c: to_money(F.when(~F.isnan(c), F.col(c)))
    ranges = (price_bars.groupBy(norm_symbol("symbol").alias("symbol"), F.col("bar_date").alias("trade_date"))
              .agg(F.min(price("low_price")).alias("low_price"), F.max(price("high_price")).alias("high_price"))
              .where("low_price is not null and high_price is not null"))
    deviation = F.when(F.col("price") < F.col("low_price"), F.col("price") - F.col("low_price")).when(
        F.col("price") > F.col("high_price"), F.col("price") - F.col("high_price"))
    return (trades.join(ranges, ["symbol", "trade_date"])
            .select("transaction_id", "portfolio_id", "symbol", "action", "trade_date", "price", "low_price",
                    "high_price", deviation.cast("decimal(12,2)").alias("deviation"))
            .where(F.col("deviation").isNotNull()))


def portfolio_turnover(lots: DataFrame, batches: list[int]) -> DataFrame:
    """Buys and closing sells per month against the mean number of lots open after the month's batches.

    ``batches`` are those of the trade log, which hold every buy and sell.
    """
    week, buy, sell = F.col("batch_id"), F.col("buy_batch"), F.col("sell_batch")
    weeks = weekly(lots.select(*OWNER, "buy_batch", "sell_batch"), batches, lambda b: held_at(b) | (buy == b) | (sell == b))
    months = (weeks.groupBy(*OWNER, _month(week).alias("month"))
              .agg(F.count_if(buy == week).alias("buys"), F.count_if(sell == week).alias("sells"),
                   F.count_if(held_at(week)).alias("held")))
    in_month = F.create_map(*[F.lit(n) for size in Counter(b // 100 for b in batches).items() for n in size])
    return (months.withColumn("avg_open_lots", F.col("held") / in_month.cast("map<int,int>")[F.col("month")])
            .withColumn("turnover", F.when(F.col("held") > 0, (F.col("buys") + F.col("sells")) / F.col("avg_open_lots")))
            .drop("held"))


def symbol_daily_holders(held: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Open lots and holders of each symbol on its trading days, as of the day's first bar that met a lot."""
    counts = held.groupBy("symbol", "batch_id").agg(F.sum("lots").alias("open_lots"), F.count("*").alias("holders"))
    days = price_bars.select(norm_symbol("symbol").alias("symbol"), "batch_id", date_key("bar_date").alias("date_key"))
    first = F.min(F.struct("batch_id", "open_lots", "holders")).alias("first")
    return (days.join(counts, ["symbol", "batch_id"]).groupBy("symbol", "date_key").agg(first)
            .select("symbol", "date_key", "first.open_lots", "first.holders"))


def stale_ratings(open_lots: DataFrame, analyst_ratings: DataFrame, today, months: int) -> DataFrame:
    """Held symbols whose latest rating period lies more than ``months`` calendar months before today."""
    count = lambda d: F.year(d) * 12 + F.month(d)
    day = period_date("period")
    latest = (analyst_ratings.where(day.isNotNull()).groupBy(norm_symbol("symbol").alias("symbol"))
              .agg(F.max(F.struct(day.alias("day"), "period")).alias("last")))
    held = open_lots.groupBy("symbol").agg(F.count("*").alias("open_lots"))
    return (held.join(latest, "symbol")
            .select("symbol", F.col("last.period").alias("latest_period"),
                    (count(F.lit(today).cast("date")) - count("last.day")).alias("months_old"), "open_lots")
            .where(F.col("months_old") > months))


def monthly_statements(lots: DataFrame, closes: DataFrame, income: DataFrame, month_ends: list[int]) -> DataFrame:
    """Opening value, money in and out, closing value and gain of each portfolio and month.

    ``month_ends`` are each month's last batches and ``closes`` the prices known after them.  A
    portfolio has a statement for every month from its first purchase on.
    """
    buy, sell = F.col("buy_batch"), F.col("sell_batch")
    traded = lambda batch, end: (_month(batch) == _month(end)) & (batch != HISTORY_BATCH)
    money = lambda flag, price: F.when(flag, F.col(price) * SHARES_PER_LOT).otherwise(0).cast("decimal(18,2)")
    since = F.filter(_batch_ids(month_ends), lambda end: _month(end) >= _month(buy))
    rows = lots.select(*OWNER, "symbol", F.inline(F.transform(since, lambda end: F.struct(
        end.alias("as_of"), F.coalesce(held_at(end), F.lit(False)).cast("int").alias("held"),
        money(traded(buy, end), "cost").alias("purchases"), money(traded(sell, end), "sale_price").alias("proceeds")))))
    symbols = rows.groupBy(*OWNER, "symbol", "as_of").agg(*[F.sum(c).alias(c) for c in ("held", "purchases", "proceeds")])
    prices = (closes.where(F.col("close_price").isNotNull()).groupBy("as_of", "symbol")
              .agg(F.sum(position_value("close_price")).alias("value")))
    months = (symbols.join(prices, ["as_of", "symbol"], "left")
              .groupBy(*OWNER, _month(F.col("as_of")).alias("month"))
              .agg(F.sum("purchases").alias("purchases"), F.sum("proceeds").alias("proceeds"),
                   F.coalesce(to_money(F.sum(F.col("held") * F.col("value"))), F.lit(0)).alias("closing_value"),
                   F.sum(F.when(F.col("value").isNull(), F.col("held")).otherwise(0)).alias("unpriced_lots")))
    paid = income.groupBy("portfolio_id", _month(F.col("batch_id")).alias("month")).agg(F.sum("income").alias("dividends"))
    before = F.lag("closing_value").over(Window.partitionBy("portfolio_id").orderBy("month"))
    full = (months.join(paid, ["portfolio_id", "month"], "left").na.fill(0, ["dividends"])
            .withColumn("opening_value", F.coalesce(before, F.lit(0))))
    gain = sum((F.col(c) for c in ("proceeds", "dividends")), F.col("closing_value")) - F.col("opening_value") - F.col("purchases")
    exact = lambda c: F.col(c).cast("decimal(18,2)").alias(c)
    return full.withColumn("gain", gain).select(
        *OWNER, "month", *map(exact, ("opening_value", "purchases", "proceeds", "dividends", "closing_value", "gain")),
        "unpriced_lots")
