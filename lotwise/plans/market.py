"""Jobs that value holdings: returns, latest prices, lot values, balances and daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions import date_key, half_away, monday_of, norm_symbol, position_value, to_money, yyyymmdd_to_date
from lotwise.operators import facts as X
from lotwise.operators.accounts import lots_after, value_by_day
from lotwise.plans.ledger_reports import LEDGER_CTE_SQL, build, latest_trade_batch
from lotwise.sources.raw import HISTORY_BATCH, batch_ids, feeds


def _open(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).lots.where(F.col("sell_transaction_id").isNull())


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded return and per-lot money gain of every delivered bar."""
    return X.daily_returns(feeds(spark, root).price_bars)


def latest_price_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest trading day any bar covers."""
    return X.latest_price_date(feeds(spark, root).price_bars)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every bar dated the table-wide latest day."""
    return X.latest_prices(feeds(spark, root).price_bars)


def _lot_values(spark: SparkSession, root: str) -> DataFrame:
    return X.lot_values(_open(spark, root), X.latest_bars(feeds(spark, root).price_bars))


def lot_values(spark: SparkSession, root: str) -> DataFrame:
    """Each open lot valued at each latest-day close of its symbol, times 100 shares."""
    return _lot_values(spark, root).drop("cost")


def portfolio_balance_fact(spark: SparkSession, root: str) -> DataFrame:
    """What each portfolio is worth now: its open lots at the latest prices."""
    return X.portfolio_balances(_lot_values(spark, root))


def unrealized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Paper gain per 100 shares of every open lot at the latest close."""
    v = _lot_values(spark, root)
    gain = half_away((F.col("close_price") - F.col("cost").cast("double")) * 100, 2).cast("decimal(18,2)")
    return v.select("lot_id", "portfolio_id", "symbol", "cost", "close_price", gain.alias("unrealized_gain"))


def unpriced_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Open lots the balance leaves out because their symbol has no bar on the latest day."""
    pb = feeds(spark, root).price_bars
    return X.unpriced_lots(_open(spark, root), pb, X.latest_bars(pb))


def top_portfolios_by_balance(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k portfolios worth most now; ties go to the lower portfolio id.

    The limit is the report itself.  Spark keeps a top-k per task and merges
    them, so only k rows per task ever move.
    """
    order = [F.col("balance").desc(), F.col("portfolio_id").asc()]
    top = portfolio_balance_fact(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "portfolio_id", "cust_id", "balance")


def _latest_values(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, value): what one lot of each symbol is worth on the latest day."""
    return X.latest_bars(feeds(spark, root).price_bars).groupBy("symbol").agg(
        F.sum(position_value("close_price")).alias("value"))


def customer_position_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: open lots, distinct symbols, cost basis and current balance."""
    positions = (_open(spark, root).groupBy("cust_id", "portfolio_id", "symbol")
                 .agg(F.count(F.lit(1)).alias("lots"), F.sum(F.col("cost") * 100).alias("cost")))
    return (positions.join(_latest_values(spark, root), "symbol", "left").groupBy("cust_id", "portfolio_id")
            .agg(F.sum("lots").alias("open_lots"), F.count(F.lit(1)).alias("symbols"),
                 F.sum("cost").cast("decimal(18,2)").alias("cost_basis"),
                 to_money(F.sum(F.col("lots") * F.col("value"))).alias("balance")))


def symbol_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per held symbol: open lots, holders, cost basis and market value at the latest close."""
    held = (_open(spark, root).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("open_lots"),
                 F.countDistinct("portfolio_id").alias("holders"),
                 F.sum(F.col("cost") * 100).cast("decimal(18,2)").alias("cost_basis")))
    value = half_away(F.col("open_lots") * F.col("value"), 2).cast("decimal(18,2)")
    return held.join(_latest_values(spark, root), "symbol", "left").select(
        "symbol", "open_lots", "holders", "cost_basis", value.alias("market_value"))


def portfolio_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily value facts for the whole history: each arriving bar meets the lots held then."""
    return X.value_history(build(spark, root).lots, feeds(spark, root).price_bars)


def portfolio_value_fact(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The daily value facts that one batch of bars adds; default the latest batch.

    Only that batch's bars are read, and only lots bought by then and not
    closed before it can meet them.
    """
    f = feeds(spark, root)
    if batch is None:
        batch = latest_trade_batch(spark, root)
    lots = build(spark, root, max_batch=batch).lots
    return X.value_history(lots, f.price_bars.where(F.col("batch_id") == batch))


def watchlist_fact(spark: SparkSession, root: str) -> DataFrame:
    """One return row per arriving bar of a watched symbol."""
    f = feeds(spark, root)
    return X.watchlist_facts(f.price_bars, f.watchlist)


def watchlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per watched symbol: days covered, mean return, best and worst day."""
    f = feeds(spark, root)
    return X.watchlist_summary(f.price_bars, f.watchlist)


def expected_facts(spark: SparkSession, root: str) -> int:
    """About how many daily value facts the feeds give, by the trades: a lot is held for some weeks of five days."""
    return feeds(spark, root).trade_log.count() * 25


def portfolio_value_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's market value and gain per trading day, from the daily value facts."""
    bars = feeds(spark, root).price_bars.where(F.col("batch_id") != HISTORY_BATCH)
    return value_by_day(lots_after(build(spark, root).lots, batch_ids(bars)), bars, expected_facts(spark, root))


def portfolio_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """The balance snapshot every weekly cycle would have stored."""
    f = feeds(spark, root)
    batches = [b for b in batch_ids(f.trade_log, f.price_bars) if b != HISTORY_BATCH]
    return X.balance_history(build(spark, root).lots, f.price_bars, batches, expected_facts(spark, root) // 5)


def late_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered in a later weekly batch than the week they cover."""
    b = feeds(spark, root).price_bars.where(F.col("batch_id") != HISTORY_BATCH)
    own = monday_of("bar_date")
    return (b.where(F.col("batch_id") > date_key(own))
            .select("batch_id", "line_no", norm_symbol("symbol").alias("symbol"), "bar_date",
                    F.floor(F.datediff(yyyymmdd_to_date("batch_id"), own) / 7).cast("int").alias("weeks_late")))


# Reference SQL (DuckDB, raw feeds as views under their own names).

_RETURN_SQL = "CASE WHEN open_price <> 0 THEN (close_price - open_price) / open_price END"
_DATE_KEY_SQL = "CAST(strftime(bar_date, '%Y%m%d') AS INTEGER)"

DAILY_RETURNS_SQL = f"""
SELECT batch_id, line_no, upper(trim(symbol)) AS symbol, {_DATE_KEY_SQL} AS date_key,
       {_RETURN_SQL} AS daily_return,
       CAST(round((close_price - open_price) * 100, 2) AS DECIMAL(12,2)) AS daily_gain
FROM price_bars"""

LATEST_PRICE_DATE_SQL = "SELECT max(bar_date) AS last_date FROM price_bars"

LATEST_PRICES_SQL = """
SELECT batch_id, line_no, upper(trim(symbol)) AS symbol, close_price
FROM price_bars WHERE bar_date = (SELECT max(bar_date) FROM price_bars)"""

_LOT_VALUES_CTE_SQL = LEDGER_CTE_SQL + """,
day AS (SELECT upper(trim(symbol)) AS symbol, close_price FROM price_bars
        WHERE bar_date = (SELECT max(bar_date) FROM price_bars)),
lot_values AS (
  SELECT l.lot_id, l.portfolio_id, l.cust_id, l.symbol, l.cost, d.close_price, d.close_price * 100 AS value
  FROM lots l JOIN day d USING (symbol) WHERE l.sell_transaction_id IS NULL)
"""

LOT_VALUES_SQL = _LOT_VALUES_CTE_SQL + """
SELECT lot_id, portfolio_id, cust_id, symbol, close_price, value FROM lot_values"""

PORTFOLIO_BALANCE_SQL = _LOT_VALUES_CTE_SQL + """
SELECT portfolio_id, cust_id, CAST(round(sum(value), 2) AS DECIMAL(12,2)) AS balance
FROM lot_values GROUP BY portfolio_id, cust_id"""

UNREALIZED_GAINS_SQL = _LOT_VALUES_CTE_SQL + """
SELECT lot_id, portfolio_id, symbol, cost, close_price,
       CAST(round((close_price - CAST(cost AS DOUBLE)) * 100, 2) AS DECIMAL(18,2)) AS unrealized_gain
FROM lot_values"""

TOP_PORTFOLIOS_SQL = _LOT_VALUES_CTE_SQL + """,
bal AS (SELECT portfolio_id, cust_id, CAST(round(sum(value), 2) AS DECIMAL(12,2)) AS balance
        FROM lot_values GROUP BY portfolio_id, cust_id)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, portfolio_id) AS INTEGER) AS rank,
       portfolio_id, cust_id, balance
FROM bal ORDER BY balance DESC, portfolio_id LIMIT 100"""

UNPRICED_HOLDINGS_SQL = LEDGER_CTE_SQL + """,
day AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM price_bars
        WHERE bar_date = (SELECT max(bar_date) FROM price_bars)),
seen AS (SELECT upper(trim(symbol)) AS symbol, max(bar_date) AS last_bar_date FROM price_bars GROUP BY 1)
SELECT l.lot_id, l.portfolio_id, l.symbol, s.last_bar_date
FROM lots l LEFT JOIN seen s USING (symbol)
WHERE l.sell_transaction_id IS NULL AND l.symbol NOT IN (SELECT symbol FROM day)"""

CUSTOMER_POSITION_SUMMARY_SQL = _LOT_VALUES_CTE_SQL + """,
bal AS (SELECT portfolio_id, CAST(round(sum(value), 2) AS DECIMAL(12,2)) AS balance
        FROM lot_values GROUP BY portfolio_id),
held AS (SELECT cust_id, portfolio_id, count(*) AS open_lots, count(DISTINCT symbol) AS symbols,
                CAST(sum(cost * 100) AS DECIMAL(18,2)) AS cost_basis
         FROM lots WHERE sell_transaction_id IS NULL GROUP BY cust_id, portfolio_id)
SELECT h.cust_id, h.portfolio_id, h.open_lots, h.symbols, h.cost_basis, b.balance
FROM held h LEFT JOIN bal b USING (portfolio_id)"""

SYMBOL_EXPOSURE_SQL = _LOT_VALUES_CTE_SQL + """,
val AS (SELECT symbol, CAST(round(sum(value), 2) AS DECIMAL(18,2)) AS market_value
        FROM lot_values GROUP BY symbol),
held AS (SELECT symbol, count(*) AS open_lots, count(DISTINCT portfolio_id) AS holders,
                CAST(sum(cost * 100) AS DECIMAL(18,2)) AS cost_basis
         FROM lots WHERE sell_transaction_id IS NULL GROUP BY symbol)
SELECT h.symbol, h.open_lots, h.holders, h.cost_basis, v.market_value
FROM held h LEFT JOIN val v USING (symbol)"""

_FACT_COLUMNS_SQL = f"""{_DATE_KEY_SQL} AS date_key,
       CAST(round(open_price, 2) AS DECIMAL(12,2)) AS open_price,
       CAST(round(close_price, 2) AS DECIMAL(12,2)) AS current_price,
       CAST(round({_RETURN_SQL}, 2) AS DECIMAL(12,2)) AS daily_return"""

WATCHLIST_FACT_SQL = f"""
SELECT {_DATE_KEY_SQL} AS date_key, upper(trim(symbol)) AS symbol,
       CAST(round(open_price, 2) AS DECIMAL(12,2)) AS open_price,
       CAST(round(close_price, 2) AS DECIMAL(12,2)) AS current_price,
       CAST(round({_RETURN_SQL}, 2) AS DECIMAL(12,2)) AS daily_return, batch_id
FROM price_bars
WHERE batch_id <> {HISTORY_BATCH}
  AND upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM watchlist WHERE symbol IS NOT NULL)"""

WATCHLIST_SUMMARY_SQL = f"""
WITH f AS (
  SELECT upper(trim(symbol)) AS symbol, {_DATE_KEY_SQL} AS date_key, {_RETURN_SQL} AS r
  FROM price_bars
  WHERE batch_id <> {HISTORY_BATCH}
    AND upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM watchlist WHERE symbol IS NOT NULL))
SELECT symbol, count(*) AS days, avg(r) AS mean_return,
       CAST(arg_min(date_key, (-r, date_key)) FILTER (WHERE r IS NOT NULL) AS INTEGER) AS best_date_key,
       CAST(arg_min(date_key, (r, date_key)) FILTER (WHERE r IS NOT NULL) AS INTEGER) AS worst_date_key
FROM f GROUP BY symbol"""

_VALUE_HISTORY_CTE_SQL = LEDGER_CTE_SQL + f""",
vh AS (
  SELECT {_DATE_KEY_SQL.replace('bar_date', 'b.bar_date')} AS date_key, l.portfolio_id, l.cust_id, l.symbol,
         100 AS num_shares,
         CAST(round(b.open_price, 2) AS DECIMAL(12,2)) AS open_price,
         CAST(round(b.close_price, 2) AS DECIMAL(12,2)) AS current_price,
         CAST(round(CASE WHEN b.open_price <> 0 THEN (b.close_price - b.open_price) / b.open_price END, 2)
              AS DECIMAL(12,2)) AS daily_return,
         b.batch_id
  FROM lots l JOIN price_bars b ON upper(trim(b.symbol)) = l.symbol
  WHERE b.batch_id <> {HISTORY_BATCH} AND l.buy_batch <= b.batch_id
    AND (l.sell_batch IS NULL OR l.sell_batch > b.batch_id))
"""

PORTFOLIO_VALUE_HISTORY_SQL = _VALUE_HISTORY_CTE_SQL + """
SELECT date_key, portfolio_id, cust_id, symbol, CAST(num_shares AS INTEGER) AS num_shares, open_price,
       current_price, daily_return, batch_id FROM vh"""

PORTFOLIO_VALUE_BY_DAY_SQL = _VALUE_HISTORY_CTE_SQL + """
SELECT portfolio_id, cust_id, date_key, count(*) AS positions,
       CAST(sum(current_price * num_shares) AS DECIMAL(18,2)) AS market_value,
       CAST(sum((current_price - open_price) * num_shares) AS DECIMAL(18,2)) AS day_gain
FROM vh GROUP BY portfolio_id, cust_id, date_key"""

LATE_PRICE_BARS_SQL = f"""
SELECT batch_id, line_no, upper(trim(symbol)) AS symbol, bar_date,
       CAST(floor(date_diff('day', date_trunc('week', bar_date),
            make_date(CAST(batch_id // 10000 AS INTEGER), CAST(batch_id // 100 % 100 AS INTEGER),
                      CAST(batch_id % 100 AS INTEGER))) / 7) AS INTEGER) AS weeks_late
FROM price_bars
WHERE batch_id <> {HISTORY_BATCH}
  AND batch_id > CAST(strftime(date_trunc('week', bar_date), '%Y%m%d') AS BIGINT)"""
