"""Jobs over the trade log: routing, the lot ledger and the reports built on it.

Each job takes the Spark session and the folder of raw feeds and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import yyyymmdd_to_date
from lotwise.operators import ledger as L
from lotwise.sources.raw import feeds, scalar


def build(spark: SparkSession, root: str, max_batch: int | None = None) -> L.Ledger:
    """The ledger of every trade in the feed, or of batches up to ``max_batch``."""
    f = feeds(spark, root)
    log = f.trade_log if max_batch is None else f.trade_log.where(F.col("batch_id") <= max_batch)
    return L.build_ledger(log, f.stock_info, f.customer_info, f.customer_portfolio)


def latest_trade_batch(spark: SparkSession, root: str) -> int | None:
    return scalar(feeds(spark, root).trade_log.agg(F.max("batch_id").alias("b")), "b")


def route_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell instructions, normalised, once per transaction id."""
    t = L.normalised_trades(feeds(spark, root).trade_log)
    return (t.where(L.complete_trade() & F.col("action_type").isin(*L.ACTIONS))
            .dropDuplicates(["transaction_id"]))


def buy_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every valid buy opens one lot in the buyer's single portfolio."""
    f = feeds(spark, root)
    buys = (L.acting_trades(f.trade_log, f.stock_info)
            .where(F.col("action_type") == "buy")
            .dropDuplicates(["transaction_id"]))
    return (buys.join(L.single_portfolios(f.customer_info, f.customer_portfolio), "cust_id")
            .select(F.col("transaction_id").alias("lot_id"), "portfolio_id", "symbol",
                    F.lit(None).cast("int").alias("num_shares"),
                    F.col("price").cast("decimal(12,2)").alias("cost"),
                    F.col("action_date").alias("transaction_date"),
                    F.col("batch_id").alias("buy_batch")))


def classify_sells(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sell with the lots held just before it and whether it closed one."""
    return (build(spark, root).trades.where(~F.col("is_buy"))
            .select("transaction_id", "portfolio_id", "symbol", "lots_held", "is_effective"))


def ignored_sells(spark: SparkSession, root: str) -> DataFrame:
    """Valid sells that found nothing held, for follow-up with the customer."""
    return (build(spark, root).trades.where(~F.col("is_buy") & ~F.col("is_effective"))
            .select("transaction_id", "cust_id", "portfolio_id", "symbol", "price", "action_date", "batch_id"))


def open_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots still held after the whole trade log."""
    return L.open_lots_of(build(spark, root).lots)


def closed_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every lot closed by a sell, first in first out."""
    return L.closed_lots_of(build(spark, root).lots)


def holdings(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Every open lot with its portfolio and owner, optionally for one symbol."""
    lots = build(spark, root).lots.where(F.col("sell_transaction_id").isNull())
    if symbol is not None:
        lots = lots.where(F.col("symbol") == symbol.strip().upper())
    return lots.select("lot_id", "portfolio_id", "cust_id", "symbol")


def next_lot_to_sell(spark: SparkSession, root: str) -> DataFrame:
    """Per portfolio and symbol still held, the oldest open lot: the one the next sell closes.

    A min over (lot_id, cost, date) structs aggregates partially, so a
    portfolio with many lots never sorts them all in one task.
    """
    lots = build(spark, root).lots.where(F.col("sell_transaction_id").isNull())
    first = F.min(F.struct("lot_id", "cost", "transaction_date")).alias("_first")
    return (lots.groupBy("portfolio_id", "symbol").agg(first)
            .select("portfolio_id", "symbol", "_first.lot_id", "_first.cost", "_first.transaction_date"))


def open_lot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open lots per customer and symbol."""
    lots = build(spark, root).lots.where(F.col("sell_transaction_id").isNull())
    return lots.groupBy("cust_id", "symbol").agg(F.count(F.lit(1)).alias("lots"))


def realized_gains_of(lots: DataFrame) -> DataFrame:
    closed = lots.where(F.col("sell_transaction_id").isNotNull())
    gain = ((F.col("sale_price") - F.col("cost")) * 100).cast("decimal(18,2)")
    return closed.select(
        "lot_id", "portfolio_id", "cust_id", "symbol", F.col("cost").alias("buy_price"), "sale_price",
        gain.alias("gain"),
        F.datediff(F.to_date("sell_date"), F.to_date("transaction_date")).cast("int").alias("days_held"))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain per 100 shares and calendar days held of every closed lot."""
    return realized_gains_of(build(spark, root).lots)


def portfolio_realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Closed lots, winners and exact realised gain per portfolio."""
    g = realized_gains_of(build(spark, root).lots)
    return (g.groupBy("portfolio_id", "cust_id")
            .agg(F.count(F.lit(1)).alias("closed_lots"),
                 F.count(F.when(F.col("gain") > 0, True)).alias("winning_lots"),
                 F.sum("gain").cast("decimal(18,2)").alias("realized_gain")))


def late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades dated before the Monday of the batch that delivered them."""
    t = feeds(spark, root).trade_log.where(F.col("action_date").isNotNull())
    monday = yyyymmdd_to_date("batch_id")
    late = F.datediff(monday, F.to_date("action_date"))
    return (t.select(F.col("txn_id").alias("transaction_id"), "batch_id",
                     F.col("action_date").cast("timestamp_ntz").alias("action_date"),
                     late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= 1)
            .dropDuplicates(["transaction_id"]))


def weekly_trade_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly batch: delivered rows, instructions, valid buys and sells and ignored sells."""
    f = feeds(spark, root)
    delivered = (f.trade_log.groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("delivered"), F.countDistinct("txn_id").alias("instructions")))
    acted = (build(spark, root).trades.groupBy("batch_id")
             .agg(F.count(F.when(F.col("is_buy"), True)).alias("buys"),
                  F.count(F.when(~F.col("is_buy"), True)).alias("sells"),
                  F.count(F.when(~F.col("is_buy") & ~F.col("is_effective"), True)).alias("ignored_sells")))
    out = delivered.join(acted, "batch_id", "left").na.fill(0, ["buys", "sells", "ignored_sells"])
    return out.select("batch_id", "delivered", "instructions", "buys", "sells", "ignored_sells",
                      (F.col("instructions") - F.col("buys") - F.col("sells")).alias("no_effect"))


# Reference SQL (DuckDB, raw feeds as views under their own names) for the
# ledger jobs.  It states the ledger as one window pass per group over the
# whole log, a different formulation from the chunked scans above.
LEDGER_CTE_SQL = """
WITH listed AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol FROM stock_info WHERE symbol IS NOT NULL),
owners AS (
  SELECT cust_id, min(portfolio_id) AS portfolio_id FROM customer_portfolio
  WHERE cust_id IN (SELECT cust_id FROM customer_info)
  GROUP BY cust_id HAVING count(*) = 1),
trades AS (
  SELECT DISTINCT txn_id AS transaction_id, cust_id, upper(trim(symbol)) AS symbol,
         lower(trim(action)) AS action_type, price, action_date, batch_id
  FROM trade_log
  WHERE cust_id IS NOT NULL AND symbol IS NOT NULL AND action IS NOT NULL AND price IS NOT NULL
    AND action_date IS NOT NULL AND length(upper(trim(symbol))) <= 7
    AND lower(trim(action)) IN ('buy', 'sell')
    AND upper(trim(symbol)) IN (SELECT symbol FROM listed)),
acting AS (
  SELECT t.*, o.portfolio_id, CASE WHEN t.action_type = 'buy' THEN 1 ELSE -1 END AS d
  FROM trades t JOIN owners o USING (cust_id)),
scan AS (
  SELECT *, sum(d) OVER w AS net, count(*) OVER w AS cnt
  FROM acting
  WINDOW w AS (PARTITION BY portfolio_id, symbol ORDER BY transaction_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
floors AS (
  SELECT *,
    least(0, min(net) OVER (PARTITION BY portfolio_id, symbol ORDER BY transaction_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS fl,
    least(0, coalesce(min(net) OVER (PARTITION BY portfolio_id, symbol ORDER BY transaction_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS fl_prev
  FROM scan),
classified AS (
  SELECT *, d = 1 AS is_buy, (d = -1 AND fl = fl_prev) AS is_effective,
         CAST(net - d - fl_prev AS BIGINT) AS lots_held,
         CASE WHEN d = 1 THEN (cnt + net) // 2 WHEN fl = fl_prev THEN (cnt - net) // 2 + fl END AS seq
  FROM floors),
lots AS (
  SELECT b.transaction_id AS lot_id, b.portfolio_id, b.cust_id, b.symbol,
         CAST(b.price AS DECIMAL(12,2)) AS cost, b.action_date AS transaction_date, b.batch_id AS buy_batch,
         CAST(s.price AS DECIMAL(12,2)) AS sale_price, s.action_date AS sell_date, s.batch_id AS sell_batch,
         s.transaction_id AS sell_transaction_id
  FROM classified b
  LEFT JOIN classified s
    ON s.portfolio_id = b.portfolio_id AND s.symbol = b.symbol AND s.seq = b.seq AND NOT s.is_buy
  WHERE b.is_buy)
"""

OPEN_LOTS_SQL = LEDGER_CTE_SQL + """
SELECT lot_id, portfolio_id, symbol, CAST(NULL AS INTEGER) AS num_shares, cost, transaction_date, buy_batch
FROM lots WHERE sell_transaction_id IS NULL"""

CLOSED_LOTS_SQL = LEDGER_CTE_SQL + """
SELECT lot_id, portfolio_id, symbol, cost AS buy_price, sale_price, transaction_date AS buy_date, sell_date,
       buy_batch, sell_batch, sell_transaction_id
FROM lots WHERE sell_transaction_id IS NOT NULL"""

CLASSIFIED_SELLS_SQL = LEDGER_CTE_SQL + """
SELECT transaction_id, portfolio_id, symbol, lots_held, is_effective FROM classified WHERE NOT is_buy"""

IGNORED_SELLS_SQL = LEDGER_CTE_SQL + """
SELECT transaction_id, cust_id, portfolio_id, symbol, price, action_date, batch_id
FROM classified WHERE NOT is_buy AND NOT is_effective"""

BUY_LOTS_SQL = LEDGER_CTE_SQL + """
SELECT lot_id, portfolio_id, symbol, CAST(NULL AS INTEGER) AS num_shares, cost, transaction_date, buy_batch
FROM lots"""

HOLDINGS_SQL = LEDGER_CTE_SQL + """
SELECT lot_id, portfolio_id, cust_id, symbol FROM lots WHERE sell_transaction_id IS NULL"""

NEXT_LOT_TO_SELL_SQL = LEDGER_CTE_SQL + """
SELECT portfolio_id, symbol, lot_id, cost, transaction_date FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id, symbol ORDER BY lot_id) AS rn
  FROM lots WHERE sell_transaction_id IS NULL) WHERE rn = 1"""

OPEN_LOT_COUNTS_SQL = LEDGER_CTE_SQL + """
SELECT cust_id, symbol, count(*) AS lots FROM lots WHERE sell_transaction_id IS NULL GROUP BY cust_id, symbol"""

REALIZED_GAINS_SQL = LEDGER_CTE_SQL + """
SELECT lot_id, portfolio_id, cust_id, symbol, cost AS buy_price, sale_price,
       CAST((sale_price - cost) * 100 AS DECIMAL(18,2)) AS gain,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(sell_date AS DATE)) AS INTEGER) AS days_held
FROM lots WHERE sell_transaction_id IS NOT NULL"""

PORTFOLIO_REALIZED_PNL_SQL = LEDGER_CTE_SQL + """
SELECT portfolio_id, cust_id, count(*) AS closed_lots,
       count(*) FILTER (WHERE sale_price > cost) AS winning_lots,
       CAST(sum((sale_price - cost) * 100) AS DECIMAL(18,2)) AS realized_gain
FROM lots WHERE sell_transaction_id IS NOT NULL GROUP BY portfolio_id, cust_id"""

ROUTED_TRADES_SQL = """
SELECT DISTINCT txn_id AS transaction_id, cust_id, upper(trim(symbol)) AS symbol,
       lower(trim(action)) AS action_type, price, action_date, batch_id
FROM trade_log
WHERE cust_id IS NOT NULL AND symbol IS NOT NULL AND action IS NOT NULL AND price IS NOT NULL
  AND action_date IS NOT NULL AND length(upper(trim(symbol))) <= 7 AND lower(trim(action)) IN ('buy', 'sell')"""

LATE_TRADES_SQL = """
SELECT DISTINCT txn_id AS transaction_id, batch_id, action_date,
       CAST(date_diff('day', CAST(action_date AS DATE),
            make_date(CAST(batch_id // 10000 AS INTEGER), CAST(batch_id // 100 % 100 AS INTEGER),
                      CAST(batch_id % 100 AS INTEGER))) AS INTEGER) AS days_late
FROM trade_log
WHERE action_date IS NOT NULL
  AND CAST(action_date AS DATE) < make_date(CAST(batch_id // 10000 AS INTEGER),
                                            CAST(batch_id // 100 % 100 AS INTEGER),
                                            CAST(batch_id % 100 AS INTEGER))"""

WEEKLY_TRADE_ACTIVITY_SQL = LEDGER_CTE_SQL + """,
delivered AS (SELECT batch_id, count(*) AS delivered, count(DISTINCT txn_id) AS instructions
              FROM trade_log GROUP BY batch_id),
acted AS (SELECT batch_id, count(*) FILTER (WHERE is_buy) AS buys, count(*) FILTER (WHERE NOT is_buy) AS sells,
                 count(*) FILTER (WHERE NOT is_buy AND NOT is_effective) AS ignored_sells
          FROM classified GROUP BY batch_id)
SELECT d.batch_id, d.delivered, d.instructions, coalesce(a.buys, 0) AS buys, coalesce(a.sells, 0) AS sells,
       coalesce(a.ignored_sells, 0) AS ignored_sells,
       d.instructions - coalesce(a.buys, 0) - coalesce(a.sells, 0) AS no_effect
FROM delivered d LEFT JOIN acted a USING (batch_id)"""
