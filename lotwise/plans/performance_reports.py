"""Jobs on what lots really earned, and on accounts that trade just ahead of price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import facts as X
from lotwise.operators import performance as P
from lotwise.plans import account_reports, ledger_reports
from lotwise.sources.raw import feeds, scalar


def split_adjusted_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every lot's shares after splits, dividends, and sale or present value against its cost."""
    bars = feeds(spark, root).price_bars
    today = scalar(X.latest_price_date(bars), "last_date")
    return P.split_adjusted_lots(ledger_reports.build(spark, root).lots, bars, today)


def trade_timing(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """How far prices moved each portfolio's way in the ``days`` trading days after its trades."""
    first = scalar(feeds(spark, root).trade_log.agg(F.to_date(F.min("action_date")).alias("day")), "day")
    return P.trade_timing(ledger_reports.build(spark, root).lots, account_reports.adjusted_prices(spark, root), days, first)


# Reference SQL (DuckDB, raw feeds as views under their own names).

SPLIT_ADJUSTED_LOTS_SQL = ledger_reports.LEDGER_CTE_SQL + "," + account_reports.ADJUSTED_CTE_SQL + """,
steps AS (
  SELECT l.lot_id, b.bar_date, b.dividends,
         100 * product(b.split) OVER (PARTITION BY l.lot_id ORDER BY b.bar_date) AS shares
  FROM lots l JOIN clean b ON b.symbol = l.symbol AND b.bar_date > CAST(l.transaction_date AS DATE)
    AND (l.sell_date IS NULL OR b.bar_date <= CAST(l.sell_date AS DATE))
  WHERE b.split <> 1 OR b.dividends > 0),
ends AS (
  SELECT lot_id, max_by(shares, bar_date) AS shares, sum(greatest(dividends, 0) * shares) AS paid FROM steps GROUP BY lot_id),
valued AS (
  SELECT l.lot_id, l.portfolio_id, l.cust_id, l.symbol, l.sell_transaction_id IS NULL AS is_open,
         coalesce(e.shares, 100) AS shares, CAST(l.cost * 100 AS DECIMAL(18,2)) AS cost,
         CAST(round(coalesce(e.paid, 0), 2) AS DECIMAL(18,2)) AS dividends,
         CAST(round(coalesce(e.shares, 100) * CASE WHEN l.sell_transaction_id IS NULL THEN c.close_price
                                                   ELSE CAST(l.sale_price AS DOUBLE) END, 2) AS DECIMAL(18,2)) AS value
  FROM lots l LEFT JOIN ends e USING (lot_id)
  LEFT JOIN clean c ON c.symbol = l.symbol AND c.bar_date = (SELECT max(bar_date) FROM price_bars))
SELECT *, CAST(value + dividends - cost AS DECIMAL(18,2)) AS gain FROM valued"""

TRADE_TIMING_SQL = ledger_reports.LEDGER_CTE_SQL + "," + account_reports.ADJUSTED_CTE_SQL + """,
executed AS (
  SELECT portfolio_id, cust_id, symbol, 1 AS side, CAST(transaction_date AS DATE) AS trade_date FROM lots UNION ALL
  SELECT portfolio_id, cust_id, symbol, -1, CAST(sell_date AS DATE) FROM lots WHERE sell_transaction_id IS NOT NULL),
ahead AS (
  SELECT symbol, bar_date, product(growth) OVER w AS growth, count(*) OVER w AS n
  FROM adjusted WHERE growth IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
judged AS (
  SELECT t.portfolio_id, t.cust_id, round(t.side * (a.growth - 1), 6) AS move
  FROM executed t ASOF JOIN ahead a ON a.symbol = t.symbol AND t.trade_date < a.bar_date
  WHERE a.n = 5)
SELECT portfolio_id, cust_id, count(*) AS trades, count(*) FILTER (WHERE move >= 0.1) AS well_timed, avg(move) AS mean_move,
       CASE WHEN min(move) < max(move) THEN avg(move) * sqrt(count(*)) / stddev_samp(move) END AS score
FROM judged GROUP BY portfolio_id, cust_id"""
