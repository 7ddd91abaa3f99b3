"""Jobs for account owners and compliance: statements, returns, risk, income, turnover and surveillance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import accounts as A
from lotwise.operators import facts as X
from lotwise.operators.tasks import deal
from lotwise.plans import ledger_reports, market
from lotwise.session import scratch_root
from lotwise.sources.raw import HISTORY_BATCH, batch_ids, feeds, scalar
from lotwise.sources.warehouse import Warehouse


def _lots(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.build(spark, root).lots


def _held_at_bars(spark: SparkSession, root: str) -> DataFrame:
    """Lots held by portfolio and symbol whenever a weekly batch of bars arrives."""
    batches = batch_ids(feeds(spark, root).price_bars.where(F.col("batch_id") != HISTORY_BATCH))
    return A.lots_after(_lots(spark, root), batches)


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Comparable price history: closes adjusted for later splits, with each day's growth."""
    return A.adjusted_prices(feeds(spark, root).price_bars)


def dividend_income(spark: SparkSession, root: str) -> DataFrame:
    """Cash dividends that each portfolio earns on the lots it holds."""
    return A.dividend_income(_lots(spark, root), feeds(spark, root).price_bars)


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted growth of every portfolio per month."""
    return A.portfolio_returns(_held_at_bars(spark, root), adjusted_prices(spark, root),
                               feeds(spark, root).price_bars.count(), market.expected_facts(spark, root))


def portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each portfolio could lose in a day, from all past days' price moves."""
    prices = adjusted_prices(spark, root)
    days = scalar(prices.where(F.col("growth").isNotNull()).agg(F.countDistinct("bar_date").alias("n")), "n")
    return A.value_at_risk(market.lot_values(spark, root), prices, days, feeds(spark, root).price_bars.count())


def wash_sales(spark: SparkSession, root: str) -> DataFrame:
    """Loss-making sales whose symbol the same portfolio bought again within 30 days."""
    lots = _lots(spark, root)
    return A.wash_sales(lots, lots)


def off_market_trades(spark: SparkSession, root: str) -> DataFrame:
    """Executed trades priced outside the range in which their symbol traded that day."""
    return A.off_market_trades(_lots(spark, root), feeds(spark, root).price_bars)


def portfolio_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Buys and sells per portfolio and month against its average open lots."""
    return A.portfolio_turnover(_lots(spark, root), batch_ids(feeds(spark, root).trade_log))


def symbol_daily_holders(spark: SparkSession, root: str) -> DataFrame:
    """Open lots and holders per symbol and trading day."""
    return A.symbol_daily_holders(_held_at_bars(spark, root), feeds(spark, root).price_bars)


def stale_ratings(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Held symbols whose latest analyst period is older than ``months``."""
    f = feeds(spark, root)
    today = scalar(X.latest_price_date(f.price_bars), "last_date")
    return A.stale_ratings(ledger_reports.open_lots(spark, root), f.analyst_ratings, today, months)


def monthly_statements(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Writes every portfolio's monthly statements, kept by month; a repeated run adds nothing."""
    wh, f = Warehouse(spark, warehouse or scratch_root(spark)), feeds(spark, root)
    lots = wh.written(_lots(spark, root), "statement_lots")
    last = {b // 100: b for b in batch_ids(f.trade_log, f.price_bars) if b != HISTORY_BATCH}
    ends = list(last.values())
    closes = X.closes_as_of(f.price_bars, spark.createDataFrame([(b,) for b in ends], "batch_id long"))
    dealt = deal(lots, market.expected_facts(spark, root) // 2, *A.OWNER)
    statements = A.monthly_statements(dealt, closes, A.dividend_income(lots, f.price_bars), ends)
    return wh.written(statements, "monthly_statements", "month")


# Reference SQL (DuckDB, raw feeds as views under their own names).

_HELD_SQL = "l.buy_batch <= b.batch_id AND (l.sell_batch IS NULL OR l.sell_batch > b.batch_id)"

ADJUSTED_CTE_SQL = """
first_bars AS (
  SELECT upper(trim(symbol)) AS symbol, bar_date, batch_id, close_price, dividends, stock_splits FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), bar_date ORDER BY batch_id, line_no) = 1),
clean AS (
  SELECT symbol, bar_date, batch_id, CASE WHEN close_price > 0 AND NOT isnan(close_price) THEN close_price END AS close_price,
         CASE WHEN isnan(dividends) THEN 0 ELSE coalesce(dividends, 0) END AS dividends,
         CASE WHEN stock_splits > 0 AND NOT isnan(stock_splits) THEN stock_splits ELSE 1 END AS split
  FROM first_bars),
later AS (
  SELECT a.symbol, a.bar_date, product(s.split) AS split_factor
  FROM clean a JOIN clean s ON s.symbol = a.symbol AND s.bar_date > a.bar_date AND s.split <> 1 GROUP BY ALL),
factored AS (
  SELECT clean.*, coalesce(split_factor, 1) AS split_factor, close_price / coalesce(split_factor, 1) AS adj_close
  FROM clean LEFT JOIN later USING (symbol, bar_date)),
adjusted AS (
  SELECT d.symbol, d.bar_date, d.batch_id, d.close_price, d.split_factor, d.adj_close, p.close_price AS prev_close,
         (d.adj_close + d.dividends / d.split_factor) / p.adj_close AS growth
  FROM factored d ASOF LEFT JOIN (SELECT * FROM factored WHERE close_price IS NOT NULL) p
    ON p.symbol = d.symbol AND p.bar_date < d.bar_date)
"""

ADJUSTED_PRICES_SQL = "WITH " + ADJUSTED_CTE_SQL + "SELECT * FROM adjusted"

_INCOME_CTE_SQL = ledger_reports.LEDGER_CTE_SQL + "," + ADJUSTED_CTE_SQL + f""",
income AS (
  SELECT l.portfolio_id, l.cust_id, l.symbol, b.bar_date, b.batch_id, count(*) AS lots,
         CAST(round(count(*) * 100 * b.dividends, 2) AS DECIMAL(18,2)) AS income
  FROM lots l JOIN clean b ON b.symbol = l.symbol AND {_HELD_SQL}
  WHERE b.dividends > 0 AND b.batch_id <> {HISTORY_BATCH}
  GROUP BY l.portfolio_id, l.cust_id, l.symbol, b.bar_date, b.batch_id, b.dividends)
"""

DIVIDEND_INCOME_SQL = _INCOME_CTE_SQL + "SELECT * FROM income"

PORTFOLIO_RETURNS_SQL = _INCOME_CTE_SQL + f""",
days AS (
  SELECT l.portfolio_id, l.cust_id, b.bar_date, sum(b.growth * b.prev_close) / sum(b.prev_close) AS growth
  FROM lots l JOIN adjusted b ON b.symbol = l.symbol AND {_HELD_SQL}
  WHERE b.growth IS NOT NULL AND b.batch_id <> {HISTORY_BATCH} GROUP BY ALL)
SELECT portfolio_id, cust_id, CAST(strftime(bar_date, '%Y%m') AS INTEGER) AS month, count(*) AS days,
       product(growth) AS growth
FROM days GROUP BY ALL"""

PORTFOLIO_VALUE_AT_RISK_SQL = _INCOME_CTE_SQL + f""",
lot_values AS ({market.LOT_VALUES_SQL}),
scenarios AS (SELECT DISTINCT bar_date FROM adjusted WHERE growth IS NOT NULL),
results AS (
  SELECT v.portfolio_id, v.cust_id, s.bar_date, sum(coalesce(v.value * (a.growth - 1), 0)) AS result
  FROM lot_values v CROSS JOIN scenarios s LEFT JOIN adjusted a ON a.symbol = v.symbol AND a.bar_date = s.bar_date
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY result) AS place,
         (SELECT count(*) FROM scenarios) AS n FROM results)
SELECT portfolio_id, cust_id, n AS scenarios, CAST(round(-max(result), 2) AS DECIMAL(18,2)) AS var_95,
       CAST(round(-avg(result), 2) AS DECIMAL(18,2)) AS expected_shortfall
FROM ranked WHERE place <= ceil(n / 20) GROUP BY portfolio_id, cust_id, n"""

WASH_SALES_SQL = ledger_reports.LEDGER_CTE_SQL + """
SELECT s.lot_id, s.portfolio_id, s.cust_id, s.symbol, s.sell_date,
       CAST((s.cost - s.sale_price) * 100 AS DECIMAL(18,2)) AS loss, count(*) AS replacements, min(r.lot_id) AS replacement_lot_id
FROM lots s JOIN lots r ON r.portfolio_id = s.portfolio_id AND r.symbol = s.symbol AND r.lot_id > s.lot_id
  AND abs(date_diff('day', CAST(r.transaction_date AS DATE), CAST(s.sell_date AS DATE))) <= 30
WHERE s.sale_price < s.cost GROUP BY ALL"""

OFF_MARKET_TRADES_SQL = ledger_reports.LEDGER_CTE_SQL + """,
executed AS (
  SELECT lot_id AS transaction_id, portfolio_id, symbol, 'buy' AS action, CAST(transaction_date AS DATE) AS trade_date, cost AS price
  FROM lots UNION ALL
  SELECT sell_transaction_id, portfolio_id, symbol, 'sell', CAST(sell_date AS DATE), sale_price
  FROM lots WHERE sell_transaction_id IS NOT NULL),
ranges AS (
  SELECT upper(trim(symbol)) AS symbol, bar_date AS trade_date,
         CAST(round(min(low_price) FILTER (WHERE NOT isnan(low_price)), 2) AS DECIMAL(12,2)) AS low_price,
         CAST(round(max(high_price) FILTER (WHERE NOT isnan(high_price)), 2) AS DECIMAL(12,2)) AS high_price
  FROM price_bars GROUP BY ALL)
SELECT transaction_id, portfolio_id, symbol, action, trade_date, price, low_price, high_price,
       CAST(price - CASE WHEN price < low_price THEN low_price ELSE high_price END AS DECIMAL(12,2)) AS deviation
FROM executed JOIN ranges USING (symbol, trade_date)
WHERE low_price IS NOT NULL AND high_price IS NOT NULL AND (price < low_price OR price > high_price)"""

PORTFOLIO_TURNOVER_SQL = ledger_reports.LEDGER_CTE_SQL + f""",
weeks AS (SELECT DISTINCT batch_id FROM trade_log),
sizes AS (SELECT batch_id // 100 AS month, count(*) AS n FROM weeks GROUP BY ALL),
events AS (
  SELECT l.portfolio_id, l.cust_id, b.batch_id // 100 AS month, 0 AS buys, 0 AS sells, 1 AS held
  FROM lots l JOIN weeks b ON {_HELD_SQL} UNION ALL
  SELECT portfolio_id, cust_id, buy_batch // 100, 1, 0, 0 FROM lots UNION ALL
  SELECT portfolio_id, cust_id, sell_batch // 100, 0, 1, 0 FROM lots WHERE sell_batch IS NOT NULL)
SELECT portfolio_id, cust_id, CAST(month AS INTEGER) AS month, CAST(sum(buys) AS BIGINT) AS buys,
       CAST(sum(sells) AS BIGINT) AS sells, sum(held) / n AS avg_open_lots,
       CASE WHEN sum(held) > 0 THEN (sum(buys) + sum(sells)) / (sum(held) / n) END AS turnover
FROM events JOIN sizes USING (month) GROUP BY portfolio_id, cust_id, month, n"""

SYMBOL_DAILY_HOLDERS_SQL = ledger_reports.LEDGER_CTE_SQL + f""",
met AS (
  SELECT l.symbol, CAST(strftime(b.bar_date, '%Y%m%d') AS INTEGER) AS date_key, b.batch_id,
         count(DISTINCT l.lot_id) AS open_lots, count(DISTINCT l.portfolio_id) AS holders
  FROM lots l JOIN price_bars b ON upper(trim(b.symbol)) = l.symbol AND {_HELD_SQL}
  WHERE b.batch_id <> {HISTORY_BATCH} GROUP BY ALL)
SELECT symbol, date_key, open_lots, holders FROM met
QUALIFY row_number() OVER (PARTITION BY symbol, date_key ORDER BY batch_id) = 1"""

STALE_RATINGS_SQL = ledger_reports.LEDGER_CTE_SQL + """,
latest AS (
  SELECT upper(trim(symbol)) AS symbol, max(period) AS period FROM analyst_ratings
  WHERE try_strptime(period, '%Y-%m-%d') IS NOT NULL GROUP BY 1),
aged AS (
  SELECT symbol, period, date_diff('month', CAST(period AS DATE), (SELECT max(bar_date) FROM price_bars)) AS months_old FROM latest)
SELECT symbol, period AS latest_period, CAST(months_old AS INTEGER) AS months_old, count(*) AS open_lots
FROM lots JOIN aged USING (symbol) WHERE sell_transaction_id IS NULL AND months_old > 3 GROUP BY ALL"""

MONTHLY_STATEMENTS_SQL = _INCOME_CTE_SQL + f""",
ends AS (
  SELECT CAST(batch_id // 100 AS INTEGER) AS month, max(batch_id) AS batch_id
  FROM (SELECT batch_id FROM trade_log UNION SELECT batch_id FROM price_bars) WHERE batch_id <> {HISTORY_BATCH} GROUP BY 1),
closes AS (
  SELECT e.month, upper(trim(p.symbol)) AS symbol, sum(p.close_price * 100) AS value
  FROM ends e JOIN price_bars p ON p.batch_id <= e.batch_id
  WHERE p.bar_date = (SELECT max(bar_date) FROM price_bars q WHERE q.batch_id <= e.batch_id) GROUP BY ALL),
closing AS (
  SELECT l.portfolio_id, b.month, coalesce(CAST(round(sum(c.value), 2) AS DECIMAL(18,2)), 0) AS value,
         count(*) FILTER (WHERE c.value IS NULL) AS unpriced
  FROM lots l JOIN ends b ON {_HELD_SQL} LEFT JOIN closes c ON c.month = b.month AND c.symbol = l.symbol GROUP BY ALL),
bought AS (SELECT portfolio_id, buy_batch // 100 AS month, sum(cost * 100) AS amount FROM lots GROUP BY ALL),
sold AS (SELECT portfolio_id, sell_batch // 100 AS month, sum(sale_price * 100) AS amount FROM lots GROUP BY ALL),
paid AS (SELECT portfolio_id, batch_id // 100 AS month, sum(income) AS amount FROM income GROUP BY ALL),
accounts AS (SELECT portfolio_id, cust_id, min(buy_batch) // 100 AS since FROM lots GROUP BY ALL),
parts AS (
  SELECT a.portfolio_id, a.cust_id, e.month, coalesce(c.value, 0) AS closing_value, coalesce(c.unpriced, 0) AS unpriced_lots,
         coalesce(b.amount, 0) AS purchases, coalesce(s.amount, 0) AS proceeds, coalesce(p.amount, 0) AS dividends
  FROM accounts a JOIN ends e ON e.month >= a.since
  LEFT JOIN closing c ON c.portfolio_id = a.portfolio_id AND c.month = e.month
  LEFT JOIN bought b ON b.portfolio_id = a.portfolio_id AND b.month = e.month
  LEFT JOIN sold s ON s.portfolio_id = a.portfolio_id AND s.month = e.month
  LEFT JOIN paid p ON p.portfolio_id = a.portfolio_id AND p.month = e.month),
opened AS (
  SELECT *, coalesce(lag(closing_value) OVER (PARTITION BY portfolio_id ORDER BY month), 0) AS opening_value FROM parts)
SELECT portfolio_id, cust_id, month, CAST(opening_value AS DECIMAL(18,2)), CAST(purchases AS DECIMAL(18,2)),
       CAST(proceeds AS DECIMAL(18,2)), CAST(dividends AS DECIMAL(18,2)), CAST(closing_value AS DECIMAL(18,2)),
       CAST(closing_value + proceeds + dividends - opening_value - purchases AS DECIMAL(18,2)), unpriced_lots
FROM opened"""
