"""Jobs over analyst ratings: scores, latest periods, the consensus snapshot and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import ratings as R
from lotwise.operators.ledger import listed_symbols
from lotwise.plans.ledger_reports import LEDGER_CTE_SQL, build
from lotwise.sources.raw import feeds


def _rated(spark: SparkSession, root: str) -> DataFrame:
    f = feeds(spark, root)
    return R.listed_ratings(f.analyst_ratings, listed_symbols(f.stock_info))


def rating_scores(spark: SparkSession, root: str) -> DataFrame:
    """Vote total and weighted mean rating of every rating row."""
    return R.rating_scores(feeds(spark, root).analyst_ratings)


def latest_rating_period(spark: SparkSession, root: str) -> DataFrame:
    """The most recent rating period of each listed symbol."""
    return R.latest_rating_period(_rated(spark, root))


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each listed symbol's rating rows for its most recent period."""
    return R.latest_recommendations(_rated(spark, root))


def recommendation_fact(spark: SparkSession, root: str) -> DataFrame:
    """Consensus snapshot: every open lot with its symbol's latest vote count and mean."""
    lots = build(spark, root).lots.where(F.col("sell_transaction_id").isNull())
    return R.recommendation_facts(lots, R.latest_recommendations(_rated(spark, root)))


def portfolio_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean analyst rating of each portfolio's holdings."""
    return R.portfolio_avg_rating(recommendation_fact(spark, root))


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Pooled consensus per listed symbol and month with its change from the month before."""
    return R.rating_trend(_rated(spark, root))


# Reference SQL (DuckDB, raw feeds as views under their own names).

_NUM_SQL = "(strong_buy + buy + hold + sell + strong_sell)"
_AVG_SQL = (f"CASE WHEN {_NUM_SQL} = 0 THEN -1.0 "
            f"ELSE (5 * strong_buy + 4 * buy + 3 * hold + 2 * sell + strong_sell) / CAST({_NUM_SQL} AS DOUBLE) END")
_PERIOD_KEY_SQL = "CAST(strftime(try_strptime(period, '%Y-%m-%d'), '%Y%m%d') AS INTEGER)"

RATING_SCORES_SQL = f"""
SELECT upper(trim(symbol)) AS symbol, period, {_PERIOD_KEY_SQL} AS date_key,
       CAST({_NUM_SQL} AS INTEGER) AS num_ratings, {_AVG_SQL} AS avg_rating
FROM analyst_ratings"""

_RATED_CTE_SQL = """
rated AS (
  SELECT upper(trim(symbol)) AS symbol, period, strong_buy, buy, hold, sell, strong_sell
  FROM analyst_ratings
  WHERE period IS NOT NULL
    AND upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM stock_info WHERE symbol IS NOT NULL)),
latest_period AS (SELECT symbol, max(period) AS period FROM rated GROUP BY symbol),
latest AS (SELECT r.* FROM rated r JOIN latest_period USING (symbol, period))
"""

LATEST_RATING_PERIOD_SQL = "WITH " + _RATED_CTE_SQL + "SELECT symbol, period FROM latest_period"

LATEST_RECOMMENDATIONS_SQL = "WITH " + _RATED_CTE_SQL + """
SELECT symbol, period, strong_buy, buy, hold, sell, strong_sell FROM latest"""

_RECOMMENDATION_FACT_CTE_SQL = LEDGER_CTE_SQL + "," + _RATED_CTE_SQL + f""",
rf AS (
  SELECT l.portfolio_id, l.cust_id, {_PERIOD_KEY_SQL} AS date_key, l.symbol,
         CAST({_NUM_SQL} AS INTEGER) AS num_ratings, {_AVG_SQL} AS avg_rating
  FROM lots l JOIN latest r USING (symbol) WHERE l.sell_transaction_id IS NULL)
"""

RECOMMENDATION_FACT_SQL = _RECOMMENDATION_FACT_CTE_SQL + "SELECT * FROM rf"

PORTFOLIO_AVG_RATING_SQL = _RECOMMENDATION_FACT_CTE_SQL + """
SELECT portfolio_id, cust_id, count(*) AS fact_rows, count(*) FILTER (WHERE num_ratings > 0) AS rated_rows,
       CAST(sum(CAST(avg_rating AS DECIMAL(20,12))) FILTER (WHERE num_ratings > 0) AS DOUBLE)
         / count(avg_rating) FILTER (WHERE num_ratings > 0) AS avg_rating
FROM rf GROUP BY portfolio_id, cust_id"""

RATING_TREND_SQL = "WITH " + _RATED_CTE_SQL + """,
pooled AS (
  SELECT symbol, period, sum(strong_buy) AS sb, sum(buy) AS b, sum(hold) AS h, sum(sell) AS s,
         sum(strong_sell) AS ss
  FROM rated
  WHERE strong_buy IS NOT NULL AND buy IS NOT NULL AND hold IS NOT NULL AND sell IS NOT NULL
    AND strong_sell IS NOT NULL
  GROUP BY symbol, period),
scored AS (
  SELECT symbol, period, CAST(sb + b + h + s + ss AS BIGINT) AS num_ratings,
         CASE WHEN sb + b + h + s + ss <> 0
              THEN (5 * sb + 4 * b + 3 * h + 2 * s + ss) / CAST(sb + b + h + s + ss AS DOUBLE) END AS avg_rating
  FROM pooled)
SELECT symbol, period, num_ratings, avg_rating,
       lag(period) OVER (PARTITION BY symbol ORDER BY period) AS prev_period,
       avg_rating - lag(avg_rating) OVER (PARTITION BY symbol ORDER BY period) AS change
FROM scored"""
