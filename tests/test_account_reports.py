"""Account reports equal their reference SQL, and statements add up and can be written again."""

from datetime import date

import pytest

from lotwise.operators import accounts as A
from lotwise.plans import account_reports as R
from tests.compare import duck, rows_equal
from tests.conftest import RAW, data_dir

CASES = {
    "adjusted_prices": (R.adjusted_prices, R.ADJUSTED_PRICES_SQL),
    "dividend_income": (R.dividend_income, R.DIVIDEND_INCOME_SQL),
    "portfolio_returns": (R.portfolio_returns, R.PORTFOLIO_RETURNS_SQL),
    "portfolio_value_at_risk": (R.portfolio_value_at_risk, R.PORTFOLIO_VALUE_AT_RISK_SQL),
    "wash_sales": (R.wash_sales, R.WASH_SALES_SQL),
    "off_market_trades": (R.off_market_trades, R.OFF_MARKET_TRADES_SQL),
    "portfolio_turnover": (R.portfolio_turnover, R.PORTFOLIO_TURNOVER_SQL),
    "symbol_daily_holders": (R.symbol_daily_holders, R.SYMBOL_DAILY_HOLDERS_SQL),
    "stale_ratings": (R.stale_ratings, R.STALE_RATINGS_SQL),
    "monthly_statements": (R.monthly_statements, R.MONTHLY_STATEMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    ok, why = rows_equal(job(spark, root).collect(), duck(root, sql, RAW))
    assert ok, f"{name} on {folder}: {why}"


def test_statements_written_twice_are_the_same(spark, tmp_path):
    root, warehouse = data_dir("sf0.001"), str(tmp_path)
    first = R.monthly_statements(spark, root, warehouse).collect()
    assert sorted(R.monthly_statements(spark, root, warehouse).collect()) == sorted(first)


def test_a_split_alone_is_no_growth(spark):
    bars = spark.createDataFrame(
        [(1, 0, "AA", date(2024, 1, 2), 90.0, 0.0, 0.0), (1, 1, "aa ", date(2024, 1, 3), 30.0, 0.0, 3.0),
         (1, 2, "AA", date(2024, 1, 4), None, 1.0, None), (1, 3, "AA", date(2024, 1, 5), 30.0, 3.0, float("nan")),
         (2, 0, "AA", date(2024, 1, 5), 99.0, 3.0, 0.0)],
        "batch_id long, line_no long, symbol string, bar_date date, close_price double, dividends double, stock_splits double")
    rows = A.adjusted_prices(bars).orderBy("bar_date").collect()
    assert [(r.split_factor, r.prev_close, r.growth) for r in rows] == [
        (3.0, None, None), (1.0, 90.0, 1.0), (1.0, 30.0, None), (1.0, 30.0, 1.1)]
