"""Each job equals its reference SQL, run by DuckDB over the same raw feeds."""

import pytest

from lotwise.plans import ledger_reports as LR
from lotwise.plans import market as M
from lotwise.plans import ratings as RT
from tests.compare import duck, rows_equal
from tests.conftest import RAW, data_dir

CASES = {
    "open_lots": (LR.open_lots, LR.OPEN_LOTS_SQL),
    "closed_lots": (LR.closed_lots, LR.CLOSED_LOTS_SQL),
    "classify_sells": (LR.classify_sells, LR.CLASSIFIED_SELLS_SQL),
    "ignored_sells": (LR.ignored_sells, LR.IGNORED_SELLS_SQL),
    "buy_lots": (LR.buy_lots, LR.BUY_LOTS_SQL),
    "holdings": (LR.holdings, LR.HOLDINGS_SQL),
    "next_lot_to_sell": (LR.next_lot_to_sell, LR.NEXT_LOT_TO_SELL_SQL),
    "open_lot_counts": (LR.open_lot_counts, LR.OPEN_LOT_COUNTS_SQL),
    "realized_gains": (LR.realized_gains, LR.REALIZED_GAINS_SQL),
    "portfolio_realized_pnl": (LR.portfolio_realized_pnl, LR.PORTFOLIO_REALIZED_PNL_SQL),
    "route_transactions": (LR.route_transactions, LR.ROUTED_TRADES_SQL),
    "late_trades": (LR.late_trades, LR.LATE_TRADES_SQL),
    "weekly_trade_activity": (LR.weekly_trade_activity, LR.WEEKLY_TRADE_ACTIVITY_SQL),
    "daily_returns": (M.daily_returns, M.DAILY_RETURNS_SQL),
    "latest_price_date": (M.latest_price_date, M.LATEST_PRICE_DATE_SQL),
    "latest_prices": (M.latest_prices, M.LATEST_PRICES_SQL),
    "lot_values": (M.lot_values, M.LOT_VALUES_SQL),
    "portfolio_balance_fact": (M.portfolio_balance_fact, M.PORTFOLIO_BALANCE_SQL),
    "unrealized_gains": (M.unrealized_gains, M.UNREALIZED_GAINS_SQL),
    "top_portfolios_by_balance": (M.top_portfolios_by_balance, M.TOP_PORTFOLIOS_SQL),
    "unpriced_holdings": (M.unpriced_holdings, M.UNPRICED_HOLDINGS_SQL),
    "customer_position_summary": (M.customer_position_summary, M.CUSTOMER_POSITION_SUMMARY_SQL),
    "symbol_exposure": (M.symbol_exposure, M.SYMBOL_EXPOSURE_SQL),
    "watchlist_fact": (M.watchlist_fact, M.WATCHLIST_FACT_SQL),
    "watchlist_summary": (M.watchlist_summary, M.WATCHLIST_SUMMARY_SQL),
    "portfolio_value_history": (M.portfolio_value_history, M.PORTFOLIO_VALUE_HISTORY_SQL),
    "portfolio_value_by_day": (M.portfolio_value_by_day, M.PORTFOLIO_VALUE_BY_DAY_SQL),
    "late_price_bars": (M.late_price_bars, M.LATE_PRICE_BARS_SQL),
    "rating_scores": (RT.rating_scores, RT.RATING_SCORES_SQL),
    "latest_rating_period": (RT.latest_rating_period, RT.LATEST_RATING_PERIOD_SQL),
    "latest_recommendations": (RT.latest_recommendations, RT.LATEST_RECOMMENDATIONS_SQL),
    "recommendation_fact": (RT.recommendation_fact, RT.RECOMMENDATION_FACT_SQL),
    "portfolio_avg_rating": (RT.portfolio_avg_rating, RT.PORTFOLIO_AVG_RATING_SQL),
    "rating_trend": (RT.rating_trend, RT.RATING_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = job(spark, root).collect()
    ok, why = rows_equal(got, duck(root, sql, RAW))
    assert ok, f"{name} on {folder}: {why}"
