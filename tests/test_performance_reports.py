"""Lot results and trade timing equal their reference SQL and examples worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lotwise.operators import performance as P
from lotwise.plans import performance_reports as R
from tests.compare import duck
from tests.conftest import RAW, data_dir

CASES = {
    "split_adjusted_lots": (R.split_adjusted_lots, R.SPLIT_ADJUSTED_LOTS_SQL),
    "trade_timing": (R.trade_timing, R.TRADE_TIMING_SQL),
}
LOTS = ("lot_id long, portfolio_id long, cust_id long, symbol string, cost decimal(12,2), transaction_date timestamp_ntz, "
        "sale_price decimal(12,2), sell_date timestamp_ntz, sell_transaction_id long")
BARS = "batch_id long, line_no long, symbol string, bar_date date, close_price double, dividends double, stock_splits double"
NAN = float("nan")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    found, expected = (sorted(map(tuple, rows)) for rows in (job(spark, root).collect(), duck(root, sql, RAW)))
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert [pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v for v in a] == list(b)


def test_splits_and_dividends_reach_only_the_days_a_lot_is_held(spark):
    day = lambda d, hour=0: datetime(2024, 1, d, hour)
    bars = spark.createDataFrame(
        [(1, 0, "AA", date(2024, 1, 2), 10.0, 5.0, 7.0),  # the day of the buy: too early
         (1, 1, "aa ", date(2024, 1, 3), 5.0, 0.5, 2.0), (2, 0, "AA", date(2024, 1, 3), 5.0, 9.0, 9.0),  # delivered again
         (1, 2, "AA", date(2024, 1, 4), 5.0, NAN, 1.5), (1, 3, "AA", date(2024, 1, 5), 4.0, 1.0, -3.0),
         (1, 4, "BB", date(2024, 1, 5), 0.0, None, None)], BARS)
    lots = spark.createDataFrame(
        [(1, 1, 9, "AA", Decimal(10), day(2, 15), None, None, None), (2, 1, 9, "AA", Decimal(10), day(2), Decimal(6), day(4, 9), 8),
         (3, 1, 9, "BB", Decimal(10), day(2), None, None, None), (4, 1, 9, "CC", Decimal(10), day(2), Decimal(12), day(1), 9)], LOTS)
    rows = P.split_adjusted_lots(lots, bars, date(2024, 1, 5)).orderBy("lot_id").collect()
    assert [(r.is_open, r.shares, r.dividends, r.value, r.gain) for r in rows] == [
        (True, 300.0, 400, 1200, 600), (False, 300.0, 100, 1800, 900), (True, 100.0, 0, None, None), (False, 100.0, 0, 1200, 200)]


def test_moves_after_trades(spark):
    growths = [(2, None), (3, 1.1), (5, None), (6, 1.2), (9, 0.5), (10, 2.0)]
    prices = spark.createDataFrame([("AA", date(2024, 1, d), g) for d, g in growths], "symbol string, bar_date date, growth double")
    at = lambda d: datetime(2024, 1, d, 12)
    lots = spark.createDataFrame(
        [(1, 1, 9, "AA", Decimal(1), at(1), Decimal(1), at(3), 5),  # 1.1 * 1.2 for the buy, 1.2 * 0.5 for the sell
         (2, 2, 8, "AA", Decimal(1), at(8), None, None, None),  # 0.5 * 2.0
         (3, 3, 7, "AA", Decimal(1), at(9), None, None, None)], LOTS)  # one day of growth is left: not judged
    rows = {r.portfolio_id: r for r in P.trade_timing(lots, prices, 2, date(2024, 1, 1)).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].trades, rows[1].well_timed, round(rows[1].mean_move, 6), round(rows[1].score, 6)) == (2, 2, 0.36, 9.0)
    assert (rows[2].trades, rows[2].well_timed, rows[2].mean_move, rows[2].score) == (1, 0, 0.0, None)
