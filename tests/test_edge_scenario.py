"""A small hand-worked scenario that the generated feeds do not cover.

All customers, symbols, trades, bars and ratings here are made up for the test.
"""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from lotwise.plans import ledger_reports as LR
from lotwise.plans import market as M
from lotwise.plans import ratings as RT

B1, B2 = 20240102, 20240103


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    t1, t2 = datetime(2024, 1, 2, 10), datetime(2024, 1, 3, 10)
    feeds = {
        "stock_info": ([("AAA", "Alpha"), ("BBB", None), ("CCC", "Gamma")], "symbol string, description string"),
        "customer_info": ([(c, f"F{c}", f"L{c}", None, None, None, 1, "Main St", "Town", "ST", "01234")
                           for c in (1, 2, 3)],
                          "cust_id bigint, first_name string, last_name string, phone string, address1 string, "
                          "address2 string, street_num int, street_name string, city string, state string, zip string"),
        "customer_portfolio": ([(101, 1), (102, 2), (103, 3)], "portfolio_id bigint, cust_id bigint"),
        "watchlist": ([(1, "AAA"), (2, "aaa "), (3, "CCC")], "watchlist_id bigint, symbol string"),
        "trade_log": ([(1, B1, 1, "AAA", "sell", Decimal("9.00"), t1), (2, B1, 1, "AAA", "buy", Decimal("10.00"), t1),
                       (3, B1, 1, "AAA", "buy", Decimal("11.00"), t1), (4, B1, 2, "BBB", "BUY", Decimal("20.00"), t1),
                       (5, B1, 3, "CCC", "none", Decimal("5.00"), t1), (6, B2, 1, "AAA", "sell", Decimal("13.00"), t2),
                       (7, B2, 3, "CCC", "buy", Decimal("8.00"), t2), (8, B2, 3, "CCC", "sell", Decimal("9.00"), t2),
                       (9, B2, 3, "CCC", "sell", Decimal("9.00"), t2)],
                      "txn_id bigint, batch_id bigint, cust_id bigint, symbol string, action string, "
                      "price decimal(10,2), action_date timestamp"),
        "price_bars": ([(B1, 0, "AAA", date(2024, 1, 2), 10.0, 12.0, 10.0, 12.0, 100, 0.0, 0.0),
                        (B1, 1, "BBB", date(2024, 1, 2), 20.0, 20.0, 19.0, 19.0, 100, 0.0, 0.0),
                        (B1, 2, "CCC", date(2024, 1, 2), 0.0, 5.0, 0.0, 5.0, 100, 0.0, 0.0),
                        (B2, 0, "AAA", date(2024, 1, 3), 16.0, 16.0, 14.0, 14.0, 100, 0.0, 0.0),
                        (B2, 1, "CCC", date(2024, 1, 3), 8.0, 9.0, 8.0, 9.0, 100, 0.0, 0.0)],
                       "batch_id bigint, line_no bigint, symbol string, bar_date date, open_price double, "
                       "high_price double, low_price double, close_price double, volume bigint, dividends double, "
                       "stock_splits double"),
        "analyst_ratings": ([("AAA", "2023-12-01", 9, 0, 0, 0, 0), ("AAA", "2024-01-01", 1, 1, 0, 0, 1),
                             ("BBB", "2023-12-01", 0, 0, 0, 0, 0)],
                            "symbol string, period string, strong_buy int, buy int, hold int, sell int, "
                            "strong_sell int"),
    }
    for name, (rows, schema) in feeds.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_lots(spark, root):
    closed = {(r.lot_id, r.sell_transaction_id) for r in LR.closed_lots(spark, root).collect()}
    assert closed == {(2, 6), (7, 8)}
    assert sorted(r.lot_id for r in LR.open_lots(spark, root).collect()) == [3, 4]
    assert sorted(r.transaction_id for r in LR.ignored_sells(spark, root).collect()) == [1, 9]


def test_value_facts(spark, root):
    rows = sorted((r.batch_id, r.symbol, r.portfolio_id, r.daily_return)
                  for r in M.portfolio_value_history(spark, root).collect())
    assert rows == [(B1, "AAA", 101, Decimal("0.20")), (B1, "AAA", 101, Decimal("0.20")),
                    (B1, "BBB", 102, Decimal("-0.05")), (B2, "AAA", 101, Decimal("-0.13"))]


def test_watchlist_facts(spark, root):
    rows = sorted((r.batch_id, r.symbol, r.daily_return) for r in M.watchlist_fact(spark, root).collect())
    assert rows == [(B1, "AAA", Decimal("0.20")), (B1, "CCC", None), (B2, "AAA", Decimal("-0.13")),
                    (B2, "CCC", Decimal("0.13"))]


def test_balances(spark, root):
    assert [tuple(r) for r in M.portfolio_balance_fact(spark, root).collect()] == [(101, 1, Decimal("1400.00"))]
    hist = sorted(tuple(r) for r in M.portfolio_balance_history(spark, root).collect())
    assert hist == [(B1, 101, 1, Decimal("2400.00")), (B1, 102, 2, Decimal("1900.00")),
                    (B2, 101, 1, Decimal("1400.00"))]
    unpriced = [(r.lot_id, r.last_bar_date) for r in M.unpriced_holdings(spark, root).collect()]
    assert unpriced == [(4, date(2024, 1, 2))]


def test_rating_facts(spark, root):
    rows = sorted((r.portfolio_id, r.cust_id, r.date_key, r.symbol, r.num_ratings, round(r.avg_rating, 4))
                  for r in RT.recommendation_fact(spark, root).collect())
    assert rows == [(101, 1, 20240101, "AAA", 3, 3.3333), (102, 2, 20231201, "BBB", 0, -1.0)]
