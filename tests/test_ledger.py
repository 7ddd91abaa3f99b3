"""The window ledger against a plain first-in first-out queue, on made-up trade logs."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators import ledger as L
from tests.fakes import TRADE_SCHEMA, queue_model, random_log


def _feeds(spark, rows, customers, symbols=("AAA", "BBB")):
    log = spark.createDataFrame(rows, TRADE_SCHEMA)
    stocks = spark.createDataFrame([(s, None) for s in symbols], "symbol string, description string")
    cust = spark.createDataFrame([(c,) for c in range(1, customers + 1)], "cust_id bigint")
    ports = spark.createDataFrame([(c + 500, c) for c in range(1, customers + 1)], "portfolio_id bigint, cust_id bigint")
    return log, stocks, cust, ports


@pytest.mark.parametrize("chunk_ids", [L.CHUNK_IDS, 9, 1])
def test_ledger_matches_queue(spark, chunk_ids):
    customers = 120
    rows = random_log(7, customers)
    rows += rows[::17]  # redelivered copies
    log, stocks, cust, ports = _feeds(spark, rows, customers)
    led = L.build_ledger(log, stocks, cust, ports, chunk_ids=chunk_ids)
    lots = led.lots.collect()
    sells = led.trades.where(~F.col("is_buy")).collect()
    opened, closed, held = queue_model(rows)
    assert {r.lot_id for r in lots if r.sell_transaction_id is None} == opened
    assert {r.lot_id: r.sell_transaction_id for r in lots if r.sell_transaction_id is not None} == closed
    assert {r.transaction_id: r.lots_held for r in sells} == held
    assert all(r.is_effective == (r.lots_held >= 1) for r in sells)
    assert all(r.portfolio_id == r.cust_id + 500 for r in lots)


def test_busy_customer_with_clustered_ids_matches_queue(spark):
    """One customer trades one symbol 3,000 times; most ids lie close together, a few far away."""
    rows = [(t if i < 2900 else t + (i << 32), b, c, s, a, p, d)
            for i, (t, b, c, s, a, p, d) in enumerate(random_log(3, 1, ("AAA",), (3000, 3000)))]
    log, stocks, cust, ports = _feeds(spark, rows, 1)
    opened, closed, _ = queue_model(rows)
    lots = L.build_ledger(log, stocks, cust, ports, chunk_ids=500).lots.collect()
    assert {r.lot_id: r.sell_transaction_id for r in lots} == closed | dict.fromkeys(opened)


def test_trades_are_shuffled_once(spark):
    """Scanning and pairing the trades of customers who are not busy needs one shuffle."""
    log, stocks, _, _ = _feeds(spark, random_log(5, 10), 10)
    lots = L.pair_lots(L.classify(L.acting_trades(log, stocks)))
    plan = lots._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cust_id") == 1


def test_sell_buy_buy_sell_closes_first_buy(spark):
    rows = [(1, 20240101, 1, "AAA", "sell", 9, None), (2, 20240101, 1, "AAA", "buy", 10, None),
            (3, 20240101, 1, "AAA", "buy", 11, None), (4, 20240101, 1, "AAA", "sell", 12, None)]
    rows = [(t, b, c, s, a, Decimal(p), datetime(2024, 1, 2)) for t, b, c, s, a, p, _ in rows]
    log, stocks, cust, ports = _feeds(spark, rows, 1)
    lots = {r.lot_id: r.sell_transaction_id for r in L.build_ledger(log, stocks, cust, ports).lots.collect()}
    assert lots == {2: 4, 3: None}


def test_unplaceable_trades_are_set_aside(spark):
    """Made-up edge rows: unknown customer, two portfolios, 8-character symbol, NULL price."""
    d = datetime(2024, 1, 2)
    rows = [(1, 20240101, 1, "AAA", "buy", Decimal(1), d),     # fine
            (2, 20240101, 2, "AAA", "buy", Decimal(1), d),     # customer 2 owns two portfolios
            (3, 20240101, 9, "AAA", "buy", Decimal(1), d),     # unknown customer
            (4, 20240101, 1, "ABCDEFGH", "buy", Decimal(1), d),  # symbol too long
            (5, 20240101, 1, "AAA", "buy", None, d),           # missing price
            (6, 20240101, 1, "ZZZ", "buy", Decimal(1), d)]     # unlisted
    log, stocks, cust, _ = _feeds(spark, rows, 3, symbols=("AAA", "ABCDEFGH"))
    ports = spark.createDataFrame([(501, 1), (502, 2), (503, 2)], "portfolio_id bigint, cust_id bigint")
    lots = L.build_ledger(log, stocks, cust, ports).lots.collect()
    assert [r.lot_id for r in lots] == [1]


@pytest.mark.parametrize("split", [[20240101], [20240101, 20240108, 20240115], [20240108]])
def test_batch_by_batch_equals_full_replay(spark, split):
    customers = 60
    rows = random_log(11, customers)
    log, stocks, cust, ports = _feeds(spark, rows, customers)
    owners = L.single_portfolios(cust, ports)
    held = None
    closed = {}
    bounds = split + [10 ** 9]
    lo = 0
    for hi in bounds:
        part = log.where((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
        fresh = L.acting_trades(part, stocks)
        prev = held if held is not None else spark.createDataFrame(
            [], "lot_id bigint, cust_id bigint, symbol string, cost decimal(12,2), "
                "transaction_date timestamp_ntz, buy_batch bigint")
        lots = L.apply_to_holdings(prev, fresh).join(owners, "cust_id").collect()
        closed.update({r.lot_id: r.sell_transaction_id for r in lots if r.sell_transaction_id is not None})
        open_rows = [(r.lot_id, r.cust_id, r.symbol, r.cost, r.transaction_date, r.buy_batch)
                     for r in lots if r.sell_transaction_id is None]
        held = spark.createDataFrame(open_rows, "lot_id bigint, cust_id bigint, symbol string, "
                                                "cost decimal(12,2), transaction_date timestamp_ntz, buy_batch bigint")
        lo = hi
    opened, closed_model, _ = queue_model(rows)
    assert {r.lot_id for r in held.collect()} == opened
    assert closed == closed_model
