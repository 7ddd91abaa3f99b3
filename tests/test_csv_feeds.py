"""The original CSV layouts read into the raw-feed tables; all rows are made up for the test."""

import os
import tempfile

from lotwise.operators import ledger as L
from lotwise.sources import csv_feeds as C


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", "\r\n"))
    return path


def test_csv_round_trip_and_ledger(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    customers = _write(d, "customers.csv",
                       ',first,last,phone,address1,address2,streetNum,streetName,city,state,zip\n'
                       '0,Ann,Lee,555-0100,"1 Elm St","Town, ST 01234",1,Elm St,Town,ST,01234\n'
                       '1,Bo,Kim,(555)010-0101,"2 Oak St","City, ST 99999",2,Oak St ,City,ST,99999\n')
    stocks = _write(d, "stocks.csv", ",0\n0,AAA\n1,BBB\n")
    week1 = _write(d, "transactions_01_02_2024.csv",
                   ",symbol,cust_id,action,price,date\n0,AAA,1,sell,9.00,2024-01-02 00:00:00\n"
                   "1,AAA,1,buy,10.00,2024-01-02 00:00:00\n2,BBB,2,buy,20.00,2024-01-02 00:00:00\n")
    week2 = _write(d, "transactions_01_09_2024.csv",
                   ",symbol,cust_id,action,price,date\n0,AAA,1,sell,12.00,2024-01-09 00:00:00\n"
                   "1,AAA,1,none,12.00,2024-01-09 00:00:00\n")
    prices = _write(d, "prices.csv",
                    ",Symbol,Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
                    "0,AAA,2024-01-02,10.0,12.0,9.5,11.0,100,0.0,0.0\n1,AAA,2024-01-03,11.0,12.0,10.0,12.0,100,0.0,0.0\n"
                    "0,BBB,2024-01-02,20.0,21.0,19.0,19.5,100,0.0,0.0\n")
    cust = C.read_customers(spark, customers)
    rows = cust.orderBy("cust_id").collect()
    assert [(r.cust_id, r.street_name, r.address2) for r in rows] == [(1, "Elm St", "Town, ST 01234"),
                                                                      (2, "Oak St ", "City, ST 99999")]
    assert [r.symbol for r in C.read_stocks(spark, stocks).orderBy("symbol").collect()] == ["AAA", "BBB"]
    bars = C.read_prices(spark, [(prices, 20240101)]).orderBy("line_no").collect()
    assert [(r.line_no, r.symbol, str(r.bar_date)) for r in bars] == [
        (0, "AAA", "2024-01-02"), (1, "BBB", "2024-01-02"), (2, "AAA", "2024-01-03")]
    trades = C.read_trades(spark, [(week1, 20240101), (week2, 20240108)])
    assert [r.txn_id for r in trades.orderBy("txn_id").collect()] == [1, 2, 3, 4, 5]
    again = C.read_trades(spark, [(week1, 20240101), (week2, 20240108)], width=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, trades.collect()))
    twice = C.read_prices(spark, [(prices, 20240101), (prices, 20240108)])
    assert sorted((r.batch_id, r.line_no) for r in twice.collect()) == [
        (b, n) for b in (20240101, 20240108) for n in range(3)]
    ports = spark.createDataFrame([(11, 1), (12, 2)], "portfolio_id bigint, cust_id bigint")
    lots = L.build_ledger(trades, C.read_stocks(spark, stocks), cust, ports).lots.collect()
    assert sorted((r.lot_id, r.sell_transaction_id) for r in lots) == [(2, 4), (3, None)]
