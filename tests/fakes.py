"""Small made-up feeds for tests: every customer, symbol and trade here is invented."""

from __future__ import annotations

import collections
import random
from datetime import datetime, timedelta
from decimal import Decimal

TRADE_SCHEMA = ("txn_id bigint, batch_id bigint, cust_id bigint, symbol string, action string, "
                "price decimal(10,2), action_date timestamp")


def random_log(seed: int, customers: int, symbols=("AAA", "BBB"), length=(0, 30), batches=4):
    """Random buy/sell/none sequences, one customer per sequence, in ascending txn_id."""
    rng = random.Random(seed)
    rows, txn = [], 1000
    base = datetime(2024, 1, 1, 9, 30)
    for c in range(1, customers + 1):
        for s in symbols:
            n = rng.randint(*length)
            for _ in range(n):
                txn += rng.randint(1, 3)
                action = rng.choice(["buy", "sell", "sell", "buy", "none", "BUY", " Sell"])
                batch = 20240101 + rng.randrange(batches)
                rows.append((txn, batch, c, s if rng.random() > 0.1 else s.lower() + " ", action,
                             Decimal(rng.randint(100, 9999)) / 100, base + timedelta(minutes=txn)))
    # Batches must follow arrival order: re-stamp them by txn_id rank.
    rows.sort()
    per = max(1, len(rows) // batches)
    return [(t, 20240101 + min(i // per, batches - 1) * 7, *rest) for i, (t, _, *rest) in enumerate(rows)]


def queue_model(rows):
    """FIFO lots by a plain queue: (open lot ids, {lot: sell txn}, {sell txn: lots held before})."""
    queues = collections.defaultdict(collections.deque)
    closed, held = {}, {}
    for txn, _batch, cust, sym, action, _price, _date in sorted(set(rows)):
        a = (action or "").strip().lower()
        key = (cust, (sym or "").strip().upper())
        if a == "buy":
            queues[key].append(txn)
        elif a == "sell":
            held[txn] = len(queues[key])
            if queues[key]:
                closed[queues[key].popleft()] = txn
    opened = {t for q in queues.values() for t in q}
    return opened, closed, held


def write_feeds(spark, folder: str, trades: list[tuple], bars: list[tuple], ratings: list[tuple], customers: int,
                symbols=("AAA", "BBB")) -> str:
    """A folder of raw feeds for the given trades, bars and ratings; customer c owns portfolio c + 500."""
    feeds = {
        "stock_info": ([(s, None) for s in symbols], "symbol string, description string"),
        "customer_info": ([(c, f"F{c}", f"L{c}", None, None, None, 1, "Main St", "Town", "ST", "01234")
                           for c in range(1, customers + 1)],
                          "cust_id bigint, first_name string, last_name string, phone string, address1 string, "
                          "address2 string, street_num int, street_name string, city string, state string, zip string"),
        "customer_portfolio": ([(c + 500, c) for c in range(1, customers + 1)], "portfolio_id bigint, cust_id bigint"),
        "watchlist": ([(1, symbols[0])], "watchlist_id bigint, symbol string"),
        "trade_log": (trades, TRADE_SCHEMA),
        "price_bars": (bars, "batch_id bigint, line_no bigint, symbol string, bar_date date, open_price double, "
                             "high_price double, low_price double, close_price double, volume bigint, "
                             "dividends double, stock_splits double"),
        "analyst_ratings": (ratings, "symbol string, period string, strong_buy int, buy int, hold int, sell int, "
                                     "strong_sell int"),
    }
    for name, (rows, schema) in feeds.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
