"""Weekly loads against a full replay, with trades out of order and loads that stop halfway.

All trades, bars and ratings are made up for the test.
"""

import random
from datetime import date, timedelta

import pytest

from lotwise.plans import ledger_reports as LR
from lotwise.plans import stored_facts, warehouse_jobs
from lotwise.sources.raw import HISTORY_BATCH
from tests.fakes import random_log, write_feeds

BATCHES = [20240101, 20240108, 20240115, 20240122]
CUSTOMERS = 12


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(5)
    trades = random_log(5, CUSTOMERS, length=(0, 14))
    trades = [(t, rng.choice(BATCHES) if c % 2 else b, c, *rest) for t, b, c, *rest in trades]  # ids of odd customers in any order
    trades += trades[::9]
    start = date(2023, 12, 29)
    bars = [(b, k, s, start + timedelta(7 * i + k), *rng.choices([0.0, 1.5, 2.25, None], k=4), 1, 0.0, 0.0)
            for i, b in enumerate([HISTORY_BATCH, *BATCHES]) for k, s in enumerate(["AAA", "BBB", "AAA"])]
    bars[-1] = (*bars[-1][:3], date(2025, 3, 1), *bars[-1][4:])  # later than the calendar
    ratings = [("AAA", "2019-11-01", 1, 2, 0, 0, 1), ("BBB", "2024-01-01", 0, 0, 0, 0, 0)]  # earlier than the calendar
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")), trades, bars, ratings, CUSTOMERS)


def _rows(df):
    return sorted(map(str, df.collect()))


def _tables(wh, names=(*warehouse_jobs.CYCLE_TABLES, "date_dim")):
    return {t: _rows(wh.read(t)) for t in names}


def test_applied_batches_equal_the_ledger_of_all_trades_so_far(spark, root, tmp_path):
    for batch in BATCHES:
        got = stored_facts.apply_transactions(spark, root, batch, str(tmp_path)).collect()
        lots = LR.build(spark, root, max_batch=batch).lots.collect()
        expected = [(r.lot_id, r.portfolio_id, r.symbol, "closed" if r.sell_batch else "open", r.cost, r.sale_price,
                     r.buy_batch, r.sell_batch) for r in lots if r.sell_batch in (None, batch)]
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
