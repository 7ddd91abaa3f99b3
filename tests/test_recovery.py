"""Commits, first loads and the streaming ledger after stops, repeats and disorder."""

import os

import pytest
from tests.conftest import data_dir
from lotwise.plans import stored_facts, warehouse_jobs


def test_second_first_load_equals_the_first(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "wh")
    counts = lambda df: {r["table_name"]: r["rows"] for r in df.collect()}
    first = counts(warehouse_jobs.bootstrap_warehouse(spark, root, out))
    warehouse_jobs.weekly_load_cycle(spark, root, warehouse=out)
    assert counts(warehouse_jobs.bootstrap_warehouse(spark, root, out)) == first


# Made-up trades: id, customer, symbol, action, batch.
TRADES = [(1, 1, "AA", "buy", 1), (2, 1, "AA", "buy", 1), (5, 1, "AA", "sell", 1), (6, 2, "AA", "buy", 1),
          (9, 1, "AA", "sell", 2), (10, 1, "AA", "buy", 2), (11, 2, "AA", "sell", 2), (12, 2, "AA", "sell", 2)]


def test_stored_facts_are_repeatable(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "wh")
    for job in (stored_facts.portfolio_balance_fact, stored_facts.watchlist_fact, stored_facts.portfolio_value_fact,
                stored_facts.apply_transactions, stored_facts.recommendation_fact, stored_facts.conform_types):
        first = sorted(map(str, job(spark, root, warehouse=out).collect()))
        assert sorted(map(str, job(spark, root, warehouse=out).collect())) == first
