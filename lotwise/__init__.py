"""lotwise: a brokerage ledger and star-schema warehouse built on Spark DataFrames.

Raw feeds (listed symbols, customers, portfolios, a weekly trade log, daily price
bars, monthly analyst ratings and a watchlist) become typed tables, a first-in
first-out lot ledger, daily value and watchlist facts, and balance and rating
snapshots.  Everything is expressed with DataFrame operations so Catalyst plans
the work and it scales out across a cluster.
"""

from lotwise.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
