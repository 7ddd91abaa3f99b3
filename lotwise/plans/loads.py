"""Loading jobs: typed master data, prices, transactions and ratings, and the dimensions.

Jobs that store a table write it into a warehouse folder and return the
table as stored.  Without a warehouse argument they use a fresh folder under
the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import dimensions as D
from lotwise.operators import feeds as FD
from lotwise.operators import ids
from lotwise.session import scratch_root
from lotwise.sources.raw import feeds
from lotwise.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_root(spark))


def _stored(wh: Warehouse, df: DataFrame, table: str) -> DataFrame:
    wh.overwrite(df, table)
    return wh.read(table)


def load_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed customer table: address lines dropped, zip as an integer, text as given."""
    return _stored(_warehouse(spark, warehouse), D.load_customers(feeds(spark, root).customer_info), "customers")


def load_stocks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed stock table with normalised symbols."""
    return _stored(_warehouse(spark, warehouse), D.load_stocks(feeds(spark, root).stock_info), "stocks")


def load_recommendations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed recommendation table with surrogate ids; repeated rows kept."""
    df = FD.typed_recommendations(feeds(spark, root).analyst_ratings)
    return _stored(_warehouse(spark, warehouse), df, "recommendations")


def load_prices(spark: SparkSession, root: str, warehouse: str | None = None, start: int = 1) -> DataFrame:
    """Typed prices in arrival order, stored by batch; fractional splits quarantined.

    Writing a batch replaces that batch's partition, so loading it again adds nothing.
    """
    wh = _warehouse(spark, warehouse)
    typed, rejected = FD.typed_prices(feeds(spark, root).price_bars, start)
    wh.quarantine(rejected, "prices")
    wh.append_batches(typed, "prices")
    return wh.read("prices")


def load_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed transactions, once per instruction, stored by batch; rejected rows quarantined."""
    wh = _warehouse(spark, warehouse)
    typed, rejected = FD.typed_transactions(feeds(spark, root).trade_log)
    wh.quarantine(rejected, "transactions")
    wh.append_batches(typed, "transactions")
    return wh.read("transactions")


def assign_price_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Dense price ids in arrival order, continuing from ``start``."""
    return ids.assign_price_ids(feeds(spark, root).price_bars, start).select("batch_id", "line_no", "price_id")


def seed_portfolios(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """One new portfolio per customer, numbered from ``start`` in customer order."""
    return D.seed_portfolios(feeds(spark, root).customer_info, start)


def seed_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """A watchlist holding every listed symbol."""
    return D.seed_watchlist(feeds(spark, root).stock_info)


def customer_dim(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Customer dimension, written and returned as stored."""
    return _stored(_warehouse(spark, warehouse), D.customer_dim(feeds(spark, root).customer_info), "customer_dim")


def stock_dim(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stock dimension, written and returned as stored."""
    return _stored(_warehouse(spark, warehouse), D.stock_dim(feeds(spark, root).stock_info), "stock_dim")


def portfolio_dim(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Portfolio dimension, written and returned as stored."""
    f = feeds(spark, root)
    return _stored(_warehouse(spark, warehouse), D.portfolio_dim(f.customer_portfolio, f.customer_info),
                   "portfolio_dim")
