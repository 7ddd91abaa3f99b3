"""The brokerage's raw feeds, one Parquet table each, under a feed root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw feeds, in the order a warehouse loads them.
RAW_TABLES = ("stock_info", "customer_info", "customer_portfolio", "watchlist",
              "trade_log", "price_bars", "analyst_ratings")

# The batch that delivers the price history before any weekly batch.
HISTORY_BATCH = 20231002


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """Lazy handles on every raw feed under one root."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


def feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(spark, root)


def scalar(df: DataFrame, column: str):
    """The value of a one-row, one-column aggregate; only a single value reaches the driver."""
    row = df.select(F.col(column)).first()
    return None if row is None else row[0]


def batch_ids(*tables: DataFrame) -> list[int]:
    """All batch ids of the tables: one value for each week."""
    return sorted({r.batch_id for t in tables for r in t.select("batch_id").distinct().collect()})
