"""Readers for the brokerage's original CSV deliveries, mapped onto the raw-feed tables.

Each file has a header and, except the ratings file, an unnamed zero-based
index column.  Columns are read by position with explicit schemas, never
inferred.  Weekly trade and price files carry no batch column; the caller
lists them in delivery order with their batch ids, because file names put the
month before the year and do not sort by date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.ids import DEFAULT_RANGE_WIDTH, assign_dense_ids

CUSTOMERS_CSV = ("idx long, first string, last string, phone string, address1 string, address2 string, "
                 "street_num int, street_name string, city string, state string, zip string")
STOCKS_CSV = "idx long, symbol string"
RATINGS_CSV = "symbol string, period string, strong_buy int, buy int, hold int, sell int, strong_sell int"
PRICES_CSV = ("idx long, symbol string, bar_date date, open_price double, high_price double, low_price double, "
              "close_price double, volume long, dividends double, stock_splits double")
TRADES_CSV = "idx long, symbol string, cust_id long, action string, price decimal(10,2), action_date timestamp_ntz"


def _csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
            .option("mode", "PERMISSIVE").csv(path))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """customer_info from the customer file: the id is the index plus one."""
    df = _csv(spark, path, CUSTOMERS_CSV)
    return df.select((F.col("idx") + 1).alias("cust_id"), F.col("first").alias("first_name"),
                     F.col("last").alias("last_name"), "phone", "address1", "address2", "street_num",
                     "street_name", "city", "state", "zip")


def read_stocks(spark: SparkSession, path: str) -> DataFrame:
    """stock_info from the symbol list; the list carries no description."""
    return _csv(spark, path, STOCKS_CSV).select("symbol", F.lit(None).cast("string").alias("description"))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """analyst_ratings from the monthly vote file."""
    return _csv(spark, path, RATINGS_CSV)


def read_prices(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """price_bars from daily bar files, each with the batch id that delivered it.

    The index restarts for every symbol, so the position within a batch is
    numbered by (bar_date, symbol, idx), each day in its own task.
    """
    parts = [_csv(spark, p, PRICES_CSV).withColumn("batch_id", F.lit(b).cast("long")) for p, b in files]
    bars = reduce(DataFrame.unionByName, parts)
    placed = assign_dense_ids(bars, ["bar_date", "symbol", "idx"], [F.col("bar_date")], 0, "line_no",
                              within=("batch_id",))
    return placed.select("batch_id", "line_no", "symbol", "bar_date", "open_price", "high_price", "low_price",
                         "close_price", "volume", "dividends", "stock_splits")


def read_trades(spark: SparkSession, files: list[tuple[str, int]], start: int = 1,
                width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """trade_log from weekly trade files in delivery order.

    Instruction ids follow delivery: the file's place in the list, then the
    row index inside the file.  One task numbers ``width`` rows of a file, so a
    large file is shared by many.
    """
    parts = [_csv(spark, p, TRADES_CSV).withColumn("batch_id", F.lit(b).cast("long"))
             .withColumn("_file", F.lit(i)) for i, (p, b) in enumerate(files)]
    trades = reduce(DataFrame.unionByName, parts)
    numbered = assign_dense_ids(trades, ["_file", "idx"], [F.col("_file"), F.floor(F.col("idx") / width)], start,
                                "txn_id")
    return numbered.select("txn_id", "batch_id", "cust_id", "symbol", "action", "price",
                           F.col("action_date").cast("timestamp_ntz").alias("action_date"))
