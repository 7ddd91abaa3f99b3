"""Quality jobs over the raw feeds, and the quality gate that splits accepted from rejected rows."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import dimensions as D
from lotwise.operators import facts as X
from lotwise.operators import quality as Q
from lotwise.operators import ratings as R
from lotwise.operators.ledger import listed_symbols
from lotwise.plans.ledger_reports import build
from lotwise.session import scratch_root
from lotwise.sources.raw import RAW_TABLES, feeds
from lotwise.sources.warehouse import Warehouse


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    f = feeds(spark, root)
    return {t: getattr(f, t) for t in RAW_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are missing or repeated in each raw table."""
    tables = raw_tables(spark, root)
    return reduce(DataFrame.unionByName, [Q.primary_key_violations(t, tables[t]) for t in Q.PRIMARY_KEYS])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to customers or symbols that do not exist."""
    return Q.orphan_references(raw_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in the columns the warehouse requires."""
    return Q.not_null_counts({t: df for t, df in raw_tables(spark, root).items() if t in Q.REQUIRED})


def check_single_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Customers owning no portfolio or more than one."""
    f = feeds(spark, root)
    return Q.portfolio_count_violations(f.customer_info, f.customer_portfolio)


def validate_raw_inputs(spark: SparkSession, root: str, warehouse: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Quality gate: writes accepted and rejected rows of every feed and reports counts.

    Trades keep one accepted row per instruction; a copy of an accepted
    instruction is neither accepted nor rejected.
    """
    wh = Warehouse(spark, warehouse or scratch_root(spark))
    tables = raw_tables(spark, root)
    counts = []
    for name in RAW_TABLES:
        tagged = Q.tag_rejections(name, tables[name], tables)
        rejected = tagged.where(F.size("reasons") > 0)
        accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
        if name == "trade_log":
            accepted = accepted.dropDuplicates(["txn_id"])
        wh.overwrite(accepted, f"accepted/{name}")
        wh.overwrite(rejected.withColumn("table_name", F.lit(name)), f"rejected/{name}")
        n_rej = wh.read(f"rejected/{name}").count()
        if strict and n_rej:
            raise ValueError(f"{name}: {n_rej} rejected rows")
        counts.append((name, tables[name].count(), n_rej, wh.read(f"accepted/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_rejected bigint, "
                                         "rows_accepted bigint")


def check_fact_references(spark: SparkSession, root: str, start: date = D.DEFAULT_DATE_RANGE[0],
                          stop: date = D.DEFAULT_DATE_RANGE[1]) -> DataFrame:
    """Fact rows whose date, portfolio, customer or symbol is missing from its dimension."""
    f = feeds(spark, root)
    dims = {
        "date_key": D.date_dim(spark, start, stop),
        "portfolio_id": D.portfolio_dim(f.customer_portfolio, f.customer_info),
        "cust_id": D.customer_dim(f.customer_info),
        "symbol": D.stock_dim(f.stock_info),
    }
    # The lots are written once, so that three facts share one run of the ledger.
    lots = Warehouse(spark, scratch_root(spark)).written(build(spark, root).lots, "lots")
    held = lots.where(F.col("sell_transaction_id").isNull())
    rated = R.listed_ratings(f.analyst_ratings, listed_symbols(f.stock_info))
    facts = {
        "portfolio_value_history": X.value_history(lots, f.price_bars),
        "watchlist_fact": X.watchlist_facts(f.price_bars, f.watchlist),
        "portfolio_balance_fact": X.portfolio_balances(X.lot_values(held, X.latest_bars(f.price_bars))),
        "recommendation_fact": R.recommendation_facts(held, R.latest_recommendations(rated)),
    }
    reference = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))
    # Facts are counted by what they share before any reference becomes text: prices by day and symbol, lots by owner.
    used = [df.groupBy(*shared).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(fact).alias("fact_table"), "rows", F.inline(F.array(*map(reference, shared))))
            for fact, df in facts.items() for columns in (("date_key", "symbol"), ("portfolio_id", "cust_id"))
            if (shared := [c for c in columns if c in df.columns])]
    known = [df.select(reference(c).alias("r")).select("r.*") for c, df in dims.items()]
    return (reduce(DataFrame.unionByName, used).where(F.col("bad_value").isNotNull())
            .groupBy("fact_table", "column_name", "bad_value").agg(F.sum("rows").alias("rows"))
            .join(reduce(DataFrame.unionByName, known), ["column_name", "bad_value"], "left_anti")
            .select("fact_table", "column_name", "bad_value", "rows"))
