"""Rows are dealt to more tasks as they grow in number."""

from datetime import date

from pyspark.sql import functions as F

from lotwise.operators.facts import WEEKS_A_QUARTER, value_history
from lotwise.operators.tasks import ROWS_EVERYWHERE, ROWS_PER_TASK, deal, meet


def test_many_rows_get_more_tasks(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = deal(spark.range(10), 100 * few * ROWS_PER_TASK, "id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan and f", {100 * few + 1})" in plan


def test_lots_of_one_symbol_stay_in_their_tasks_when_they_meet_prices(spark):
    lots = spark.range(0, 400, numPartitions=4).selectExpr("id AS portfolio_id", "'AA' AS symbol", "20240101L AS batch_id")
    prices = spark.createDataFrame([("AA", 20240101, 1.5), ("AA", 20240101, 2.5)], "symbol string, batch_id long, price double")
    met = meet(lots, prices, 2).withColumn("task", F.spark_partition_id())
    assert met.count() == 800
    assert met.select("task").distinct().count() == 4
    assert meet(lots, prices, ROWS_EVERYWHERE + 1).exceptAll(met.drop("task")).isEmpty()


def test_values_in_a_larger_market_get_tasks_by_their_number(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lots = spark.range(10).selectExpr("id AS portfolio_id", "CAST(id AS string) AS symbol", "20240101 + id AS batch_id")
    prices = lots.selectExpr("symbol", "batch_id", "1.5 AS price")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = meet(lots, prices, ROWS_EVERYWHERE + 1, 100 * few * ROWS_PER_TASK, ("portfolio_id",)).groupBy("portfolio_id").count()
        plan = values._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange hashpartitioning") == plan.count(f", {100 * few + 1})") == 3


def test_facts_to_write_are_the_same_and_lie_together_by_batch(spark):
    lots = spark.range(0, 50, numPartitions=4).selectExpr(
        "id AS portfolio_id", "id AS cust_id", "'AA' AS symbol", "20240101L AS buy_batch", "CAST(NULL AS long) AS sell_batch")
    bars = spark.createDataFrame([(b, 0, "AA", date(2024, 1, 2), 1.0, 2.0) for b in (20240101, 20240108)],
                                 "batch_id long, line_no long, symbol string, bar_date date, open_price double, close_price double")
    facts = value_history(lots, bars, to_write=True)
    assert sorted(facts.collect()) == sorted(value_history(lots, bars).collect())
    assert facts.count() == 100
    assert facts.select("batch_id", F.spark_partition_id()).distinct().count() == 2


def test_a_lot_is_moved_once_for_a_quarter_of_facts(spark):
    weeks = [20240101 + w for w in range(2 * WEEKS_A_QUARTER)]
    lots = spark.createDataFrame([(1, 1, "AA", weeks[3], weeks[20]), (2, 2, "AA", weeks[15], None), (3, 3, "AA", weeks[4], weeks[4])],
                                 "portfolio_id long, cust_id long, symbol string, buy_batch long, sell_batch long")
    bars = spark.createDataFrame([(b, 0, "AA", date(2024, 1, 2), 1.0, 2.0) for b in weeks],
                                 "batch_id long, line_no long, symbol string, bar_date date, open_price double, close_price double")
    facts = value_history(lots, bars, to_write=True)
    assert sorted(facts.collect()) == sorted(value_history(lots, bars).collect())
    assert facts.count() == 17 + 11
    plan = facts.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and plan.count("REPARTITION_BY_NUM") == 4  # lots and prices, for two quarters
    assert value_history(lots, bars.limit(0), to_write=True).isEmpty()
