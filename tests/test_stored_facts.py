"""Tables are written where their rows are; all trades are made up for the test."""
from lotwise.sources.warehouse import Warehouse


def test_one_batch_is_written_by_the_tasks_that_made_it(spark, tmp_path):
    rows = spark.range(0, 40, numPartitions=4).selectExpr("id", "20240101L AS batch_id")
    for _ in range(2):  # writing the batch again replaces it
        written = Warehouse(spark, str(tmp_path)).written(rows, "facts", "batch_id", single=True)
    assert sorted(written.collect()) == sorted(rows.collect())
    assert len(written.inputFiles()) == 4
