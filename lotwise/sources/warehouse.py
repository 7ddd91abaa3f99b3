"""Tables that single jobs write on Parquet under one root folder.

Daily facts and logs are partitioned by load batch and written with dynamic
partition overwrite, so writing a batch again replaces exactly that batch and
a retried job adds nothing.  Snapshots are overwritten whole.  Tables that a
job both reads and changes are kept by ``cycles`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import schemas


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        """A table with its declared columns in declared order."""
        if table not in schemas.TABLES:
            return self.spark.read.parquet(self.path(table))
        ddl = schemas.TABLES[table]
        return self.spark.read.schema(ddl).parquet(self.path(table)).select(*schemas.column_names(ddl))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replaces a snapshot table whole."""
        df.write.mode("overwrite").parquet(self.path(table))

    def append_batches(self, df: DataFrame, table: str, column: str = "batch_id", single: bool = False) -> None:
        """Writes rows under their batch partitions, replacing only those partitions.

        The rebalance hint lets adaptive execution group a batch's rows into
        few files and split a batch too large for one task.  The rows of a
        ``single`` batch are written by the tasks that made them.
        """
        rows = df if single else df.hint("rebalance", column)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(table)))

    def quarantine(self, df: DataFrame, table: str) -> None:
        """Rejected rows with their reasons, replacing earlier rejects of the same batches."""
        target = f"quarantine/{table}"
        if "batch_id" in df.columns:
            self.append_batches(df, target)
        else:
            self.overwrite(df, target)

    def written(self, df: DataFrame, table: str, batches: str | None = None, single: bool = False) -> DataFrame:
        """Writes a table, whole or only the batches (or the ``single`` one) in ``df``, and returns the rows written."""
        if batches is None:
            self.overwrite(df, table)
            return self.spark.read.schema(df.schema).parquet(self.path(table)).select(*df.columns)
        self.append_batches(df, table, batches, single)
        return self.spark.read.schema(df.schema).parquet(self.path(table)).select(*df.columns)
