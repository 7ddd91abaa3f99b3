"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwise.session import scratch_root


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then restart from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = scratch_root(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
