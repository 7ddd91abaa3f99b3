"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb


def duck(root: str, sql: str, tables) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return Decimal(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(spark_rows, duck_rows, places: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    return False, f"{len(diffs)} rows differ, first: spark {diffs[0][0]} duckdb {diffs[0][1]}"
