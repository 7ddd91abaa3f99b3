"""Dealing rows to as many tasks as they need, so that no task's memory grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts or groups in some hundred megabytes.
ROWS_PER_TASK = 2_000_000
#: Price bars that every machine can hold beside its own rows.
ROWS_EVERYWHERE = 2_000_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more tasks than usual where ``rows`` are many.

    ``rows`` is about how many there are. Grouping or joining by ``keys`` and further columns then needs
    no other shuffle.
    """
    tasks = rows // ROWS_PER_TASK + 1
    if tasks > df.sparkSession.sparkContext.defaultParallelism:  # fewer could be merged into tasks that are too large
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def everywhere(prices: DataFrame, bars: int) -> DataFrame:
    """Prices for a join. As long as every machine can hold a market's ``bars``, the other side stays where it is."""
    return F.broadcast(prices) if bars <= ROWS_EVERYWHERE else prices


def meet(held: DataFrame, prices: DataFrame, bars: int, rows: int = 0, by: tuple[str, ...] = ()) -> DataFrame:
    """Join lots held in a week with that week's prices, on ``symbol`` and ``batch_id``.

    A market's ``bars`` hardly grow with its customers. As long as every machine can hold them, the lots
    stay where they are, so that grouping them by owner afterwards needs no shuffle. The lots of a larger
    market, about ``rows`` of them, are dealt by symbol and week, and so are its prices: a join takes the
    number of tasks from the side that is grouped already. Their values are then dealt ``by`` the columns
    that they will be grouped by. A week's few prices of a symbol are found together, in one row.
    """
    key, large = ["symbol", "batch_id"], bars > ROWS_EVERYWHERE
    if large:
        held, prices = deal(held, rows, *key), deal(prices, rows, *key)
    weeks = prices.groupBy(*key).agg(F.collect_list(F.struct(*[c for c in prices.columns if c not in key])).alias("_prices"))
    met = held.join(everywhere(weeks, bars), key).select(*held.columns, F.inline("_prices"))
    return deal(met, rows, *by) if large and by else met
