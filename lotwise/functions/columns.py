"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every lot holds this many shares: trades carry no quantity, so facts assume it.
SHARES_PER_LOT = 100

# Weights of the five analyst votes, strong buy first, for the mean rating.
RATING_WEIGHTS = (5, 4, 3, 2, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text without surrounding white space of any kind."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def norm_symbol(c) -> Column:
    """Ticker as compared everywhere: surrounding white space removed, upper case."""
    return F.upper(stripped(c))


def norm_action(c) -> Column:
    """Trade action as compared everywhere: surrounding white space removed, lower case."""
    return F.lower(stripped(c))


def date_key(d) -> Column:
    """The date as a yyyymmdd integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d) -> dict[str, Column]:
    """Year, quarter, month and day of a date."""
    d = _col(d)
    return {"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d), "day": F.dayofmonth(d)}


def weekday_name(d) -> Column:
    """Full English day name, e.g. Monday."""
    return F.date_format(_col(d), "EEEE")


def yyyymmdd_to_date(k) -> Column:
    """Reads a yyyymmdd integer such as a batch id as a date."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def monday_of(d) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def half_away(c, scale: int = 2) -> Column:
    """Rounds to ``scale`` places, halves away from zero."""
    return F.round(_col(c), scale)


def to_money(c) -> Column:
    """Rounds to cents, halves away from zero, as decimal(12,2)."""
    return half_away(_col(c).cast("double"), 2).cast("decimal(12,2)")


def daily_return(open_price, close_price) -> Column:
    """Same-day ratio (close - open) / open in double precision; NULL for a zero or missing price."""
    o = _col(open_price).cast("double")
    c = _col(close_price).cast("double")
    return F.when(o != 0, (c - o) / o)


def daily_gain(open_price, close_price, shares: int = SHARES_PER_LOT) -> Column:
    """The day's gain in money for one lot, rounded to cents."""
    o = _col(open_price).cast("double")
    c = _col(close_price).cast("double")
    return half_away((c - o) * shares, 2).cast("decimal(12,2)")


def position_value(close_price, shares: int = SHARES_PER_LOT) -> Column:
    """Market value of one lot in double precision."""
    return _col(close_price).cast("double") * shares


def num_ratings(strong_buy="strong_buy", buy="buy", hold="hold", sell="sell",
                strong_sell="strong_sell") -> Column:
    """Total votes; NULL when any count is NULL."""
    return (_col(strong_buy) + _col(buy) + _col(hold) + _col(sell) + _col(strong_sell)).cast("int")


def avg_rating(strong_buy="strong_buy", buy="buy", hold="hold", sell="sell",
               strong_sell="strong_sell", no_votes: float | None = -1.0) -> Column:
    """Vote-weighted mean from 5 (strong buy) down to 1 (strong sell).

    ``no_votes`` is returned when there are no votes: -1 in the warehouse facts.
    """
    counts = [_col(strong_buy), _col(buy), _col(hold), _col(sell), _col(strong_sell)]
    total = counts[0] + counts[1] + counts[2] + counts[3] + counts[4]
    weighted = sum((w * c for w, c in zip(RATING_WEIGHTS, counts)), F.lit(0))
    mean = weighted.cast("double") / total.cast("double")
    fallback = F.lit(no_votes).cast("double")
    return F.when(total == 0, fallback).otherwise(F.when(total != 0, mean))


def period_date(period) -> Column:
    """The rating period read as a yyyy-MM-dd date; NULL when it is no valid date."""
    return F.try_to_timestamp(_col(period), F.lit("yyyy-MM-dd")).cast("date")
