"""Column functions shared by every job: keys, dates, returns, ratings and money."""

from lotwise.functions.columns import (
    RATING_WEIGHTS,
    SHARES_PER_LOT,
    avg_rating,
    daily_gain,
    daily_return,
    date_key,
    date_parts,
    half_away,
    monday_of,
    norm_action,
    norm_symbol,
    num_ratings,
    period_date,
    position_value,
    stripped,
    to_money,
    weekday_name,
    yyyymmdd_to_date,
)

__all__ = [
    "RATING_WEIGHTS", "SHARES_PER_LOT",
    "avg_rating", "daily_gain", "daily_return", "date_key", "date_parts", "half_away", "monday_of",
    "norm_action", "norm_symbol", "num_ratings", "period_date", "position_value", "stripped", "to_money",
    "weekday_name", "yyyymmdd_to_date",
]
