"""Column expressions shared by the operators."""

from campaignwatch.functions.expressions import (
    MONEY,
    event_param,
    money,
    round_half_away,
    round_money,
    safe_ratio,
    slug,
    stable_bucket,
    sum_money,
    utc_day,
)

__all__ = [
    "MONEY",
    "event_param",
    "money",
    "round_half_away",
    "round_money",
    "safe_ratio",
    "slug",
    "stable_bucket",
    "sum_money",
    "utc_day",
]
