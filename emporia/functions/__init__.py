"""Column expressions shared by the jobs: text normalisation, money, labels, calendar.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from emporia.functions.text import norm, trim_spaces
from emporia.functions.money import (
    line_total, percent_to_fraction, to_money, truncate_to_int,
)
from emporia.functions.labels import (
    AGE_GROUP_LABELS, CHANNEL_GROUPS, CUSTOMER_SEGMENTS, RATING_TIERS,
    age_group, channel_type, customer_segment, rating_tier, signup_order_period,
)
from emporia.functions.calendar import calendar_columns, utc_date

__all__ = [
    "norm", "trim_spaces", "line_total", "percent_to_fraction", "to_money", "truncate_to_int",
    "AGE_GROUP_LABELS", "CHANNEL_GROUPS", "CUSTOMER_SEGMENTS", "RATING_TIERS", "age_group",
    "channel_type", "customer_segment", "rating_tier", "signup_order_period", "calendar_columns",
    "utc_date",
]
