"""Business labels: channel groups, age bands, frequency segments, signup timing, rating tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic sources of each acquisition channel group, matched exactly on the lower-cased source.
CHANNEL_GROUPS = (
    ("Paid Social", ("facebook", "instagram", "tiktok", "twitter", "social")),
    ("Paid Search", ("google", "bing", "cpc", "paid")),
    ("Email Marketing", ("newsletter", "email", "promo_email")),
    ("Organic/Inbound", ("organic", "direct", "search")),
)
CHANNEL_OTHER = "Referral/Other"
CHANNEL_TYPES = tuple(name for name, _ in CHANNEL_GROUPS) + (CHANNEL_OTHER,)

# Age band labels for <15, 15-24, 25-39, 40-49, 50+ and unknown age. The customer dimension
# defines the two middle labels as "15-14" and "24-39"; they are kept verbatim.
AGE_GROUP_LABELS = ("<15", "15-14", "24-39", "40-49", "50+", "others")

# Frequency segments by number of distinct orders: 5+, 2-4, 1, none.
CUSTOMER_SEGMENTS = ("VIP", "Repeat", "One-Time", "Prospect")

# Rating tiers by mean review rating: >= 4.5, 3.0 to 4.49, < 3.0, none.
RATING_TIERS = ("great", "good", "poor", "no review")

# Signup timing relative to the customer's orders.
SIGNUP_PERIODS = ("signedup_after_last_order", "signedup_before_order",
                  "signedup_after_first_order", "No order")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_type(source: str | Column) -> Column:
    """Channel group of a traffic source; the first matching group wins."""
    s = F.lower(_col(source))
    expr = None
    for label, members in CHANNEL_GROUPS:
        cond = s.isin(*members)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(CHANNEL_OTHER)


def age_group(age: str | Column, labels: tuple[str, ...] = AGE_GROUP_LABELS) -> Column:
    """Age band; NULL age gives the last label."""
    a = _col(age)
    under15, teens, adults, forties, fifty_plus, unknown = labels
    return (F.when(a < 15, under15)
            .when(a.between(15, 24), teens)
            .when(a.between(25, 39), adults)
            .when(a.between(40, 49), forties)
            .when(a >= 50, fifty_plus)
            .otherwise(unknown))


def customer_segment(total_orders: str | Column) -> Column:
    n = _col(total_orders)
    vip, repeat, one_time, prospect = CUSTOMER_SEGMENTS
    return (F.when(n >= 5, vip).when(n.between(2, 4), repeat)
            .when(n == 1, one_time).otherwise(prospect))


def signup_order_period(signup_date: str | Column, first_order: str | Column,
                        last_order: str | Column) -> Column:
    """Signup (as UTC midnight) against the first and last order times; ties and NULLs give 'No order'."""
    s = _col(signup_date).cast("timestamp")
    first, last = _col(first_order), _col(last_order)
    after_last, before, between, none = SIGNUP_PERIODS
    return (F.when(s > last, after_last)
            .when(s < first, before)
            .when((s > first) & (s < last), between)
            .otherwise(none))


def rating_tier(mean_rating: str | Column, close_gap: bool = False) -> Column:
    """Tier of a mean rating. A mean strictly between 4.49 and 4.5 falls through to
    'no review' unless ``close_gap`` is set, in which case it counts as 'good'."""
    m = _col(mean_rating)
    great, good, poor, none = RATING_TIERS
    good_upper = F.lit(4.5) if close_gap else F.lit(4.49)
    good_cond = (m >= 3.0) & (m < good_upper) if close_gap else (m >= 3.0) & (m <= good_upper)
    return F.when(m >= 4.5, great).when(good_cond, good).when(m < 3.0, poor).otherwise(none)
