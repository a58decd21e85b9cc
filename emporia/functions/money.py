"""Numeric casts for money, counts and percentages.

Money is rounded half up to cents from the double's shortest decimal form, which
is what Spark's double-to-decimal cast does (1.005 becomes 1.01). Under ANSI mode a
value that does not fit raises instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
FRACTION = "decimal(5,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Double to decimal(10,2), half up."""
    return _col(c).cast(MONEY)


def truncate_to_int(c: str | Column) -> Column:
    """Whole-number count written as a double: truncate toward zero (2.7 gives 2)."""
    return _col(c).cast("int")


def percent_to_fraction(c: str | Column) -> Column:
    """Percent (12.5) to a fraction with four decimals (0.1250), half up, in exact decimal arithmetic."""
    return (_col(c).cast("decimal(20,8)") / F.lit(100)).cast(FRACTION)


def line_total(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times unit price, exact, to cents."""
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price)).cast(MONEY)
