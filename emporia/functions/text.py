"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, no-break spaces and case stay."""
    return F.btrim(_col(c), F.lit(" "))


def norm(c: str | Column) -> Column:
    """Trim U+0020 spaces, then lower-case (Unicode). NULL stays NULL."""
    return F.lower(trim_spaces(c))
