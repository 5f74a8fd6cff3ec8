"""Small null-aware column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL (never an infinity)."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def divide_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, and 0 wherever that is undefined (zero or NULL divisor, NULL numerator)."""
    return F.coalesce(safe_divide(num, den), F.lit(0.0))


def clip_upper(c: str | Column, cap) -> Column:
    """Cap a value from above; NULL stays NULL (unlike ``least``, which would return the cap)."""
    x = col(c)
    return F.when(x > cap, F.lit(cap)).otherwise(x)


def null_if_above(c: str | Column, limit) -> Column:
    """NULL where the column exceeds ``limit``; NULL stays NULL."""
    x = col(c)
    return F.when(x > limit, F.lit(None)).otherwise(x)


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_where(condition: Column) -> Column:
    """Number of rows where the condition holds (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
