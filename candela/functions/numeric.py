"""Null-safe numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def is_finite(c: Column) -> Column:
    """True for finite numbers; NULL stays NULL, NaN and +/-infinity give False.

    Spark orders NaN above +infinity, so one range test covers all three.
    """
    return (c > F.lit(NEG_INF)) & (c < F.lit(POS_INF))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (never an ANSI error)."""
    return F.try_divide(num, den)


def safe_ln(c: Column) -> Column:
    """Natural logarithm, NULL for arguments of 0 or below (NaN stays NaN)."""
    return F.when(c.isNull() | (c <= 0), F.lit(None).cast("double")).otherwise(F.log(c))
