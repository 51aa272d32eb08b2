"""Per-bar features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.numeric import safe_div, safe_ln


def bar_return() -> Column:
    """``(close - open) / open``: a fraction, NULL when open is 0 or NULL."""
    return safe_div(F.col("close") - F.col("open"), F.col("open"))


def bar_range() -> Column:
    """``(high - low) / open``: negative when high < low, NULL when open is 0 or NULL."""
    return safe_div(F.col("high") - F.col("low"), F.col("open"))


def log_volume() -> Column:
    """``ln(volume + 1)``, NULL when the argument is 0 or below."""
    return safe_ln(F.col("volume") + 1)


def feature_columns() -> dict[str, Column]:
    return {"bar_return": bar_return(), "bar_range": bar_range(), "log_volume": log_volume()}
