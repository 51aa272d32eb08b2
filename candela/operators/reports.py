"""Slices and event tables over indicator rows: latest rows, chart tables,
MACD crossovers, Bollinger breaches and RSI zone counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.events import signal_changes
from candela.operators.indicators import indicator_rows, with_indicators
from candela.schema import SERIES_KEYS

#: Differences of price means below this share of the price are rounding errors.
ROUNDING = 1e-13


def latest_bars(bars: DataFrame, n: int = 1000, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Each series' newest ``n`` rows in series order, indicators computed over the whole history."""
    return with_indicators(bars, keys, tail=n, **kw)


def latest_year(bars: DataFrame, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Indicator rows of each series' greatest calendar year (not a trailing 365 days)."""
    return with_indicators(bars, keys, tail="latest_year", **kw)


def latest_snapshot(bars: DataFrame, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Newest row of each series: time, close and headline indicators."""
    last = with_indicators(bars, keys, tail=1, **kw)
    return last.select(
        *keys,
        F.col("ts").alias("latest_ts"),
        F.col("close").alias("latest_close"),
        "rsi_14",
        "macd",
        "macd_signal",
        "band_upper",
        "sma_20",
        "band_lower",
    )


def bollinger_series(latest: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Chart table: close with Bollinger bands and the 20-bar average."""
    return latest.select(*keys, "ts", "close", "band_upper", "band_lower", "sma_20")


def macd_series(latest: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Chart table: MACD, signal line and histogram."""
    return latest.select(*keys, "ts", "macd", "macd_signal", "macd_hist")


def rsi_zone(rsi: F.Column, overbought: float = 70.0, oversold: float = 30.0) -> F.Column:
    """``overbought`` above the upper line, ``oversold`` below the lower, else ``neutral``."""
    return F.when(rsi > overbought, "overbought").when(rsi < oversold, "oversold").otherwise("neutral")


def rsi_series(latest: DataFrame, keys=SERIES_KEYS, overbought: float = 70.0, oversold: float = 30.0) -> DataFrame:
    """Chart table: 14-bar RSI with its zone label."""
    return latest.select(*keys, "ts", "rsi_14", rsi_zone(F.col("rsi_14"), overbought, oversold).alias("zone"))


def rsi_zone_counts(indicators: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and year: rows with RSI-14 overbought (> 70), oversold (< 30) and neutral."""
    zone = rsi_zone(F.col("rsi_14"))
    return indicators.groupBy(*keys, "year").agg(
        F.count_if(zone == "overbought").alias("n_overbought"),
        F.count_if(zone == "oversold").alias("n_oversold"),
        F.count_if(zone == "neutral").alias("n_neutral"),
    )


def bollinger_breaches(indicators: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Rows whose close is above the upper or below the lower band, with relative distance."""
    above = F.col("close") > F.col("band_upper")
    below = F.col("close") < F.col("band_lower")
    side = F.when(above, "above").when(below, "below")
    distance = F.when(
        above, F.try_divide(F.col("close") - F.col("band_upper"), F.col("band_upper"))
    ).otherwise(F.try_divide(F.col("band_lower") - F.col("close"), F.col("band_lower")))
    return (
        indicators.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select(*keys, "ts", "close", "band_upper", "band_lower", "side", distance.alias("distance"))
    )


def macd_crossovers(bars: DataFrame, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Rows where macd_hist changes sign against the latest earlier non-zero histogram.

    A histogram within rounding error of the price is 0: means over the same flat
    prices differ in their last digits.
    """
    keys = tuple(keys)
    rows = indicator_rows(bars, keys, **kw)
    hist = F.col("macd_hist")
    sign = F.when(F.abs(hist) > F.lit(ROUNDING) * F.col("sma_26"), F.signum(hist))
    direction = F.when(hist > 0, "up").otherwise("down").alias("direction")
    return signal_changes(rows, sign, keys).select(*keys, "ts", "close", "macd", "macd_signal", "macd_hist", direction)
