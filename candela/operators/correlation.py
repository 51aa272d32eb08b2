"""Correlation of daily returns between every pair of series.

Daily closes and returns are one row per series and day. Instead of joining
the return table with itself on the date -- which emits every pair of series
on every date -- series are hashed into tiles of about ``tile_series`` series,
and the returns of tiles ``I`` and ``J`` form one ``days x series`` matrix per
task (``applyInPandas``). Masked matrix products give every pair's common days
and Pearson sums at once, so each pair is emitted once, and no task holds more
than two tiles of series. A series travels as one row with its days and returns
as arrays, so its names are held once and not once a day.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage

_PAIR_SCHEMA = "venue_a string, symbol_a string, venue_b string, symbol_b string, n_days long, correlation double"


def daily_returns(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and UTC date: the last close in series order and its return
    against the series' previous date with bars (``keys, day, ret``).

    The window runs over each series' days, at most one row per calendar day.
    """
    last = F.max(F.struct(*SERIES_ORDER)).alias("_last")
    daily = bars.groupBy(*keys, F.to_date("ts").alias("day")).agg(last)
    daily = daily.select(*keys, "day", F.col("_last.close").alias("close"))
    prev = F.lag("close").over(Window.partitionBy(*keys).orderBy("day"))
    return daily.select(*keys, "day", (F.try_divide(F.col("close"), prev) - 1).alias("ret")).filter(
        F.col("ret").isNotNull()
    )


def tile_correlations(series: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Correlations of all pairs in one tile, or of all pairs across two, with ``min_days`` common days or more."""
    series = series.sort_values(["venue", "symbol"])
    venue, symbol, tile = (series[name].to_numpy() for name in ("venue", "symbol", "_tile"))
    calendar, at = np.unique(np.concatenate(series["days"].to_numpy()), return_inverse=True)
    x = np.full((len(calendar), len(series)), np.nan)
    x[at, np.repeat(np.arange(len(series)), series["days"].map(len))] = np.concatenate(series["returns"].to_numpy())
    # Taking a series' own mean off changes no correlation and keeps the sums exact.
    x = x - np.nanmean(x, axis=0)
    there = ~np.isnan(x)
    x, days = np.where(there, x, 0.0), there.astype(float)
    n = days.T @ days
    a, b = np.nonzero(np.triu(n >= min_days, 1))
    # Pairs inside one tile belong to that tile's own group.
    if series["_ti"].iloc[0] != series["_tj"].iloc[0]:
        a, b = a[tile[a] != tile[b]], b[tile[a] != tile[b]]
    n, sums, squares = n[a, b], x.T @ days, (x * x).T @ days
    spread_a = squares[a, b] - sums[a, b] ** 2 / n
    spread_b = squares[b, a] - sums[b, a] ** 2 / n
    both = (x.T @ x)[a, b] - sums[a, b] * sums[b, a] / n
    flat = (spread_a <= 0) | (spread_b <= 0)
    # Only sums that cancel almost wholly can hide a constant side; these are looked at day by day.
    for k in np.flatnonzero((spread_a <= 1e-9 * squares[a, b]) | (spread_b <= 1e-9 * squares[b, a])):
        common = there[:, a[k]] & there[:, b[k]]
        flat[k] |= np.ptp(x[common, a[k]]) == 0 or np.ptp(x[common, b[k]]) == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip(both / np.sqrt(spread_a * spread_b), -1, 1)
    return pd.DataFrame({
        "venue_a": venue[a], "symbol_a": symbol[a], "venue_b": venue[b], "symbol_b": symbol[b],
        "n_days": n.astype("int64"), "correlation": pd.Series(r).astype(object).where(~flat, None),
    })


def pairwise_return_correlation(bars: DataFrame, min_days: int = 30, tile_series: int = 500) -> DataFrame:
    """Every pair of series ``a < b`` (by venue, then symbol) with at least
    ``min_days`` common dates of daily returns: ``n_days`` and the Pearson
    correlation of the two return series (NULL if either side is constant)."""
    spark = bars.sparkSession
    days = F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("days"), F.col("ret").alias("returns")))).alias("_held")
    # A series with fewer returns than that has no pair.
    ret = daily_returns(bars).filter(F.col("day").isNotNull()).groupBy(*SERIES_KEYS).agg(days).filter(F.size("_held") >= min_days)
    ret = stage(spark, ret.select(*SERIES_KEYS, "_held.days", "_held.returns"), run_folder(spark, "daily_returns"))
    tiles = max(1, -(-ret.count() // tile_series))
    ret = ret.withColumn("_tile", F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(tiles)))
    # Each series goes to every tile pair (I <= J) its tile belongs to.
    ret = ret.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    ret = ret.withColumn("_ti", F.least("_tile", "_other")).withColumn("_tj", F.greatest("_tile", "_other"))
    ship_package_code()
    return ret.groupBy("_ti", "_tj").applyInPandas(lambda series: tile_correlations(series, min_days), _PAIR_SCHEMA)
