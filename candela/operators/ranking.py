"""Cross-series rankings per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schema import SERIES_KEYS, SERIES_ORDER


def top_per_year(df: DataFrame, value: str, k: int, descending: bool, keys=SERIES_KEYS) -> DataFrame:
    """Rank series within each year by ``value``; ties by the series keys ascending.

    The window holds one row per series and year, so its size is bounded by
    the number of series, not by the number of bars.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy("year").orderBy(v, *[F.col(c).asc() for c in keys])
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def yearly_volatility_top_symbols(yearly_vol: DataFrame, k: int = 10, keys=SERIES_KEYS) -> DataFrame:
    """Per year, the ``k`` series with the highest yearly volatility (NULLs left out)."""
    ranked = top_per_year(yearly_vol.filter(F.col("yearly_volatility").isNotNull()), "yearly_volatility", k, True, keys)
    return ranked.select("year", "rank", *keys, "yearly_volatility")


def yearly_returns(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and year with two or more bars: last close / first close - 1."""
    order = F.struct(*SERIES_ORDER)
    per = bars.groupBy(*keys, "year").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    ret = F.try_divide(F.col("_last.close"), F.col("_first.close")) - 1
    return per.filter(F.col("_n") >= 2).select(*keys, "year", ret.alias("yearly_return"))


def yearly_return_top_movers(bars: DataFrame, k: int = 10, keys=SERIES_KEYS) -> DataFrame:
    """Per year, the ``k`` biggest gainers and the ``k`` biggest losers by yearly return."""
    ret = yearly_returns(bars, keys)
    gain = top_per_year(ret, "yearly_return", k, True, keys).withColumn("direction", F.lit("gainer"))
    loss = top_per_year(ret, "yearly_return", k, False, keys).withColumn("direction", F.lit("loser"))
    cols = ["year", "direction", "rank", *keys, "yearly_return"]
    return gain.select(*cols).unionByName(loss.select(*cols))
