"""Calendar and volatility aggregates over clean bars.

Every aggregate is a hash aggregate with map-side partial aggregation keyed
by the series plus one calendar part, so a hot series is combined in every
map task before any shuffle. "Price" means close; means are unweighted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.labels import MONTH_NAMES, label
from candela.schema import SERIES_KEYS


def _cv_percent() -> F.Column:
    return F.try_divide(F.stddev_samp("close"), F.avg("close")) * 100


def yearly_stats(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and year: mean, max and min close, and mean volume."""
    return bars.groupBy(*keys, "year").agg(
        F.avg("close").alias("avg_price"),
        F.max("close").alias("max_price"),
        F.min("close").alias("min_price"),
        F.avg("volume").alias("avg_volume"),
    )


def monthly_stats(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and month of the year, all years pooled: mean close and volume."""
    return bars.groupBy(*keys, "month").agg(
        F.avg("close").alias("avg_price"), F.avg("volume").alias("avg_volume")
    )


def weekday_stats(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and weekday (1 = Sunday): mean close and volume."""
    return bars.groupBy(*keys, "day_of_week").agg(
        F.avg("close").alias("avg_price"), F.avg("volume").alias("avg_volume")
    )


def hour_of_day_stats(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and UTC hour of day: bar count, mean volume and mean bar range."""
    return bars.groupBy(*keys, "hour").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("volume").alias("avg_volume"),
        F.avg("bar_range").alias("avg_bar_range"),
    )


def yearly_volatility(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and year: ``100 * sd(close) / mean(close)``, NULL for one-row years."""
    return bars.groupBy(*keys, "year").agg(_cv_percent().alias("yearly_volatility"))


def overall_volatility(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: the coefficient of variation of close over its whole history, in percent."""
    return bars.groupBy(*keys).agg(_cv_percent().alias("overall_volatility"))


def price_extremes(yearly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """All-time highest and lowest close, re-aggregated from :func:`yearly_stats`."""
    return yearly.groupBy(*keys).agg(
        F.max("max_price").alias("overall_max"), F.min("min_price").alias("overall_min")
    )


def volatility_summary(yearly_vol: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Unweighted mean and max of the yearly volatilities; NULL years are skipped."""
    return yearly_vol.groupBy(*keys).agg(
        F.avg("yearly_volatility").alias("avg_yearly_volatility"),
        F.max("yearly_volatility").alias("max_yearly_volatility"),
    )


def latest_year_price(yearly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The latest calendar year of each series and that year's mean close."""
    top = F.max(F.struct("year", "avg_price")).alias("_t")
    return yearly.groupBy(*keys).agg(top).select(
        *keys, F.col("_t.year").alias("latest_year"), F.col("_t.avg_price").alias("latest_year_avg_price")
    )


def best_worst_month(monthly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Months with the highest and lowest mean close; the lower month wins a tie."""
    best = F.max(F.struct("avg_price", (-F.col("month")).alias("neg_month"))).alias("_b")
    worst = F.min(F.struct("avg_price", "month")).alias("_w")
    out = monthly.groupBy(*keys).agg(best, worst)
    best_month = -F.col("_b.neg_month")
    return out.select(
        *keys,
        best_month.alias("best_month"),
        label(best_month, MONTH_NAMES).alias("best_month_name"),
        F.col("_b.avg_price").alias("best_avg_price"),
        F.col("_w.month").alias("worst_month"),
        label(F.col("_w.month"), MONTH_NAMES).alias("worst_month_name"),
        F.col("_w.avg_price").alias("worst_avg_price"),
    )


def return_quantiles(bars: DataFrame, keys=SERIES_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99 % quantiles of bar_return per series.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error
    about ``n / accuracy``), merged across partitions.
    """
    probs = [0.01, 0.05, 0.50, 0.95, 0.99]
    q = F.percentile_approx("bar_return", probs, accuracy).alias("_q")
    out = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), q)
    names = ["q01", "q05", "q50", "q95", "q99"]
    return out.select(*keys, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
