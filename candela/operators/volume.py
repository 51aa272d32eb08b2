"""Volume profile, three-sigma volume bounds and volume-price correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.labels import WEEKDAY_NAMES, label
from candela.operators.joins import join_series
from candela.operators.quantiles import lower_median
from candela.schema import SERIES_KEYS


def _profile_aggs():
    return [
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_samp("volume").alias("std_volume"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


_PROFILE_COLUMNS = ("min_volume", "max_volume", "avg_volume", "std_volume", "median_volume", "total_volume", "n_rows")


def volume_profile(bars: DataFrame, keys=SERIES_KEYS, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per series: min, max, mean, sample sd, median, total and count of volume.

    The median is approximate by default (``percentile_approx``: an observed
    value, rank error about ``n / accuracy``). ``exact=True`` gives the exact
    lower median, found by a distributed histogram search rather than by
    gathering a series' volumes in one task.
    """
    if exact:
        prof = bars.groupBy(*keys).agg(*_profile_aggs())
        med = lower_median(bars, list(keys), "volume").withColumnRenamed("median", "median_volume")
        # Every volume has a median, so no series is lost.
        return join_series(prof, med, keys).select(*keys, *_PROFILE_COLUMNS)
    med = F.percentile_approx("volume", 0.5, accuracy).alias("median_volume")
    return bars.groupBy(*keys).agg(*_profile_aggs(), med).select(*keys, *_PROFILE_COLUMNS)


def volume_by_weekday(bars: DataFrame, keys=SERIES_KEYS, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per series and weekday: median, total, mean and count of volume, outliers included."""
    group = [*keys, "day_of_week"]
    aggs = [F.sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("n_rows")]
    cols = [*group, "median_volume", "total_volume", "avg_volume", "n_rows"]
    if exact:
        prof = bars.groupBy(*group).agg(*aggs)
        med = lower_median(bars, group, "volume").withColumnRenamed("median", "median_volume")
        return prof.join(med, group, "left").select(*cols)
    med = F.percentile_approx("volume", 0.5, accuracy).alias("median_volume")
    return bars.groupBy(*group).agg(med, *aggs).select(*cols)


def with_day_name(df: DataFrame, col: str = "day_of_week") -> DataFrame:
    """Add English ``day_name`` (Sunday = 1), ``N/A`` for other or NULL numbers."""
    return df.withColumn("day_name", label(F.col(col), WEEKDAY_NAMES))


def volume_bounds(bars: DataFrame, keys=SERIES_KEYS, k: float = 3.0) -> DataFrame:
    """Per series: ``lower = max(0, mean - k*sd)``, ``upper = mean + k*sd`` and rows inside.

    Bounds are NULL when sd is NULL; with sd NULL or 0 every row counts as
    inside. A count of 0 is reported, never raised.
    """
    flagged = join_series(bars, _bounds(bars, keys, k), keys).withColumn("_in", _inside())
    # The bounds are constant within a series, so max() just carries them.
    return flagged.groupBy(*keys).agg(
        F.max("_lower").alias("lower"), F.max("_upper").alias("upper"), F.count_if(F.col("_in")).alias("n_inside")
    )


def _bounds(bars: DataFrame, keys, k: float) -> DataFrame:
    s = bars.groupBy(*keys).agg(
        F.avg("volume").alias("_mean"),
        F.stddev_samp("volume").alias("_sd"),
        # Merged partial sums can leave a constant column a tiny spread, so sd = 0 does not show one.
        (F.min("volume") == F.max("volume")).alias("_flat"),
    )
    return s.select(
        *keys,
        "_sd",
        "_flat",
        F.when(F.col("_sd").isNotNull(), F.greatest(F.lit(0.0), F.col("_mean") - F.lit(k) * F.col("_sd"))).alias(
            "_lower"
        ),
        (F.col("_mean") + F.lit(k) * F.col("_sd")).alias("_upper"),
    )


def _inside():
    bounded = (F.col("volume") >= F.col("_lower")) & (F.col("volume") <= F.col("_upper"))
    return F.coalesce(F.col("_sd").isNull() | F.col("_flat") | bounded, F.lit(False))


def filter_volume_outliers(bars: DataFrame, keys=SERIES_KEYS, k: float = 3.0) -> DataFrame:
    """Keep rows whose volume is inside the series' k-sigma bounds (inclusive)."""
    return join_series(bars, _bounds(bars, keys, k), keys).filter(_inside()).select(*bars.columns)


def volume_price_correlation(bars: DataFrame, keys=SERIES_KEYS, k: float = 3.0) -> DataFrame:
    """Per series: correlation of volume and close over the rows inside the volume bounds.

    One row per series of ``bars``; NULL when fewer than two rows remain or
    either column is constant. Rows outside the bounds are masked to NULL
    rather than filtered, so one grouped aggregate yields every series.
    """
    flagged = join_series(bars, _bounds(bars, keys, k), keys).withColumn("_in", _inside())
    masked = flagged.select(
        *keys,
        F.when(F.col("_in"), F.col("volume")).alias("_x"),
        F.when(F.col("_in"), F.col("close")).alias("_y"),
    )
    return masked.groupBy(*keys).agg(_safe_corr("_x", "_y").alias("correlation"))


def _safe_corr(x: str, y: str) -> F.Column:
    """Pearson correlation, NULL (never an ANSI error) when a side is constant or short."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    defined = (sx > 0) & (sy > 0) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.covar_samp(x, y), sx * sy))))
