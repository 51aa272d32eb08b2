"""Validation, event time, features and outlier filters for raw bars.

Per-series statistics are computed with a grouped aggregate (partial
aggregation on the map side, so one huge series never lands in one task),
written to the shared folder and joined back on the series keys. As Spark knows
the size of the written table before it plans, it broadcasts the statistics
without shuffling the bars, unless there are too many series for that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.features import feature_columns
from candela.functions.labels import MONTH_NAMES, WEEKDAY_NAMES, label
from candela.functions.time import calendar_parts, epoch_to_ts
from candela.functions.validity import invalid_reason, positive_values, strict_valid
from candela.operators.joins import join_series
from candela.schema import BAR_VALUES, SERIES_KEYS
from candela.storage import run_folder, stage


def valid_bars(raw: DataFrame) -> DataFrame:
    """Lenient filter: keep rows whose five values are all ``> 0`` (NaN passes, NULL fails)."""
    return raw.filter(positive_values())


def valid_bars_strict(raw: DataFrame, epoch_col: str = "epoch_s") -> DataFrame:
    """Strict filter: finite time and five finite values ``> 0``; high < low is allowed."""
    return raw.filter(strict_valid(epoch_col))


def quarantine_invalid_bars(raw: DataFrame, epoch_col: str = "epoch_s") -> DataFrame:
    """Rows the strict filter drops, with the first reason each fails."""
    reason = invalid_reason(epoch_col)
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def with_event_time(df: DataFrame, epoch_col: str = "epoch_s", ts_col: str = "ts", tz: str = "UTC") -> DataFrame:
    """Replace epoch seconds by a ``TIMESTAMP_NTZ``, truncated to whole seconds.

    The timestamp is the wall-clock time in ``tz`` (UTC by default); it never
    depends on the session time zone.
    """
    ts = epoch_to_ts(F.col(epoch_col))
    if tz != "UTC":
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    cols = []
    for c in df.columns:
        if c == epoch_col:
            cols.append(ts.alias(ts_col))
        elif c != ts_col:
            cols.append(F.col(c))
    return df.select(*cols)


def with_calendar(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add UTC year, month, day, hour and day_of_week (1 = Sunday)."""
    return df.withColumns(calendar_parts(F.col(ts_col)))


def with_calendar_labels(df: DataFrame, month_names=None, weekday_names=None) -> DataFrame:
    """Add ``month_name`` and ``day_name`` (English by default), ``N/A`` when unknown."""
    months = tuple(month_names) if month_names else MONTH_NAMES
    days = tuple(weekday_names) if weekday_names else WEEKDAY_NAMES
    return df.withColumns(
        {"month_name": label(F.col("month"), months), "day_name": label(F.col("day_of_week"), days)}
    )


def with_bar_features(df: DataFrame) -> DataFrame:
    """Add bar_return, bar_range and log_volume."""
    return df.withColumns(feature_columns())


def price_profile(bars: DataFrame, keys=SERIES_KEYS, k: float = 5.0) -> DataFrame:
    """Close statistics per series before the outlier filter, with the low-price bound."""
    return (
        bars.groupBy(*keys)
        .agg(
            F.min("close").alias("min_price"),
            F.max("close").alias("max_price"),
            F.avg("close").alias("avg_price"),
            F.stddev_samp("close").alias("std_price"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("lower_bound", F.col("avg_price") - F.lit(k) * F.col("std_price"))
    )


def cleaned_price_profile(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Lowest, highest and mean close and the row count per series (after cleaning)."""
    return bars.groupBy(*keys).agg(
        F.min("close").alias("min_price"),
        F.max("close").alias("max_price"),
        F.avg("close").alias("avg_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def filter_price_outliers(
    bars: DataFrame, keys=SERIES_KEYS, k: float = 5.0, near_max: float = 0.95
) -> DataFrame:
    """Drop low-price outliers per series.

    Keeps ``close >= mean - k*sd`` or ``close >= near_max * max``; keeps the
    whole series when its sample sd is NULL (one row) or 0. There is no upper
    bound: high closes always stay.
    """
    stats = bars.groupBy(*keys).agg(
        F.avg("close").alias("_m"), F.stddev_samp("close").alias("_s"), F.max("close").alias("_mx")
    )
    stats = stage(bars.sparkSession, stats, run_folder(bars.sparkSession, "price_statistics"))
    keep = (
        F.col("_s").isNull()
        | (F.col("_s") == 0)
        | (F.col("close") >= F.col("_m") - F.lit(k) * F.col("_s"))
        | (F.col("close") >= F.lit(near_max) * F.col("_mx"))
    )
    return join_series(bars, stats, keys).filter(keep).select(*bars.columns)


def dedupe_bars(raw: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Latest-received version of each bar per series and second.

    Rows with a non-finite time are left out. Among versions with the same
    ``received_at`` the greatest ``(close, volume, open, high, low)`` wins,
    NULL lowest and NaN highest (Spark's ordering). A grouped ``max`` over a
    struct keeps this a partial aggregate, so repeated copies are combined
    before the shuffle.
    """
    timed = with_event_time(raw).filter(F.col("ts").isNotNull())
    best = F.max(F.struct("received_at", "close", "volume", "open", "high", "low")).alias("_v")
    return timed.groupBy(*keys, "ts").agg(best).select(
        *keys, "ts", *[F.col(f"_v.{c}").alias(c) for c in BAR_VALUES], F.col("_v.received_at").alias("received_at")
    )
