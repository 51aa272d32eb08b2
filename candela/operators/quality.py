"""Data-quality reports on the raw feed and on clean series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import is_finite
from candela.functions.time import epoch_to_ts, epoch_to_ts_micros, ts_seconds
from candela.functions.validity import strict_valid_flag
from candela.schema import RAW_COLUMNS, SERIES_KEYS


def bar_quality_report(raw: DataFrame, keys=SERIES_KEYS, late_after_s: float = 3600.0, bar_s: float = 60.0) -> DataFrame:
    """Per series: counts of the raw feed's defects.

    ``n_rows``; ``n_exact_repeats`` (rows minus distinct rows, NULL = NULL and
    NaN = NaN); ``n_resent_seconds`` (whole-second times carried by two or more
    distinct rows); ``n_invalid`` (failing the strict rule); ``n_zero_volume``;
    ``n_high_below_low``; ``n_fractional_time``; ``n_late`` (received more than
    ``late_after_s`` after the bar's end).

    Three partial aggregates: distinct rows with their copy counts, then per
    ``(series, second)``, then per series -- no step gathers a series in one task.
    """
    e = F.col("epoch_s")
    finite = F.coalesce(is_finite(e), F.lit(False))
    deadline = F.timestamp_add("MICROSECOND", F.lit(int((bar_s + late_after_s) * 1e6)), epoch_to_ts_micros(e))
    flags = {
        "_invalid": (~strict_valid_flag()).cast("long"),
        "_zero_volume": F.coalesce(F.col("volume") == 0, F.lit(False)).cast("long"),
        "_high_below_low": F.coalesce(F.col("high") < F.col("low"), F.lit(False)).cast("long"),
        "_fractional": (finite & (e != F.floor(e))).cast("long"),
        "_late": F.coalesce(finite & (F.col("received_at") > deadline), F.lit(False)).cast("long"),
    }
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = distinct_rows.withColumns(flags).withColumn("_ts", epoch_to_ts(e))
    per_second = per_row.groupBy(*keys, "_ts").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.col(f) * F.col("_copies")).alias(f) for f in flags],
    )
    resent = F.col("_ts").isNotNull() & (F.col("_distinct") >= 2)
    return per_second.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_exact_repeats"),
        F.count_if(resent).alias("n_resent_seconds"),
        F.sum("_invalid").alias("n_invalid"),
        F.sum("_zero_volume").alias("n_zero_volume"),
        F.sum("_high_below_low").alias("n_high_below_low"),
        F.sum("_fractional").alias("n_fractional_time"),
        F.sum("_late").alias("n_late"),
    )


def series_gaps(bars: DataFrame, keys=SERIES_KEYS, threshold_minutes: float = 60.0) -> DataFrame:
    """Stretches longer than ``threshold_minutes`` between consecutive distinct times.

    Gaps inside a UTC day come from a window over that day's distinct times
    (at most 86,400 per series and day); gaps that cross days come from each
    series' small table of per-day first and last times.
    """
    keys = tuple(keys)
    times = bars.select(*keys, "ts").distinct().withColumn("_day", F.floor(ts_seconds(F.col("ts")) / 86400))
    in_day = Window.partitionBy(*keys, "_day").orderBy("ts")
    inner = times.select(*keys, F.lag("ts").over(in_day).alias("gap_start"), F.col("ts").alias("gap_end"))
    days = times.groupBy(*keys, "_day").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    across = days.select(
        *keys,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    )
    pairs = inner.unionByName(across).filter(F.col("gap_start").isNotNull())
    minutes = (ts_seconds(F.col("gap_end")) - ts_seconds(F.col("gap_start"))) / F.lit(60.0)
    return pairs.withColumn("gap_minutes", minutes).filter(F.col("gap_minutes") > threshold_minutes)
