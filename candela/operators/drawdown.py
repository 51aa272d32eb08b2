"""The deepest fall of each series from an earlier peak."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.joins import join_series
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage


def worst_drawdown(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: the greatest ``(peak - close) / peak``, with the times of peak, trough and recovery.

    The peak is the greatest close so far. It runs within each day of a series and
    is carried over from the days before on a table with one row per day, so no
    task orders a whole series. A series that never falls has a drawdown of 0 at its
    first row; ``recovered_ts`` is NULL then and while the peak isn't reached again.
    """
    keys = list(keys)
    rows = bars.select(*keys, *SERIES_ORDER, F.to_date("ts").alias("_day"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max("close").alias("_top"))
    days = days.select(*keys, "_day", F.max("_top").over(earlier).alias("_before"))
    in_day = Window.partitionBy(*keys, "_day").orderBy(*SERIES_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(days, [*keys, "_day"]).withColumn("_peak", F.greatest("_before", F.max("close").over(in_day)))

    place = F.struct(*SERIES_ORDER)
    rise = (F.col("close") - F.col("_peak")) / F.col("_peak")
    worst = rows.groupBy(*keys).agg(F.min(F.struct(rise.alias("rise"), place.alias("at"), F.col("_peak").alias("peak"))).alias("_worst"))
    worst = stage(bars.sparkSession, worst, run_folder(bars.sparkSession, "drawdown"))

    again = (F.col("close") >= F.col("_worst.peak")) & (place > F.col("_worst.at")) & (F.col("_worst.rise") < 0)
    times = join_series(bars.select(*keys, *SERIES_ORDER), worst, keys).groupBy(*keys, "_worst").agg(
        F.min(F.when(F.col("close") == F.col("_worst.peak"), F.col("ts"))).alias("peak_ts"),
        F.min(F.when(again, F.col("ts"))).alias("recovered_ts"),
    )
    return times.select(
        *keys, F.abs("_worst.rise").alias("max_drawdown"), "peak_ts", F.col("_worst.peak").alias("peak_close"),
        F.col("_worst.at.ts").alias("trough_ts"), F.col("_worst.at.close").alias("trough_close"), "recovered_ts",
    )
