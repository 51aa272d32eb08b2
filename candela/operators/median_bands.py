"""Price bands around a rolling median, next to those around the mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.indicators import blocked_apply
from candela.schema import SERIES_KEYS, SERIES_ORDER

#: Makes the median deviation of normally distributed values equal their standard deviation.
NORMAL_SCALE = 1.4826


def _median(values: Column) -> Column:
    """The value at position ``ceil(n / 2)`` in ascending order, never interpolated."""
    return F.sort_array(values)[F.ceil(F.size(values) / 2).cast("int") - 1]


def rolling_median_bands(bars: DataFrame, n: int = 20, width: float = 2.0, keys=SERIES_KEYS, **kw) -> DataFrame:
    """``median_n``, the median deviation ``mad_n`` and bands around it, with the Bollinger bands.

    All look at the last ``n`` rows, fewer at a series' start. The median bands are
    ``width`` scaled median deviations away; one wrong price moves neither much. The
    closes in view are ``n`` numbers a row, sorted where they are.
    """

    def passes(rows: DataFrame, k) -> DataFrame:
        last = S.last_rows(k, n)
        rows = rows.withColumns({
            "_view": F.collect_list("close").over(last), f"sma_{n}": F.avg("close").over(last), "_sd": F.stddev_samp("close").over(last),
        })
        return rows.withColumn(f"median_{n}", _median(F.col("_view")))

    middle = f"median_{n}"
    rows = blocked_apply(bars.select(*keys, *SERIES_ORDER), passes, n - 1, [middle, "_view", f"sma_{n}", "_sd"], keys, **kw)
    rows = rows.withColumn(f"mad_{n}", _median(F.transform("_view", lambda x: F.abs(x - F.col(middle)))))
    band = lambda centre, spread, sign, name: (F.col(centre) + sign * width * F.col(spread)).alias(name)
    rows = rows.withColumn("_spread", NORMAL_SCALE * F.col(f"mad_{n}"))
    return rows.select(
        *keys, "ts", "close", middle, f"mad_{n}", band(middle, "_spread", 1, "median_upper"), band(middle, "_spread", -1, "median_lower"),
        f"sma_{n}", band(f"sma_{n}", "_sd", 1, "band_upper"), band(f"sma_{n}", "_sd", -1, "band_lower"),
    )
