"""Rolling technical indicators with row-count frames over whole series.

Definitions (``last(n)`` is the current row and up to ``n - 1`` rows before it
in series order, fewer at the start; frames count rows, not time):

* ``sma_n``      mean close over ``last(n)``; no warm-up NULLs.
* ``stddev_20``  sample sd of close over ``last(20)``; NULL on the first row.
* bands          ``sma_20 +/- 2 * stddev_20``.
* ``macd``       ``sma_12 - sma_26`` (simple means); ``macd_signal`` is the
  mean of macd over ``last(9)``; ``macd_hist = macd - macd_signal``.
* ``rsi_n``      from the means ``G``, ``L`` of gains and losses over
  ``last(n)``: ``100 - 100 / (1 + G / L)`` if ``L > 0`` else 100. Gain and
  loss are the positive part and the size of the negative part of the change
  from the previous close, both 0 on the first row.

All passes run in one shuffle: rows are laid out in overlapping blocks
(:mod:`candela.operators.series`) and every window shares the
``(series, block)`` partitioning and position order.

A window adds up each row's frame anew, some 300 values a row. ``in_arrays`` adds up the
same values in the same order for all rows of a block at once, with equal results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candela.functions.time import ts_seconds
from candela.operators import series as S
from candela.operators.worker_code import ship_package_code
from candela.schema import SERIES_KEYS, SERIES_ORDER


@dataclass(frozen=True)
class IndicatorParams:
    sma_periods: tuple = (7, 12, 14, 20, 26, 30, 90)
    band_period: int = 20
    band_width: float = 2.0
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    rsi_periods: tuple = (14, 30)

    @property
    def reach(self) -> int:
        """Earliest row (counted back from the current one) any output depends on."""
        return max(
            max(self.sma_periods) - 1,
            self.band_period - 1,
            (self.macd_slow - 1) + (self.macd_signal - 1),
            (self.macd_fast - 1) + (self.macd_signal - 1),
            max(self.rsi_periods),
        )

    def columns(self) -> list[str]:
        return (
            [f"sma_{n}" for n in self.sma_periods]
            + [f"stddev_{self.band_period}", "band_upper", "band_lower", "macd", "macd_signal", "macd_hist"]
            + [f"rsi_{n}" for n in self.rsi_periods]
        )


DEFAULT_PARAMS = IndicatorParams()

INDICATOR_COLUMNS = tuple(DEFAULT_PARAMS.columns())


def _indicator_passes(rows: DataFrame, keys, p: IndicatorParams) -> DataFrame:
    def last(n):
        return S.last_rows(keys, n)

    w = S.block_window(keys)
    sma = {n: F.avg("close").over(last(n)) for n in p.sma_periods}

    def mean_of(n):
        # Reuse an SMA column when the period is one of them.
        return F.col(f"sma_{n}") if n in p.sma_periods else F.avg("close").over(last(n))

    first = rows.withColumns(
        {
            **{f"sma_{n}": c for n, c in sma.items()},
            f"stddev_{p.band_period}": F.stddev_samp("close").over(last(p.band_period)),
            "_change": F.col("close") - F.lag("close", 1).over(w),
        }
    ).withColumns(
        {"_band_mean": mean_of(p.band_period), "_fast": mean_of(p.macd_fast), "_slow": mean_of(p.macd_slow)}
    )
    second = first.withColumns(
        {
            "macd": F.col("_fast") - F.col("_slow"),
            "_gain": F.when(F.col("_change") > 0, F.col("_change")).otherwise(F.lit(0.0)),
            "_loss": F.when(F.col("_change") < 0, -F.col("_change")).otherwise(F.lit(0.0)),
        }
    )
    third = second.withColumns(
        {
            "macd_signal": F.avg("macd").over(last(p.macd_signal)),
            **{f"_g{n}": F.avg("_gain").over(last(n)) for n in p.rsi_periods},
            **{f"_l{n}": F.avg("_loss").over(last(n)) for n in p.rsi_periods},
        }
    )
    return _from_frames(third, p)


def _from_frames(rows: DataFrame, p: IndicatorParams) -> DataFrame:
    """The indicators that follow from figures of the same row."""
    sd = F.lit(p.band_width) * F.col(f"stddev_{p.band_period}")
    rsi = {
        f"rsi_{n}": F.when(
            F.col(f"_l{n}") > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col(f"_g{n}") / F.col(f"_l{n}"))
        ).otherwise(F.lit(100.0))
        for n in p.rsi_periods
    }
    bands = {"band_upper": F.col("_band_mean") + sd, "band_lower": F.col("_band_mean") - sd}
    return rows.withColumns({**bands, "macd_hist": F.col("macd") - F.col("macd_signal"), **rsi})


def trailing_mean(values: np.ndarray, n: int) -> np.ndarray:
    """Mean of each value and up to ``n - 1`` before it, added up from the oldest on."""
    total = np.zeros(len(values))
    for back in reversed(range(min(n, len(values)))):
        total[back:] += values[: len(values) - back]
    return total / np.minimum(np.arange(1, len(values) + 1), n)


def trailing_deviation(values: np.ndarray, n: int) -> pa.Array:
    """Sample standard deviation of each value and up to ``n - 1`` before it; NULL for a single value."""
    count, mean, squares = np.zeros((3, len(values)))
    for back in reversed(range(min(n, len(values)))):
        count[back:] += 1
        apart = values[: len(values) - back] - mean[back:]
        step = apart / count[back:]
        mean[back:] += step
        squares[back:] += apart * (apart - step)
    return pa.array(np.sqrt(squares / np.maximum(count - 1, 1)), mask=count < 2)


def _array_passes(rows: DataFrame, keys, p: IndicatorParams) -> DataFrame:
    """What :func:`_indicator_passes` adds, from arrays of one block's closes."""

    def frames(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.argsort(block["_pos"].to_numpy())))
        close = block["close"].to_numpy()
        change = np.diff(close, prepend=close[:1])
        gain, loss = np.where(change > 0, change, 0.0), np.where(change < 0, -change, 0.0)
        mean = {n: trailing_mean(close, n) for n in {*p.sma_periods, p.band_period, p.macd_fast, p.macd_slow}}
        macd = mean[p.macd_fast] - mean[p.macd_slow]
        found = [mean[n] for n in p.sma_periods] + [trailing_deviation(close, p.band_period), mean[p.band_period]]
        found += [macd, trailing_mean(macd, p.macd_signal)]
        found += [trailing_mean(part, n) for part in (gain, loss) for n in p.rsi_periods]
        for name, values in zip(names, found, strict=True):
            block = block.append_column(name, pa.array(values))
        return block

    names = [f"sma_{n}" for n in p.sma_periods] + [f"stddev_{p.band_period}", "_band_mean", "macd", "macd_signal"]
    names += [f"_{part}{n}" for part in "gl" for n in p.rsi_periods]
    ship_package_code()
    schema = StructType([*rows.schema.fields, *(StructField(name, DoubleType()) for name in names)])
    return _from_frames(rows.groupBy(*keys, "_block").applyInArrow(frames, schema), p)


def blocked_apply(
    bars: DataFrame,
    passes,
    reach: int,
    out_columns,
    keys=SERIES_KEYS,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
    tail: str | int | None = None,
) -> DataFrame:
    """Run window ``passes`` over overlapping blocks of each series.

    ``passes(rows, keys)`` adds columns using windows over
    :func:`candela.operators.series.block_window`, reaching at most ``reach``
    rows back. Returns the columns of ``bars``, ``out_columns``, ``_pos`` and
    ``_block``. ``tail`` restricts the rows produced (values are still
    computed over the whole history): an int ``n`` keeps each series' newest
    ``n`` rows, ``"latest_year"`` its greatest calendar year; bars before those
    rows and their warm-up are dropped before the first shuffle.
    """
    keys = tuple(keys)
    lay = S.layout(bars, keys, SERIES_ORDER, bucket_seconds, tail, reach)
    rows = S.blocked_rows(lay, reach, block_rows, lay.min_position)
    out = S.own_rows(passes(rows, keys), lay.min_position, keys)
    return out.select(*bars.columns, *out_columns, "_pos", "_block")


def indicator_rows(
    bars: DataFrame,
    keys=SERIES_KEYS,
    params: IndicatorParams = DEFAULT_PARAMS,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
    tail: str | int | None = None,
    in_arrays: bool = False,
) -> DataFrame:
    """Indicators for every row of ``bars`` plus ``_pos`` and ``_block``."""

    def passes(rows, k):
        return (_array_passes if in_arrays else _indicator_passes)(rows, k, params)

    return blocked_apply(bars, passes, params.reach, params.columns(), keys, block_rows, bucket_seconds, tail)


def _change_pass(rows: DataFrame, keys) -> DataFrame:
    prev = F.lag("close", 1).over(S.block_window(keys))
    return rows.withColumn("prev_close", prev).withColumn("change", F.col("close") - F.col("prev_close"))


def with_price_change(
    bars: DataFrame,
    keys=SERIES_KEYS,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Previous close in series order and the change from it; NULL on a series' first row."""
    out = blocked_apply(bars, _change_pass, 1, ["prev_close", "change"], keys, block_rows, bucket_seconds)
    return out.drop("_pos", "_block")


def with_indicators(
    bars: DataFrame,
    keys=SERIES_KEYS,
    params: IndicatorParams = DEFAULT_PARAMS,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
    tail: str | int | None = None,
    in_arrays: bool = False,
) -> DataFrame:
    """Clean bars plus every indicator column (see module docstring).

    ``in_arrays`` is faster on many bars; every close must be a finite number, as in clean bars.
    """
    rows = indicator_rows(bars, keys, params, block_rows, bucket_seconds, tail, in_arrays)
    return rows.drop("_pos", "_block")


def _subset(bars, params: IndicatorParams, columns, keys, block_rows, bucket_seconds, reach) -> DataFrame:
    def passes(rows, k):
        return _indicator_passes(rows, k, params)

    out = blocked_apply(bars, passes, reach, columns, keys, block_rows, bucket_seconds)
    return out.drop("_pos", "_block")


def with_sma(bars, periods=(7, 12, 14, 20, 26, 30, 90), keys=SERIES_KEYS, block_rows=S.DEFAULT_BLOCK_ROWS,
             bucket_seconds=S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Simple moving averages ``sma_n`` of close over ``last(n)``, no warm-up NULLs."""
    p = IndicatorParams(sma_periods=tuple(periods))
    return _subset(bars, p, [f"sma_{n}" for n in periods], keys, block_rows, bucket_seconds, max(periods) - 1)


def with_rolling_stddev(bars, period=20, keys=SERIES_KEYS, block_rows=S.DEFAULT_BLOCK_ROWS,
                        bucket_seconds=S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sample standard deviation ``stddev_n`` of close over ``last(n)``; NULL on a series' first row."""
    p = IndicatorParams(sma_periods=(period,), band_period=period)
    return _subset(bars, p, [f"stddev_{period}"], keys, block_rows, bucket_seconds, period - 1)


def with_bollinger(bars, period=20, width=2.0, keys=SERIES_KEYS, block_rows=S.DEFAULT_BLOCK_ROWS,
                   bucket_seconds=S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``sma_n``, ``stddev_n`` and bands at ``sma_n +/- width * stddev_n``."""
    p = IndicatorParams(sma_periods=(period,), band_period=period, band_width=width)
    cols = [f"sma_{period}", f"stddev_{period}", "band_upper", "band_lower"]
    return _subset(bars, p, cols, keys, block_rows, bucket_seconds, period - 1)


def with_macd(bars, fast=12, slow=26, signal=9, keys=SERIES_KEYS, block_rows=S.DEFAULT_BLOCK_ROWS,
              bucket_seconds=S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``macd = sma_fast - sma_slow`` (simple means), its ``signal``-row mean and the histogram."""
    p = IndicatorParams(sma_periods=(fast, slow), macd_fast=fast, macd_slow=slow, macd_signal=signal)
    reach = max(fast, slow) - 1 + signal - 1
    return _subset(bars, p, ["macd", "macd_signal", "macd_hist"], keys, block_rows, bucket_seconds, reach)


def with_rsi(bars, periods=(14, 30), keys=SERIES_KEYS, block_rows=S.DEFAULT_BLOCK_ROWS,
             bucket_seconds=S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rsi_n`` from simple means of gains and losses over ``last(n)``; 100 without losses."""
    p = IndicatorParams(sma_periods=(1,), rsi_periods=tuple(periods))
    return _subset(bars, p, [f"rsi_{n}" for n in periods], keys, block_rows, bucket_seconds, max(periods))


def rolling_vwap(bars: DataFrame, periods: tuple = DEFAULT_PARAMS.sma_periods, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Volume-weighted mean close ``vwap_n`` over the last ``n`` rows, fewer at a series' start."""

    def passes(rows, k):
        turnover = F.col("close") * F.col("volume")
        return rows.withColumns(
            {f"vwap_{n}": F.sum(turnover).over(S.last_rows(k, n)) / F.sum("volume").over(S.last_rows(k, n)) for n in periods}
        )

    names = [f"vwap_{n}" for n in periods]
    out = blocked_apply(bars.select(*keys, *SERIES_ORDER), passes, max(periods) - 1, names, keys, **kw)
    return out.select(*keys, "ts", "close", "volume", *names)


def indicator_gaps_report(
    bars: DataFrame, params: IndicatorParams = DEFAULT_PARAMS, gap_seconds: int = 3600, keys=SERIES_KEYS, **kw
) -> DataFrame:
    """Per series, how many values of each indicator rest on bars from both sides of a time gap.

    ``gap_sma_n`` also holds for the other figures over ``n`` rows. The MACD signal
    and the RSI reach further back than their periods.
    """
    spans = {f"gap_sma_{n}": n for n in params.sma_periods}
    spans["gap_macd_signal"] = params.macd_slow + params.macd_signal - 1
    spans |= {f"gap_rsi_{n}": n + 1 for n in params.rsi_periods}
    reach = max(spans.values()) - 1

    def passes(rows, k):
        seconds = ts_seconds(F.col("ts"))
        rows = rows.withColumn("_gap", seconds - F.lag(seconds).over(S.block_window(k)) > gap_seconds)
        latest = F.max(F.when(F.col("_gap"), F.col("_pos"))).over(S.last_rows(k, reach))
        return rows.withColumn("_since", F.col("_pos") - latest)

    rows = blocked_apply(bars.select(*keys, *SERIES_ORDER), passes, reach, ["_since"], keys, **kw)
    # A gap lies between its row and the one before, which must both be in the span.
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), *(F.count_if(F.col("_since") <= n - 2).alias(c) for c, n in spans.items())
    )
