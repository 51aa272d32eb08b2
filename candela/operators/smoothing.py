"""Exponentially smoothed indicators: textbook MACD (EMA) and Wilder's RSI.

These are recursions over a series' whole history, so they cannot be written
as finite window frames. They are linear, though: the averages at the end of a
run of rows are a fixed multiple of those at its start plus a part that depends
on the run alone. A series is therefore cut into blocks
(:mod:`candela.operators.series`); every block is smoothed from zero to get its
own part, the parts are chained in order of the blocks (one small row each),
and each block then runs again from its exact start. No history is cut off and
no task holds more than a block.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.worker_code import ship_package_code
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage


def smoothed(values: np.ndarray, alpha: float, start: float | None = None) -> np.ndarray:
    """``alpha * x + (1 - alpha) * previous``, from ``start`` or from the first value."""
    if start is not None:
        values = np.concatenate([[start], values])
    out = pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    return out if start is None else out[1:]


def wilder(values: np.ndarray, n: int, start: float | None = None) -> np.ndarray:
    """Wilder smoothing: ``(previous * (n - 1) + x) / n``, from ``start`` if given.

    Else NULL before row ``n`` and on row ``n`` the mean of rows ``1..n``.
    """
    if start is not None:
        return smoothed(values, 1.0 / n, start)
    out = np.full(len(values), np.nan)
    if len(values) > n:
        out[n:] = smoothed(np.concatenate([[values[1 : n + 1].mean()], values[n + 1 :]]), 1.0 / n)
    return out


def _smooth_blocks(
    bars: DataFrame,
    keys: tuple,
    averages: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray],
    step: np.ndarray,
    names: list[str],
    block_rows: int,
    bucket_seconds: int,
) -> DataFrame:
    """``keys, ts, close`` and the averages ``names`` of every bar.

    ``averages(close, change, start)`` gives one row of averages per bar, from the
    averages before the first bar (None at the start of a series). ``step`` is the
    matrix that takes one row's averages to the next where all prices are zero.
    """
    lay = S.layout(bars.select(*keys, *SERIES_ORDER), keys, SERIES_ORDER, bucket_seconds)
    rows = S.blocked_rows(lay, 1, block_rows)
    change = F.col("close") - F.lag("close").over(S.block_window(keys))
    rows = rows.withColumn("_change", F.coalesce(change, F.lit(0.0))).filter("_own")
    rows = stage(
        bars.sparkSession, rows.select(*keys, "_block", "_pos", "ts", "close", "_change"), run_folder(bars.sparkSession, "smoothing")
    )

    def run(pdf: pd.DataFrame, start: np.ndarray | None) -> tuple[pd.DataFrame, np.ndarray]:
        pdf = pdf.sort_values("_pos")
        return pdf, averages(pdf["close"].to_numpy(), pdf["_change"].to_numpy(), start)

    def block_part(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, values = run(pdf, np.zeros(len(names)) if pdf["_block"].iloc[0] else None)
        return pdf[block].tail(1).assign(_rows=len(pdf), **dict(zip(names, values[-1])))

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        ends, sizes = pdf[names].to_numpy(), pdf["_rows"].to_numpy()
        over_block = {n: np.linalg.matrix_power(step, int(n)) for n in set(sizes)}
        for k in range(1, len(ends)):
            ends[k] += over_block[sizes[k]] @ ends[k - 1]
        before = np.vstack([np.full(len(names), np.nan), ends[:-1]])
        return pdf[block].assign(**dict(zip(names, before.T)))

    def final(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf, values = run(pdf, start[names].to_numpy()[0] if start["_block"].iloc[0] else None)
        return pdf[[*keys, "ts", "close"]].assign(**dict(zip(names, values.T)))

    ship_package_code()
    block = [*keys, "_block"]
    key_schema = "".join(f"{k} {bars.schema[k].dataType.simpleString()}, " for k in keys)
    columns = ", ".join(f"{c} double" for c in names)
    parts = rows.groupBy(*block).applyInPandas(block_part, f"{key_schema}_block long, _rows long, {columns}")
    starts = parts.groupBy(*keys).applyInPandas(chain, f"{key_schema}_block long, {columns}")
    return (
        rows.groupBy(*block)
        .cogroup(starts.groupBy(*block))
        .applyInPandas(final, f"{key_schema}ts timestamp_ntz, close double, {columns}")
    )


def ema_macd(
    bars: DataFrame,
    keys=SERIES_KEYS,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per series: ``ema_fast``, ``ema_slow``, ``macd``, ``macd_signal`` (EMA of macd
    starting at the first row's macd) and ``macd_hist``; one row per bar."""
    keys = tuple(keys)
    af, asl, asg = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    step = np.array([[1 - af, 0, 0], [0, 1 - asl, 0], [asg * (1 - af), -asg * (1 - asl), 1 - asg]])

    def averages(close, change, start):
        first, second, third = (None, None, None) if start is None else start
        ef, es = smoothed(close, af, first), smoothed(close, asl, second)
        return np.column_stack([ef, es, smoothed(ef - es, asg, third)])

    fcol, scol = f"ema_{fast}", f"ema_{slow}"
    out = _smooth_blocks(bars, keys, averages, step, [fcol, scol, "macd_signal"], block_rows, bucket_seconds)
    out = out.withColumn("macd", F.col(fcol) - F.col(scol)).withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return out.select(*keys, "ts", "close", fcol, scol, "macd", "macd_signal", "macd_hist")


def wilder_rsi(
    bars: DataFrame,
    keys=SERIES_KEYS,
    n: int = 14,
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per series: Wilder-smoothed average gain and loss and ``rsi_wilder_n``.

    Gains and losses are as in the simple RSI (both 0 on the first row);
    averages are NULL before row ``n``. A block holds more than ``n`` rows.
    """
    keys = tuple(keys)

    def averages(close, change, start):
        gain, loss = (None, None) if start is None else start
        return np.column_stack([wilder(np.maximum(change, 0.0), n, gain), wilder(np.maximum(-change, 0.0), n, loss)])

    step = np.eye(2) * (1 - 1.0 / n)
    out = _smooth_blocks(bars, keys, averages, step, ["avg_gain", "avg_loss"], max(block_rows, n + 1), bucket_seconds)
    gain, loss = F.col("avg_gain"), F.col("avg_loss")
    rsi = F.when(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss)).when(loss.isNotNull(), 100.0)
    return out.withColumn(f"rsi_wilder_{n}", rsi)
