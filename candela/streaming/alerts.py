"""Alerts on the RSI of series whose bars stream in."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from candela.functions.time import epoch, epoch_to_ts, ts_seconds
from candela.operators.backtest import ON_THE_LINE
from candela.operators.cleaning import valid_bars_strict
from candela.operators.worker_code import ship_package_code
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.streaming.common import read_bar_stream, run

ZONES = ("neutral", "overbought", "oversold")

#: What is remembered of a series: its newest time and closes, and the stay it is in.
STATE = "last_seconds long, closes array<double>, zone int, stay_rows long, entered long"
ALERTS = "venue string, symbol string, zone string, entered long, alerted long, close double, rsi double"


def rsi_of(closes: np.ndarray, n_new: int, period: int) -> np.ndarray:
    """RSI of the last ``n_new`` closes from simple means over ``period`` changes, 100 without losses."""
    changes = np.concatenate([np.zeros(period), np.diff(closes)])
    frames = np.lib.stride_tricks.sliding_window_view(changes, period)[-n_new:]
    gains, losses = np.maximum(frames, 0).sum(axis=1), np.maximum(-frames, 0).sum(axis=1)
    return np.where(losses > 0, 100 - 100 / (1 + gains / np.where(losses > 0, losses, 1)), 100.0)


def rsi_alerts(raw: DataFrame, rows: int = 3, period: int = 14, overbought: float = 70.0, oversold: float = 30.0) -> DataFrame:
    """Stream of alerts: one when a series has been overbought or oversold for ``rows`` bars on end.

    Only valid bars later than all earlier ones of their series count, so a late or
    repeated bar changes nothing and no alert is withdrawn. Bars of one batch are taken in
    order of arrival, then in series order; batches must come in order of arrival. The state
    of a series is ``period`` closes and the stay it is in. A task holds one series' bars
    of one batch.
    """

    def follow(key, batches, state):
        bars = pd.concat(list(batches)).sort_values(["received_at", "seconds", *SERIES_ORDER[1:]], na_position="first")
        last, closes, zone, stay, entered = state.get if state.exists else (None, [], 0, 0, None)
        seconds = bars["seconds"].to_numpy()
        newest = np.maximum.accumulate(seconds)
        before = np.concatenate([[seconds[0] - 1 if last is None else last], newest[:-1]])
        counted = seconds > (before if last is None else np.maximum(before, last))
        seconds, prices = seconds[counted], bars["close"].to_numpy()[counted]
        if not len(seconds):
            return
        known = np.concatenate([closes, prices])
        rsi = rsi_of(known, len(prices), period)
        found = []
        for at, price, value in zip(seconds.tolist(), prices.tolist(), rsi.tolist()):
            now = 1 if value > overbought + ON_THE_LINE else 2 if value < oversold - ON_THE_LINE else 0
            if now != zone or entered is None:
                zone, stay, entered = now, 0, at
            stay += 1
            if zone and stay == rows:
                found.append((*key, ZONES[zone], entered, at, price, value))
        state.update((int(seconds[-1]), known[-period:].tolist(), zone, stay, entered))
        if found:
            yield pd.DataFrame(found, columns=["venue", "symbol", "zone", "entered", "alerted", "close", "rsi"])

    ship_package_code()
    timed = valid_bars_strict(raw).withColumn("ts", epoch_to_ts(F.col("epoch_s"))).filter(F.col("ts").isNotNull())
    bars = timed.select(*SERIES_KEYS, ts_seconds(F.col("ts")).alias("seconds"), *SERIES_ORDER[1:], "received_at")
    found = bars.groupBy(*SERIES_KEYS).applyInPandasWithState(follow, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout)
    time = lambda c: F.timestamp_add("SECOND", F.col(c), epoch())
    return found.select(
        *SERIES_KEYS, "zone", time("entered").alias("entered_ts"), time("alerted").alias("alert_ts"), "close", F.col("rsi").alias(f"rsi_{period}")
    )


def stream_rsi_alerts(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int = 1000,
    state_partitions: int | None = None,
    **rule,
) -> DataFrame:
    """Append each alert of :func:`rsi_alerts` once to a Parquet table at ``sink_dir``; return the table.

    The file sink and its checkpoint lose and double nothing across restarts. Files that
    arrive together and overlap in time must fit in one batch (``files_per_trigger``).
    """
    writer = (
        rsi_alerts(read_bar_stream(spark, source_dir, files_per_trigger), **rule)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    run(writer, available_now, spark, state_partitions)
    return spark.read.parquet(sink_dir)
