"""Streaming hourly OHLCV bars with a lateness allowance.

Each micro-batch logs what it adds to every hour, and hours are put together when
the table is read. An hour is complete once something arrived after its allowance;
the clock is the time of arrival, so a bar stamped with a wrong time can't close
the hours of others. The stream itself keeps no state.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.time import epoch_to_ts, ntz_literal, truncate_ts
from candela.operators.cleaning import valid_bars_strict
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.streaming.common import read_bar_stream, run

HOURLY_COLUMNS = (*SERIES_KEYS, "hour_start", "open", "high", "low", "close", "volume", "n_bars")


def _deadline(hour_start: F.Column, allowance_hours: int) -> F.Column:
    return F.timestamp_add("SECOND", F.lit(3600 * (1 + allowance_hours)), hour_start)


def counted_bars(raw: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Valid bars received at most ``allowance_hours`` after the end of their UTC hour."""
    valid = valid_bars_strict(raw).withColumn("ts", epoch_to_ts(F.col("epoch_s")))
    hour_start = truncate_ts(F.col("ts"), 3600)
    return valid.filter(F.col("received_at") <= _deadline(hour_start, allowance_hours))


def _log_batch(sink_dir: str, allowance_hours: int):
    def log(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folders.
        order = F.struct(*SERIES_ORDER)
        hours = counted_bars(batch, allowance_hours).groupBy(*SERIES_KEYS, truncate_ts(F.col("ts"), 3600).alias("hour_start")).agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        hours.write.mode("overwrite").parquet(os.path.join(sink_dir, "hours", f"batch_id={batch_id}"))
        newest = batch.agg(F.max("received_at").alias("newest"))
        newest.write.mode("overwrite").parquet(os.path.join(sink_dir, "arrivals", f"batch_id={batch_id}"))

    return log


def read_hours(spark: SparkSession, sink_dir: str, allowance_hours: int = 2) -> DataFrame:
    """Hourly bars of all hours whose lateness allowance has passed."""
    newest = spark.read.parquet(os.path.join(sink_dir, "arrivals")).agg(F.max("newest")).first()[0]
    hours = spark.read.parquet(os.path.join(sink_dir, "hours"))
    done = F.lit(False) if newest is None else _deadline(F.col("hour_start"), allowance_hours) < ntz_literal(newest)
    return hours.filter(done).groupBy(*SERIES_KEYS, "hour_start").agg(
        F.min("first")["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last")["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    ).select(*HOURLY_COLUMNS)


def stream_hourly_rollup(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    allowance_hours: int = 2,
    available_now: bool = True,
) -> DataFrame:
    """Hourly bars per series, each shown once its lateness allowance has passed.

    A bar counts if it arrives within ``allowance_hours`` after its hour ends, a
    rule per row, so the result does not depend on how arrivals are batched.
    Returns :func:`read_hours` of what has been logged under ``sink_dir``.
    """
    writer = (
        read_bar_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_log_batch(sink_dir, allowance_hours))
    )
    run(writer, available_now)
    return read_hours(spark, sink_dir, allowance_hours)
