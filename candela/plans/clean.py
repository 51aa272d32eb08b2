"""Clean bars: the base table of every analysis."""

from pyspark.sql import DataFrame, SparkSession

from candela.operators.cleaning import (
    filter_price_outliers,
    quarantine_invalid_bars,
    valid_bars_strict,
    with_bar_features,
    with_calendar,
    with_event_time,
)
from candela.schema import CLEAN_COLUMNS, SERIES_KEYS
from candela.sources.parquet import read_back, write_parquet


def enrich(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Event time, calendar parts and per-bar features, in the clean-bar column order."""
    return with_bar_features(with_calendar(with_event_time(valid))).select(*keys, *(c for c in CLEAN_COLUMNS if c not in SERIES_KEYS))


def clean_bars(raw: DataFrame, keys=SERIES_KEYS, k: float = 5.0, near_max: float = 0.95) -> DataFrame:
    """Strictly valid bars without low-price outliers, with time, calendar and features.

    Columns: venue, symbol, ts, open, high, low, close, volume, year, month,
    day, hour, day_of_week, bar_return, bar_range, log_volume. Repeated rows
    stay; ``received_at`` is dropped. With ``keys=()`` the table is one series
    without venue and symbol.
    """
    kept = filter_price_outliers(valid_bars_strict(raw), keys, k=k, near_max=near_max)
    return enrich(kept, keys)


def write_quarantine(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the rows the strict rule rejects, each with its first reason, to
    their own Parquet table at ``path`` (replacing it); return the table."""
    bad = quarantine_invalid_bars(raw)
    write_parquet(bad, path)
    return read_back(spark, path, bad)
