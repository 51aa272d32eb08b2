"""Analyses that join clean bars with the instrument and venue lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.schema import SERIES_KEYS


def listing_violations(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars of unknown symbols, or traded before listing or after delisting (UTC dates)."""
    inst = broadcast_if_small(
        instruments.select("symbol", "listed_on", "delisted_on", F.lit(True).alias("_known"))
    )
    day = F.to_date("ts")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_symbol")
        .when(day < F.col("listed_on"), "before_listing")
        .when(F.col("delisted_on").isNotNull() & (day > F.col("delisted_on")), "after_delisting")
    )
    return (
        bars.join(inst, "symbol", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("venue", "symbol", "ts", "close", "volume", "reason")
    )


def quote_asset_yearly_volume(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per quote asset and year: series count, bar count and turnover (sum of close * volume)."""
    inst = broadcast_if_small(instruments.select("symbol", "quote_asset"))
    return (
        bars.join(inst, "symbol")
        .groupBy("quote_asset", "year")
        .agg(
            F.count_distinct(*SERIES_KEYS).alias("n_series"),
            F.count(F.lit(1)).alias("n_bars"),
            F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        )
    )


def venue_local_weekday_stats(bars: DataFrame, venues: DataFrame) -> DataFrame:
    """Per series and weekday in the venue's own time zone (daylight saving included)."""
    ven = broadcast_if_small(venues.select("venue", "time_zone"))
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("ts"))
    return (
        bars.join(ven, "venue")
        .withColumn("local_day_of_week", F.dayofweek(local))
        .groupBy(*SERIES_KEYS, "local_day_of_week")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.avg("close").alias("avg_close"),
            F.avg("volume").alias("avg_volume"),
        )
    )


def venue_session_stats(bars: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue, local trading day and quote asset: bars, active symbols and turnover.

    Days are cut in the venue's own time zone (daylight saving included). Turnover
    in different currencies can't be added, hence the quote asset: the text after the
    symbol's last ``-``. Bars of unknown venues are left out.
    """
    ven = broadcast_if_small(venues.select("venue", "time_zone"))
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("ts"))
    day = ["venue", "local_day", "quote_asset"]
    return (
        bars.join(ven, "venue")
        .withColumn("local_day", F.to_date(local))
        .groupBy("venue", "local_day", "symbol")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("close") * F.col("volume")).alias("t"))
        .withColumn("quote_asset", F.substring_index("symbol", "-", -1))
        .groupBy(*day)
        .agg(F.sum("n").alias("n_bars"), F.count(F.lit(1)).alias("n_symbols"), F.sum("t").alias("turnover"))
    )
