"""A daily price index of the whole market, per quote asset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.rollups import daily_bars
from candela.schema import SERIES_KEYS


def market_index(bars: DataFrame, start: float = 100.0) -> DataFrame:
    """Per quote asset and day with trading: the market's logarithmic return and its index level.

    The members of a month are the series traded in the month before, weighted by their
    share of its turnover, so that no day's weights depend on that day. Turnover in
    different currencies can't be added: each quote asset (the text after a symbol's last
    ``-``) has its own index. A member without a bar on a day doesn't move then; its next
    move counts from its last close.
    """
    keys = list(SERIES_KEYS)
    quote = F.substring_index("symbol", "-", -1).alias("quote_asset")
    month = lambda day: F.trunc(day, "MONTH").alias("month")
    turnover = bars.groupBy(*keys, month(F.to_date("ts"))).agg(F.sum(F.col("close") * F.col("volume")).alias("turnover"))
    market = Window.partitionBy("quote_asset", "month")
    members = turnover.select(*keys, quote, F.add_months("month", 1).alias("month"), "turnover").select(
        *keys, "quote_asset", "month", (F.col("turnover") / F.sum("turnover").over(market)).alias("weight"), F.count("*").over(market).alias("n_members")
    )
    before = F.lag("close").over(Window.partitionBy(*keys).orderBy("day"))
    moves = daily_bars(bars).select(*keys, "day", month(F.col("day")), F.log(F.col("close") / before).alias("move"))
    days = moves.join(members, [*keys, "month"]).groupBy("quote_asset", "day").agg(
        F.first("n_members").alias("n_members"), F.count(F.lit(1)).alias("n_traded"), F.sum(F.col("weight") * F.col("move")).alias("log_return")
    )
    level = start * F.exp(F.sum("log_return").over(Window.partitionBy("quote_asset").orderBy("day")))
    return days.withColumn("index_level", level)
