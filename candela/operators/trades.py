"""Minute bars, liquidity and feed checks from raw trades and quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import is_finite
from candela.functions.time import ntz_literal, truncate_ts
from candela.operators.cleaning import dedupe_bars
from candela.operators.patterns import latest_usable_bars
from candela.schema import BAR_VALUES, SERIES_KEYS

MINUTE_KEYS = (*SERIES_KEYS, "minute")


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades with a finite price and size above zero, with their ``minute``."""
    usable = [is_finite(F.col(c)) & (F.col(c) > 0) for c in ("price", "size")]
    return trades.filter(usable[0] & usable[1]).withColumn("minute", truncate_ts(F.col("traded_at"), 60))


def bars_from_trades(trades: DataFrame) -> DataFrame:
    """Minute bars per series with trade count, buy volume and average price.

    Trades are ordered by time, price and size; repeated trades count each time;
    minutes without a valid trade have no bar.
    """
    order = F.struct("traded_at", "price", "size")
    return (
        valid_trades(trades)
        .groupBy(*MINUTE_KEYS)
        .agg(
            F.min(order)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(order)["price"].alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.when(F.col("side") == "buy", F.col("size")).otherwise(0.0)).alias("buy_volume"),
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
        )
    )


def _differs(feed: str, rebuilt: str, tolerance: float) -> Column:
    return F.abs(F.col(f"f.{feed}") - F.col(f"t.{rebuilt}")) > F.lit(tolerance) * F.col(f"t.{rebuilt}")


def reconcile_bars_with_trades(raw: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare delivered minute bars with bars rebuilt from trades.

    One row per series and minute on either side, within the time that the trades
    span: ``no_feed_bar``, ``no_trades``, ``price_differs``, ``volume_differs`` or
    ``match``. Of several delivered bars in a minute the one with the latest time
    counts, each in its latest version.
    """
    rebuilt = bars_from_trades(trades)
    span = valid_trades(trades).agg(F.min("minute").alias("first"), F.max("minute").alias("last")).first()
    inside = F.lit(False)
    if span["first"] is not None:
        inside = F.col("minute").between(ntz_literal(span["first"]), ntz_literal(span["last"]))
    feed = dedupe_bars(raw).withColumn("minute", truncate_ts(F.col("ts"), 60)).filter(inside)
    for c in BAR_VALUES:
        feed = feed.filter(is_finite(F.col(c)))
    feed = feed.groupBy(*MINUTE_KEYS).agg(F.max(F.struct("ts", *BAR_VALUES)).alias("v")).select(*MINUTE_KEYS, "v.*")

    prices = [_differs(c, c, 1e-9) for c in ("open", "high", "low", "close")]
    status = (
        F.when(F.col("f.close").isNull(), "no_feed_bar")
        .when(F.col("t.close").isNull(), "no_trades")
        .when(prices[0] | prices[1] | prices[2] | prices[3], "price_differs")
        .when(_differs("volume", "volume", 1e-3), "volume_differs")
        .otherwise("match")
    )
    return feed.alias("f").join(rebuilt.alias("t"), list(MINUTE_KEYS), "full").select(
        *MINUTE_KEYS, status.alias("status"), F.col("f.close").alias("feed_close"), F.col("t.close").alias("trades_close"),
        F.col("f.volume").alias("feed_volume"), F.col("t.volume").alias("trades_volume"),
    )


def trades_with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Valid trades with the ``bid`` and ``ask`` in force, NULL before the first quote.

    Trades and quotes are merged in order of time within each hour of a series, so
    that a busy series spreads over many tasks; the last quote of every hour is
    carried into the following ones on a table with one row per series and hour.
    """
    good = is_finite(F.col("bid")) & is_finite(F.col("ask")) & (F.col("bid") > 0) & (F.col("bid") <= F.col("ask"))
    hour = lambda at: truncate_ts(F.col(at), 3600).alias("_hour")
    # At equal times the greatest bid counts, then the least ask.
    quote = F.struct(F.col("quoted_at").alias("at"), "bid", (-F.col("ask")).alias("less_ask"))
    quoted = quotes.filter(good).select(*SERIES_KEYS, hour("quoted_at"), F.col("quoted_at").alias("_at"), quote.alias("_quote"))
    traded = valid_trades(trades).select(*SERIES_KEYS, hour("traded_at"), F.col("traded_at").alias("_at"), "minute", "price", "size")

    hours = quoted.select(*SERIES_KEYS, "_hour", "_quote").unionByName(
        traded.select(*SERIES_KEYS, "_hour"), allowMissingColumns=True
    ).groupBy(*SERIES_KEYS, "_hour").agg(F.max("_quote").alias("_latest"))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*SERIES_KEYS, "_hour", F.max("_latest").over(earlier).alias("_carried"))

    # A range frame takes in quotes made at the very time of the trade.
    so_far = Window.partitionBy(*SERIES_KEYS, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = traded.unionByName(quoted, allowMissingColumns=True).withColumn("_own", F.max("_quote").over(so_far))
    found = merged.filter(F.col("price").isNotNull()).join(carried, [*SERIES_KEYS, "_hour"])
    found = found.withColumn("_quote", F.coalesce("_own", "_carried"))
    return found.select(
        *MINUTE_KEYS, F.col("_at").alias("traded_at"), "price", "size", F.col("_quote.bid").alias("bid"),
        (-F.col("_quote.less_ask")).alias("ask"),
    )


def liquidity_indicators(trades: DataFrame, quotes: DataFrame, rows: int = 20) -> DataFrame:
    """Spreads and trade counts per series and minute, with means over the last ``rows`` minutes traded.

    The effective spread is twice the distance of the price from the middle of the
    quote in force. The last window runs over at most one row per series and minute.
    """
    mid = (F.col("bid") + F.col("ask")) / 2
    minutes = trades_with_quotes(trades, quotes).groupBy(*MINUTE_KEYS).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.avg((F.col("ask") - F.col("bid")) / mid).alias("quoted_spread"),
        F.avg(2 * F.abs(F.col("price") - mid) / mid).alias("effective_spread"),
    )
    last = Window.partitionBy(*SERIES_KEYS).orderBy("minute").rowsBetween(1 - rows, 0)
    return minutes.select(
        "*", F.avg("n_trades").over(last).alias(f"trades_{rows}"), F.avg("effective_spread").over(last).alias(f"effective_spread_{rows}")
    )


def trade_bursts(trades: DataFrame, pause_seconds: int = 10) -> DataFrame:
    """Runs of valid trades with no pause longer than ``pause_seconds``, and how far each moved the price.

    ``price_effect`` compares a burst's last price with that of the series' trade before
    it, NULL for a series' first burst. Repeated trades count each time. Trades are put
    in order within each hour of a series; the last trade and the last beginning of a
    burst are carried over from earlier hours on a table with one row per hour.
    """
    keys, hour = list(SERIES_KEYS), truncate_ts(F.col("traded_at"), 3600)
    trade = F.struct("traded_at", "price", "size")
    rows = valid_trades(trades).select(*keys, hour.alias("_hour"), "traded_at", "price", "size", "side")
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, "_hour").agg(F.max(trade).alias("_latest"))
    hours = hours.select(*keys, "_hour", F.max("_latest").over(earlier).alias("_carried"))
    in_order = Window.partitionBy(*keys, "_hour").orderBy("traded_at", "price", "size")
    rows = rows.join(hours, [*keys, "_hour"]).withColumn("_before", F.coalesce(F.lag(trade).over(in_order), F.col("_carried")))
    pause_ends = F.timestamp_add("SECOND", F.lit(pause_seconds), F.col("_before.traded_at"))
    begins = F.col("_before").isNull() | (F.col("traded_at") > pause_ends)
    rows = rows.withColumn("_begin", F.when(begins, F.col("traded_at")))

    begun = rows.groupBy(*keys, "_hour").agg(F.max("_begin").alias("_begin"))
    begun = begun.select(*keys, "_hour", F.max("_begin").over(earlier).alias("_open"))
    # A range frame takes in equal trades, of which any may have come first.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max("_begin").over(so_far), F.col("_open"))
    rows = rows.join(begun, [*keys, "_hour"]).withColumn("start_at", start)
    before = F.max(F.when(F.col("_begin").isNotNull(), F.col("_before.price")))
    return rows.groupBy(*keys, "start_at").agg(
        F.max("traded_at").alias("end_at"), F.count(F.lit(1)).alias("n_trades"), F.sum("size").alias("volume"),
        F.sum(F.when(F.col("side") == "buy", F.col("size")).otherwise(0.0)).alias("buy_volume"),
        (F.max(trade)["price"] / before - 1).alias("price_effect"),
    )


def repair_bars(raw: DataFrame, trades: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """One sound bar per series and minute: the delivered one, or one rebuilt from trades.

    The rebuilt bar is taken where none was delivered or where a delivered price is more
    than ``tolerance`` of the rebuilt one away from it; ``source`` says which it was. Of
    several delivered bars in a minute the latest counts.
    """
    feed = latest_usable_bars(raw).withColumn("minute", truncate_ts(F.col("ts"), 60))
    feed = feed.groupBy(*MINUTE_KEYS).agg(F.max(F.struct("ts", *BAR_VALUES)).alias("f"))
    rebuilt = bars_from_trades(trades).select(*MINUTE_KEYS, F.struct(*BAR_VALUES).alias("t"))
    wrong = F.lit(False)
    for price in ("open", "high", "low", "close"):
        wrong = wrong | _differs(price, price, tolerance)
    rebuild = F.col("t").isNotNull() & (F.col("f").isNull() | wrong)
    values = [F.when(F.col("_rebuild"), F.col(f"t.{c}")).otherwise(F.col(f"f.{c}")).alias(c) for c in BAR_VALUES]
    rows = feed.join(rebuilt, list(MINUTE_KEYS), "full").withColumn("_rebuild", rebuild)
    return rows.select(*MINUTE_KEYS, *values, F.when(F.col("_rebuild"), "trades").otherwise("feed").alias("source"))
