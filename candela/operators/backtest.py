"""What trading by an indicator would have earned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.indicators import IndicatorParams, indicator_rows
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage

#: An RSI this close to a guide line counts as on it.
ON_THE_LINE = 1e-6


def backtest_rsi_rule(bars: DataFrame, oversold: float = 30.0, overbought: float = 70.0, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Per series: buy when the 14-bar RSI is oversold, sell when it is overbought, against holding.

    One position at a time, no costs; an open position ends at the last close.
    ``max_drawdown`` is the deepest fall of the account from its peak, as a share of it.

    After an oversold bar the account is always in, after an overbought one always
    out. So a block of bars needs to know only the last such bar before it and the
    open trade's price. Both are carried along one small row a block, as are the
    account's sum and peak; returns are summed as logarithms and stay finite.
    """
    keys, spark = list(keys), bars.sparkSession
    params = IndicatorParams(sma_periods=(1,), rsi_periods=(14,))
    rows = indicator_rows(bars.select(*keys, *SERIES_ORDER), keys, params, **kw)
    event = F.when(F.col("rsi_14") < oversold - ON_THE_LINE, 1).when(F.col("rsi_14") > overbought + ON_THE_LINE, -1)
    inside = S.block_window(keys)
    so_far, earlier = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(*keys, "_block", "_pos", "close", event.alias("event"))
    rows = rows.withColumn("event_before", F.last("event", ignorenulls=True).over(earlier))
    rows = stage(spark, rows, run_folder(spark, "backtest"))

    at = F.struct("_pos", "close", "event")
    signals = F.when(F.col("event").isNotNull(), at)
    blocks = rows.groupBy(*keys, "_block").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.min(signals).alias("signal"), F.max(signals)["event"].alias("final"),
        F.max(F.when((F.col("event") == 1) & (F.col("event_before") == -1), at))["close"].alias("bought"),
    )
    series = Window.partitionBy(*keys)
    past = series.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("event_carried", F.coalesce(F.last("final", ignorenulls=True).over(past), F.lit(-1)))
    first_buys = (F.col("signal.event") == 1) & (F.col("event_carried") == -1)
    bought = F.coalesce("bought", F.when(first_buys, F.col("signal.close")))
    blocks = blocks.withColumn("bought", bought).select(
        *keys, "_block", "event_carried", F.last("bought", ignorenulls=True).over(past).alias("bought_carried"),
        F.coalesce(F.lag("last.close").over(series.orderBy("_block")), F.col("first.close")).alias("close_carried"),
        F.max("last._pos").over(series).alias("end"),
    )

    rows = rows.join(blocks, [*keys, "_block"])
    was_in = F.coalesce("event_before", "event_carried") == 1
    previous = F.coalesce(F.lag("close").over(inside), F.col("close_carried"))
    rows = rows.withColumns({
        "buys": ~was_in & F.coalesce(F.col("event") == 1, F.lit(False)),
        "closes": F.when(F.col("_pos") == F.col("end"), was_in | (F.col("event") == 1)).otherwise(was_in & (F.col("event") == -1)),
        "gain": F.when(was_in, F.log("close") - F.log(previous)).otherwise(0.0),
    })
    entry = F.coalesce(F.last(F.when(F.col("buys"), F.col("close")), ignorenulls=True).over(so_far), F.col("bought_carried"))
    rows = rows.withColumns({"account": F.sum("gain").over(so_far), "wins": F.col("closes") & (F.col("close") > entry)})
    rows = rows.withColumn("fall", F.max("account").over(so_far) - F.col("account"))
    sums = rows.groupBy(*keys, "_block").agg(
        F.count_if("buys").alias("n_trades"), F.count_if("wins").alias("n_wins"), F.sum("gain").alias("gain"),
        F.max("account").alias("top"), F.min("account").alias("bottom"), F.max("fall").alias("fall"),
        F.min(F.struct("_pos", "close")).alias("first"), F.max(F.struct("_pos", "close")).alias("last"),
    )
    sums = sums.withColumn("start", F.coalesce(F.sum("gain").over(past), F.lit(0.0)))
    peak = F.coalesce(F.max(F.col("start") + F.col("top")).over(past), F.lit(0.0))
    sums = sums.withColumn("fall", F.greatest("fall", peak - F.col("start") - F.col("bottom")))
    out = sums.groupBy(*keys).agg(
        F.sum("n_trades").alias("n_trades"), F.sum("n_wins").alias("n_wins"), F.sum("gain").alias("strategy_log_return"),
        (F.log(F.max("last")["close"]) - F.log(F.min("first")["close"])).alias("hold_log_return"),
        (-F.expm1(-F.max("fall"))).alias("max_drawdown"),
    )
    return out
