"""Whether settings chosen on the past would have paid afterwards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.backtest import ON_THE_LINE
from candela.operators.indicators import IndicatorParams, indicator_rows
from candela.schema import SERIES_KEYS, SERIES_ORDER
from candela.storage import run_folder, stage

#: RSI periods and lower guide lines to choose from, the usual setting first.
SETTINGS = tuple((period, lower) for period in (14, 30) for lower in (30, 20, 25, 35, 40))

#: Log returns this close to each other count as equal.
SAME_RETURN = 1e-9

#: Rows of a block, year and setting that one task reads along their series.
ROWS_PER_TASK = 100_000


def _segments(bars: DataFrame, settings, keys, **kw) -> DataFrame:
    """One row per series, year, block and setting: what it earns there, and what to carry on.

    After a bar below the lower line the account is always in, after one above the upper
    line always out. ``gain`` is what a start without a position earns; ``first_close`` is the
    close up to which an open position from before runs regardless; ``event`` the last signal.
    """
    periods = tuple(dict.fromkeys(period for period, _ in settings))
    params = IndicatorParams(sma_periods=(1,), rsi_periods=periods)
    rows = indicator_rows(bars.select(*keys, *SERIES_ORDER), keys, params, **kw).withColumn("year", F.year("ts"))
    inside = Window.partitionBy(*keys, "_block", "year").orderBy("_pos")
    events = {}
    for i, (period, lower) in enumerate(settings):
        rsi = F.col(f"rsi_{period}")
        events[f"event_{i}"] = F.when(rsi < lower - ON_THE_LINE, 1).when(rsi > 100 - lower + ON_THE_LINE, -1)
    rows = rows.filter(F.col("year").isNotNull()).select(*keys, "_block", "_pos", "year", "close", *(c.alias(n) for n, c in events.items()))
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "move": F.log("close") - F.log(F.lag("close").over(inside)),
        **{f"before_{name}": F.last(name, ignorenulls=True).over(earlier) for name in events},
    })
    figures = []
    for i, (name, (period, lower)) in enumerate(zip(events, settings)):
        signal = F.when(F.col(name).isNotNull(), F.struct("_pos", "close", name))
        gain = F.sum(F.when(F.col(f"before_{name}") == 1, F.col("move")).otherwise(0.0))
        figures.append(F.struct(
            F.lit(i).alias("setting"), F.lit(period).alias("period"), F.lit(lower).alias("lower_line"), gain.alias("gain"),
            F.min(signal)["close"].alias("first_close"), F.max(signal)[name].alias("event"),
        ))
    at = F.struct("_pos", "close")
    # Named in the order of the windows above, so that the rows aren't sorted again.
    blocks = rows.groupBy(*keys, "_block", "year").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.array(*figures).alias("figures"))
    return blocks.select(*keys, "year", "_block", "first", "last", F.inline("figures"))


def tune_rsi_rule(bars: DataFrame, settings=SETTINGS, keys=SERIES_KEYS, **kw) -> DataFrame:
    """Per series and year but its first: the RSI setting that earned most before, and what it earned then.

    A setting is a period and a lower guide line; the upper line lies as far below 100.
    The rule buys below the lower line and sells above the upper one, as in
    :func:`candela.operators.backtest.backtest_rsi_rule`. ``train_log_return`` is earned
    over all earlier years, ``test_log_return`` in the year itself, starting without a
    position. ``default_log_return`` is what the first setting earns there, ``hold_log_return``
    what holding does. Among equal settings the first wins. Bars without a time count
    for the RSI only.
    """
    keys, spark = list(keys), bars.sparkSession
    parts = stage(spark, _segments(bars, settings, keys, **kw), run_folder(spark, "rsi_settings"))
    # These rows take far less room in files than in memory, so their number decides how many tasks share them.
    parts = parts.repartition(max(1, -(-parts.count() // ROWS_PER_TASK)), *keys)

    def carried(in_order):
        """What a position still open from earlier parts of a window adds to a part."""
        past = in_order.rowsBetween(Window.unboundedPreceding, -1)
        was_in = F.last("event", ignorenulls=True).over(past) == 1
        until = F.log(F.coalesce("first_close", "last.close")) - F.log(F.last("last.close").over(past))
        return F.when(was_in, until).otherwise(0.0)

    # One small row per block, year and setting is left to be read along a series. One sort serves all steps up to the scores.
    history = Window.partitionBy(*keys, "setting")
    parts = parts.withColumn("at", F.col("last._pos")).withColumns({
        "running": F.col("gain") + carried(history.orderBy("year", "at")),
        "alone": F.col("gain") + carried(Window.partitionBy(*keys, "setting", "year").orderBy("at")),
    })
    years = parts.groupBy(*keys, "setting", "year").agg(
        F.first("period").alias("period"), F.first("lower_line").alias("lower_line"),
        F.sum("running").alias("running"), F.sum("alone").alias("test"), F.min("first").alias("first"), F.max("last").alias("last"),
    )
    train = F.sum("running").over(history.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
    years = years.withColumn("train", train).filter(F.col("train").isNotNull())
    scores = years.groupBy(*keys, "year").agg(
        F.array_sort(F.collect_list(F.struct("setting", "period", "lower_line", "train", "test"))).alias("scores"),
        F.max("train").alias("best"), (F.log(F.max("last")["close"]) - F.log(F.min("first")["close"])).alias("hold_log_return"),
    )
    chosen = F.filter("scores", lambda s: s["train"] >= F.col("best") - SAME_RETURN)[0]
    return scores.withColumn("chosen", chosen).select(
        *keys, "year", "chosen.period", "chosen.lower_line", F.col("chosen.train").alias("train_log_return"),
        F.col("chosen.test").alias("test_log_return"), F.col("scores")[0]["test"].alias("default_log_return"), "hold_log_return",
    )
