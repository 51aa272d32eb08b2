"""Statistics of any stretch of a series from stored summaries.

A series is summed up by hour, day, month and year. Any two times are then a handful of
whole years, months, days and hours, plus the seconds at either end, which are kept as
their closes. So a question about ten years takes some hundred small rows instead of
millions of bars.

Quantile sketches are large beside the bars they sum up, and there may be many more
requests than series. A series' summaries and its requests therefore meet in one task,
which answers them there, and no sketch of an answer is shuffled.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.time import epoch, truncate_ts
from candela.schema import SERIES_KEYS
from candela.storage import run_folder, stage

#: Units from fine to coarse. A unit's summaries are looked up by the next coarser one.
UNITS = ("HOUR", "DAY", "MONTH", "YEAR")
#: Size of the quantile sketches: their rank error is about 0.2% of the rows.
SKETCH_SIZE = 2000
#: Each unit with the next coarser one.
_LEVELS = tuple(zip(UNITS, (*UNITS[1:], None)))


def _floor(unit: str | None, ts: Column) -> Column:
    """Start of the unit that holds ``ts``; without a unit, one start for all times."""
    if unit is None:
        return epoch()
    if unit == "HOUR":
        return truncate_ts(ts, 3600)
    return (F.to_date(ts) if unit == "DAY" else F.trunc(F.to_date(ts), unit)).cast("timestamp_ntz")


def _ceiling(unit: str, ts: Column) -> Column:
    start = _floor(unit, ts)
    return F.when(start == ts, ts).otherwise(F.timestamp_add(unit, F.lit(1), start))


def _merged(parts: Column) -> Column:
    """Count, mean and sum of squared deviations of all parts together."""
    number = lambda v, name: v.cast("double").alias(name)

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        squares = a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n
        return F.struct(number(n, "n"), number(a["mean"] + apart * b["n"] / n, "mean"), number(squares, "squares"))

    return F.aggregate(parts, F.struct(number(F.lit(0), "n"), number(F.lit(0), "mean"), number(F.lit(0), "squares")), add)


def _sum_up(closes: DataFrame, group: list) -> DataFrame:
    """Summaries of raw closes."""
    n = F.count(F.lit(1)).cast("double")
    moments = F.struct(n.alias("n"), F.avg("close").alias("mean"), (F.var_pop("close") * n).alias("squares"))
    return closes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), moments.alias("moments"), F.min("close").alias("low"), F.max("close").alias("high"),
        F.kll_sketch_agg_double("close", SKETCH_SIZE).alias("sketch"),
    )


def _merge(summaries: DataFrame, group: list) -> DataFrame:
    """Summaries of summaries; a group holds a few hundred at most."""
    return summaries.groupBy(*group).agg(
        F.sum("n").alias("n"), _merged(F.collect_list("moments")).alias("moments"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )


def write_summaries(bars: DataFrame, folder: str, keys=SERIES_KEYS) -> None:
    """Store the closes of ``bars`` and their summaries by hour, day, month and year under ``folder``.

    Repeated rows count each time; bars without a time are left out. What was in the
    tables there is replaced.
    """
    start = F.col("start")
    closes = bars.filter(F.col("ts").isNotNull()).select(*keys, F.col("ts").alias("start"), "close", _floor("HOUR", F.col("ts")).alias("within"))
    closes.write.mode("overwrite").parquet(os.path.join(folder, "closes"))
    # All units of a series' year are summed up in the task that gets its closes.
    closes = bars.sparkSession.read.parquet(os.path.join(folder, "closes")).select(*keys, _floor("YEAR", start).alias("year"), "start", "close")
    units = [
        F.struct(F.lit(unit).alias("unit"), _floor(unit, start).alias("start"), _floor(coarser, start).alias("within")) for unit, coarser in _LEVELS
    ]
    rows = closes.repartition(*keys, "year").select(*keys, "year", "close", F.inline(F.array(*units)))
    summed = _sum_up(rows, [*keys, "year", "unit", "within", "start"]).drop("year")
    summed.write.mode("overwrite").parquet(os.path.join(folder, "summaries"))


def _pieces(requests: DataFrame, unit: str | None, coarser: str | None) -> DataFrame:
    """The stretches of each request to be made up of one unit: before and after its whole coarser units."""
    start, end = F.col("start_ts"), F.col("end_ts")
    low, high = (_ceiling(unit, start), _floor(unit, end)) if unit else (start, end)
    piece = lambda within, a, b: F.struct(within.alias("within"), a.alias("piece_start"), b.alias("piece_end"))
    pieces = [piece(_floor(None, start), low, high)]
    if coarser:
        first_whole, last_whole = _ceiling(coarser, start), _floor(coarser, end)
        pieces = [
            piece(_floor(coarser, start), low, F.least(high, first_whole)),
            F.when(first_whole <= last_whole, piece(last_whole, F.greatest(low, last_whole), high)),
        ]
    return requests.select("*", F.inline(F.array_compact(F.array(*pieces)))).filter("piece_start < piece_end")


def range_statistics(spark: SparkSession, folder: str, requests: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Statistics of close for each request (``keys, start_ts, end_ts`` and any names of its own).

    A request covers ``start_ts <= ts < end_ts``. Adds ``n_rows, avg_close, std_close``
    (sample standard deviation), ``min_close, max_close`` and the quantiles ``q05_close,
    q50_close, q95_close``, which are observed closes with a rank error of about 0.2%.
    Only what :func:`write_summaries` stored is read. Requests without rows have
    ``n_rows`` 0 and no statistics; equal requests give one row.
    """
    names, keys = requests.columns, list(keys)
    requests = stage(spark, requests.distinct(), run_folder(spark, "range_requests"))
    ends = _pieces(requests, None, UNITS[0])
    pieces = ends.withColumn("unit", F.lit("SECOND"))
    for unit, coarser in _LEVELS:
        pieces = pieces.unionByName(_pieces(requests, unit, coarser).withColumn("unit", F.lit(unit)))

    # Of the closes, only the hours in which a request begins or ends are needed.
    closes = spark.read.parquet(os.path.join(folder, "closes")).join(ends.select(*keys, "within").distinct(), [*keys, "within"], "left_semi")
    seconds = _sum_up(closes, [*keys, "within", "start"]).withColumn("unit", F.lit("SECOND"))
    stored = spark.read.parquet(os.path.join(folder, "summaries")).unionByName(seconds)
    # Both sides are dealt out by series alone: the join and the merging by request keep to that.
    parts = stored.repartition(*keys).join(pieces.repartition(*keys), [*keys, "unit", "within"])
    parts = parts.filter("start >= piece_start and start < piece_end")
    merged = _merge(parts, names)
    quantile = lambda p, name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
    squares = F.when(F.col("n") > 1, F.sqrt(F.col("moments.squares") / (F.col("n") - 1)))
    answers = merged.select(
        *names, F.col("n").alias("n_rows"), F.col("moments.mean").alias("avg_close"), squares.alias("std_close"),
        F.col("low").alias("min_close"), F.col("high").alias("max_close"),
        quantile(0.05, "q05_close"), quantile(0.5, "q50_close"), quantile(0.95, "q95_close"),
    )
    return requests.join(answers, names, "left").fillna(0, ["n_rows"])
