"""Indicators as they were known at the end of each day, before later corrections.

Every version of a bar is known from the day it was received until a later version
replaces it. Indicators at the end of a day need only the latest bars known then. Each
month of days is therefore looked at by itself, with the versions that were valid in it
and recent enough: those from the time on after which enough bars had arrived before the
month and were never replaced.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.time import epoch, ts_seconds
from candela.functions.numeric import is_finite
from candela.operators.cleaning import with_event_time
from candela.operators.indicators import IndicatorParams, with_indicators
from candela.operators.joins import broadcast_if_small
from candela.schema import BAR_VALUES, SERIES_KEYS
from candela.storage import run_folder, stage

#: Bars that the slowest of the indicators looks at.
REACH = 26
_NEVER = 2**31 - 1


def bar_versions(raw: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Each bar's versions: the values known from the end of day ``known`` until that of day ``replaced``.

    Days count from 1970; ``replaced`` is NULL for the last version. Of several versions
    received on one day the last counts, with the same choice among equals as
    :func:`candela.operators.cleaning.dedupe_bars`. A version with an unusable value
    replaces the one before and is itself left out.
    """
    timed = with_event_time(raw).filter("ts is not null and received_at is not null")
    last = F.max(F.struct("received_at", "close", "volume", "open", "high", "low")).alias("v")
    daily = timed.groupBy(*keys, "ts", F.unix_date(F.to_date("received_at")).alias("known")).agg(last)
    replaced = F.lead("known").over(Window.partitionBy(*keys, "ts").orderBy("known"))
    usable = reduce(lambda a, b: a & b, (is_finite(F.col(c)) & (F.col(c) > 0) for c in BAR_VALUES))
    versions = daily.select(*keys, "ts", *(F.col(f"v.{c}").alias(c) for c in BAR_VALUES), "known", replaced.alias("replaced"))
    return versions.filter(F.coalesce(usable, F.lit(False)))


def _months(raw: DataFrame, versions: DataFrame, keys: list) -> DataFrame:
    """Each series' months with arrivals: their days as bits, and the time ``since`` which bars matter to them."""
    month = lambda day: F.trunc(day, "MONTH").alias("month")
    received = F.to_date("received_at")
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(received))
    days = raw.filter("received_at is not null").groupBy(*keys, month(received)).agg(F.bit_or(day).alias("days"))
    lasting = versions.filter("replaced is null").select(*keys, month(F.date_from_unix_date("known")), "ts")
    place = F.row_number().over(Window.partitionBy(*keys, "month").orderBy(F.desc("ts")))
    newest = lasting.withColumn("place", place).filter(F.col("place") <= REACH)
    newest = newest.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("ts"))
    in_order = Window.partitionBy(*keys).orderBy("month")
    earlier = F.reverse(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "ts"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    enough = F.aggregate(
        earlier, none,
        lambda a, b: F.when(a["n"] >= REACH, a).otherwise(F.struct((a["n"] + b["n"]).alias("n"), F.least(a["ts"], b["ts"]).alias("ts"))),
    )
    months = days.join(newest, [*keys, "month"], "left").withColumn("found", enough)
    # What was enough for a month stays enough for all later ones.
    since = F.max(F.when(F.col("found.n") >= REACH, F.col("found.ts"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return months.select(*keys, "month", "days", since.alias("since"))


def _at_day_ends(needed: DataFrame, keys: list) -> DataFrame:
    """Indicators at the end of each of a month's ``days``, from the versions valid then."""
    version = F.struct("seconds", "close", "known", "replaced")
    months = needed.groupBy(*keys, "month", "days").agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))
    first = F.unix_date("month")
    days = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda k: F.getbit("days", k) == 1)

    def newest(day):
        return F.slice(F.filter("versions", lambda v: (v["known"] <= day) & (day < v["replaced"])), 1, REACH)

    ends = F.transform(days, lambda k: F.struct((first + k - 1).alias("day"), newest(first + k - 1).alias("bars")))
    ends = months.select(*keys, F.inline(ends)).filter(F.size("bars") > 0)

    # The newest close comes first; a series' first bar counts as no change.
    closes = F.col("bars.close")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = lambda n: total(F.slice(closes, 1, n)) / F.least(F.size(closes), F.lit(n))
    changes = F.zip_with(F.slice(closes, 1, 14), F.slice(closes, 2, 14), lambda a, b: F.coalesce(a - b, F.lit(0.0)))
    ends = ends.select(
        *keys, "day", F.col("bars")[0]["seconds"].alias("seconds"), closes[0].alias("close"), mean(20).alias("sma_20"),
        (mean(12) - mean(REACH)).alias("macd"), changes.alias("changes"),
    )
    gain, loss = (total(F.transform("changes", lambda c: F.greatest(c * sign, F.lit(0.0)))) for sign in (1, -1))
    ends = ends.withColumns({"gain": gain, "loss": loss})
    return ends.withColumn("rsi_14", F.when(F.col("loss") > 0, 100 - 100 / (1 + F.col("gain") / F.col("loss"))).otherwise(100.0))


def indicators_as_of(raw: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series and day with arrivals: its newest bar's indicators as known at the end of that day and now.

    ``raw`` is the table of received bars with all its corrections; no outlier rule
    applies. The ``now_`` columns hold today's values at the same time, NULL if that bar
    has been withdrawn. A day before the first usable bar has no row.
    """
    spark, keys = raw.sparkSession, list(keys)
    versions = stage(spark, bar_versions(raw, keys), run_folder(spark, "bar_versions"))
    months = stage(spark, _months(raw, versions, keys), run_folder(spark, "bar_months"))
    first = F.date_from_unix_date("known")
    in_use = (F.col("month") >= F.trunc(first, "MONTH")) & (F.col("replaced").isNull() | (F.col("month") <= F.date_from_unix_date("replaced")))
    recent = F.col("since").isNull() | (F.col("ts") >= F.col("since"))
    needed = versions.join(broadcast_if_small(months), keys).filter(in_use & recent).select(
        *keys, "month", "days", ts_seconds(F.col("ts")).alias("seconds"), "close", "known",
        F.coalesce("replaced", F.lit(_NEVER)).alias("replaced"),
    )
    then = _at_day_ends(needed, keys)
    then = then.withColumn("ts", F.timestamp_add("SECOND", F.col("seconds"), epoch()))
    names = ["close", "sma_20", "macd", "rsi_14"]
    params = IndicatorParams(sma_periods=(20,), rsi_periods=(14,))
    now = with_indicators(versions.filter("replaced is null").select(*keys, "ts", *BAR_VALUES), keys, params)
    now = now.select(*keys, "ts", *(F.col(c).alias(f"now_{c}") for c in names))
    out = then.join(now, [*keys, "ts"], "left")
    return out.select(*keys, F.date_from_unix_date("day").alias("as_of"), "ts", *names, *(f"now_{c}" for c in names))
