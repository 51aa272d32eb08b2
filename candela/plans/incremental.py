"""Keeping the indicator table current from a growing bar table, in increments.

Rows of the raw bar table are consumed in increments of arrival time
(``received_at``). After each increment the table equals the technical
indicators of all rows received so far.

An increment changes a series from the day of its earliest new bar on. Only these days
are computed and written, after a warm-up of some earlier days. Older bars could only
change if the series' outlier limit moved past one of them. Each series' price
statistics, its lowest kept and its highest dropped close are remembered, which tells
when that happens; such a series is computed anew from its first bar.

Days go into a version folder of their own beside the older ones, and one marker file
then commits the version. Readers take each day of a series from the newest committed
version that covers it, so they see an increment whole or not at all; a version that was
cut short has no marker and is written anew.

The rows that a run takes in are first put into one folder for each increment, so that an
increment doesn't read the whole bar table to find its own.
"""

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.time import epoch_to_ts, ntz_literal, ts_seconds
from candela.operators.cleaning import valid_bars_strict, with_bar_features, with_calendar, with_event_time
from candela.operators.indicators import DEFAULT_PARAMS, INDICATOR_COLUMNS, with_indicators
from candela.operators.joins import broadcast_if_small
from candela.schema import CLEAN_COLUMNS, SERIES_KEYS, SERIES_ORDER
from candela.storage import remove_own_folder, run_folder, stage

EPOCH = dt.datetime(1970, 1, 1)
MICROSECOND = dt.timedelta(microseconds=1)
TABLE_COLUMNS = (*CLEAN_COLUMNS, *INDICATOR_COLUMNS)

#: The outlier rule of clean bars: standard deviations below the mean, share of the highest close.
DEVIATIONS, NEAR_MAX = 5.0, 0.95

#: Day of bars without a time, before all others.
UNTIMED_DAY = -(2**40)

#: Most rows in a file of incoming bars, so that many tasks share an increment.
FILE_ROWS = 250_000

#: What is remembered of a series; ``since`` is the first day that the version covers.
SERIES_STATE = (
    "venue string, symbol string, since long, n long, mean double, squares double, top double, kept_low double, dropped_high double"
)


@dataclass(frozen=True, order=True)
class Commit:
    """A committed version: its number, its latest arrival and how many rows arrived at that instant."""

    version: int
    latest: dt.datetime
    rows_at_latest: int

    @property
    def name(self) -> str:
        return f"{self.version}-{(self.latest - EPOCH) // MICROSECOND}-{self.rows_at_latest}"

    @classmethod
    def named(cls, name: str) -> "Commit":
        version, latest, rows = map(int, name.split("-"))
        return cls(version, EPOCH + latest * MICROSECOND, rows)


def _commit_files(spark: SparkSession, state_dir: str, name: str = ""):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(state_dir, "committed", name))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commits(spark: SparkSession, state_dir: str) -> list[Commit]:
    """All committed versions, oldest first."""
    path, fs = _commit_files(spark, state_dir)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(Commit.named(n) for n in names if n[:1].isdigit())


def _period(step: dt.timedelta) -> Column:
    return F.floor(ts_seconds(F.col("received_at")) / F.lit(step.total_seconds()))


def latest_arrivals(pending: DataFrame, step: dt.timedelta) -> list[tuple[dt.datetime, int]]:
    """The latest arrival in each period of length ``step`` that received rows, in order, and the period."""
    rows = pending.groupBy(_period(step).alias("period")).agg(F.max("received_at").alias("latest")).collect()
    return sorted((r["latest"], r["period"]) for r in rows if r["latest"] is not None)


def _stage_incoming(new: DataFrame, step: dt.timedelta, folder: str) -> DataFrame:
    """Write the valid rows of ``new`` to a folder for each ``period`` and read them back."""
    rows = valid_bars_strict(new).withColumn("period", _period(step))
    rows.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("period").parquet(folder)
    return new.sparkSession.read.schema(rows.schema).parquet(folder)


def _day(ts: Column) -> Column:
    return F.coalesce(F.floor(ts_seconds(ts) / 86400), F.lit(UNTIMED_DAY))


def _read_versions(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    """One of the tables kept by version, committed versions only."""
    done = [c.version for c in commits(spark, state_dir)]
    if not done:
        return spark.createDataFrame([], f"{schema}, version int")
    table = spark.read.schema(f"{schema}, version int").parquet(os.path.join(state_dir, name))
    return table.filter(F.col("version").isin(done))


def _covered(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per series and version: the days from ``since`` up to ``until`` (NULL: no end) that no later version covers."""
    later = Window.partitionBy(*SERIES_KEYS).orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    spans = _read_versions(spark, state_dir, "series", SERIES_STATE).withColumn("until", F.min("since").over(later))
    return spans.filter(F.col("until").isNull() | (F.col("until") > F.col("since")))


def _price_figures(bars: DataFrame) -> DataFrame:
    """Per series: count, mean, sum of squared deviations and maximum of close, and the earliest day."""
    n = F.count(F.lit(1))
    return bars.groupBy(*SERIES_KEYS).agg(
        n.alias("n"), F.avg("close").alias("mean"), (F.var_pop("close") * n).alias("squares"), F.max("close").alias("top"),
        F.min("day").alias("first_day"),
    )


def _limit() -> Column:
    """The lowest close that is kept. One bar, or equal ones, are near their maximum."""
    spread = F.sqrt(F.col("squares") / F.greatest(F.col("n") - 1, F.lit(1)))
    return F.least(F.col("mean") - DEVIATIONS * spread, NEAR_MAX * F.col("top"))


def _changed_series(arrived: DataFrame, new: DataFrame, state_dir: str, recount: bool) -> DataFrame:
    """The series that ``new`` bars belong to: their figures, ``limit`` and the day ``since`` which they change.

    ``anew`` series are computed from all their bars: an older bar's fate changes, or
    (``recount``) some new bars have been counted before.
    """
    keys, spark = list(SERIES_KEYS), arrived.sparkSession
    versions = _read_versions(spark, state_dir, "series", SERIES_STATE)
    before = ["n", "mean", "squares", "top", "kept_low", "dropped_high"]
    known = versions.groupBy(*keys).agg(F.max(F.struct("version", *before)).alias("old")).select(*keys, "old")
    both = _price_figures(new).join(known, keys, "left")
    seen, n, apart = F.coalesce("old.n", F.lit(0)), F.col("n"), F.coalesce(F.col("old.mean") - F.col("mean"), F.lit(0.0))
    both = both.select(
        *keys, "first_day", "old", (n + seen).alias("n"), (F.col("mean") + apart * seen / (n + seen)).alias("mean"),
        (F.col("squares") + F.coalesce("old.squares", F.lit(0.0)) + apart * apart * n * seen / (n + seen)).alias("squares"),
        F.greatest("top", "old.top").alias("top"),
    ).withColumn("limit", _limit())
    moved = (F.col("limit") > F.col("old.kept_low")) | F.coalesce(F.col("limit") <= F.col("old.dropped_high"), F.lit(False))
    anew = F.col("old").isNotNull() & (F.lit(recount) | moved | (F.col("first_day") == UNTIMED_DAY))
    both = stage(spark, both.withColumn("anew", anew), run_folder(spark, "changed_series"))

    again = both.filter("anew").select(*keys)
    figures = _price_figures(arrived.join(again, keys, "left_semi")).withColumns({"limit": _limit(), "anew": F.lit(True)})
    series = both.filter("not anew").unionByName(figures, allowMissingColumns=True)
    first = F.when(F.col("old").isNull(), F.lit(UNTIMED_DAY)).otherwise(F.col("first_day"))
    series = stage(spark, series.withColumn("since", first), run_folder(spark, "changed_series"))

    # The closes next to the limit, among the bars that weren't counted before.
    bars = new.join(series.filter("not anew").select(*keys, "limit"), keys)
    bars = bars.unionByName(arrived.join(series.filter("anew").select(*keys, "limit"), keys))
    kept = F.col("close") >= F.col("limit")
    edges = bars.groupBy(*keys).agg(F.min(F.when(kept, F.col("close"))).alias("low"), F.max(F.when(~kept, F.col("close"))).alias("high"))
    return series.join(edges, keys).withColumns(
        {"kept_low": F.least("low", "old.kept_low"), "dropped_high": F.greatest("high", "old.dropped_high")}
    )


def _warm_up(series: DataFrame, state_dir: str) -> DataFrame:
    """Add ``read_from``, the day from which a series' bars must be read to compute those from ``since`` on."""
    keys, spark = list(SERIES_KEYS), series.sparkSession
    days = _read_versions(spark, state_dir, "days", "venue string, symbol string, day long, bars long")
    days = days.join(_covered(spark, state_dir).select(*keys, "version", "until"), [*keys, "version"])
    days = days.filter(F.col("until").isNull() | (F.col("day") < F.col("until"))).join(series.select(*keys, "since"), keys)
    later = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.filter(F.col("day") < F.col("since")).withColumn("held", F.sum("bars").over(later))
    enough = days.filter(F.col("held") >= DEFAULT_PARAMS.reach).groupBy(*keys).agg(F.max("day").alias("enough"))
    # All bars of a new series are new.
    start = F.when(F.col("old").isNull() & ~F.col("anew"), F.col("first_day")).otherwise(F.coalesce("enough", F.lit(UNTIMED_DAY)))
    return series.join(enough, keys, "left").withColumn("read_from", start).drop("enough")


def _write_version(arrived: DataFrame, new: DataFrame, state_dir: str, version: int, recount: bool = False) -> None:
    """Compute the days that ``new`` rows change, and write them with what to remember of their series."""
    spark, keys = arrived.sparkSession, list(SERIES_KEYS)
    folder = {name: os.path.join(state_dir, name, f"version={version}") for name in ("series", "rows", "days")}
    # Rows failing the strict rule never reach clean bars, so they change nothing.
    arrived, new = (valid_bars_strict(rows).withColumn("day", _day(epoch_to_ts(F.col("epoch_s")))) for rows in (arrived, new))
    series = _warm_up(_changed_series(arrived, new, state_dir, recount), state_dir)
    series = stage(spark, series.drop("old"), run_folder(spark, "changed_series"))
    remembered = [field.split()[0] for field in SERIES_STATE.split(", ")]
    series.select(*remembered).write.mode("overwrite").parquet(folder["series"])

    earliest = series.agg(F.min("read_from")).first()[0]
    if earliest is not None and earliest > UNTIMED_DAY:
        # Reaches the scan, which skips older files and row groups. Times are cut towards 1970.
        arrived = arrived.filter(F.col("epoch_s") > float(earliest * 86400 - 1))
    bounds = broadcast_if_small(series.select(*keys, "since", "read_from", "limit"))
    bars = arrived.join(bounds, keys).filter((F.col("day") >= F.col("read_from")) & (F.col("close") >= F.col("limit")))
    # Calendar and features follow from a bar's own values, so they needn't be shuffled.
    rows = with_indicators(with_event_time(bars).select(*keys, *SERIES_ORDER), in_arrays=True)
    rows = rows.join(bounds.select(*keys, "since"), keys).filter(_day(F.col("ts")) >= F.col("since"))
    rows = with_bar_features(with_calendar(rows))
    rows.select(*TABLE_COLUMNS).write.mode("overwrite").parquet(folder["rows"])
    written = spark.read.schema(rows.select(*TABLE_COLUMNS).schema).parquet(folder["rows"])
    days = written.groupBy(*keys, _day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("bars"))
    days.write.mode("overwrite").parquet(folder["days"])


def read_indicator_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each day of a series from the newest committed version that covers it."""
    if not commits(spark, state_dir):
        raise ValueError(f"no increment is committed under {state_dir}")
    spans = _covered(spark, state_dir).select(*SERIES_KEYS, "version", "until")
    # Versions whose days have all been replaced since are not read.
    live = [r["version"] for r in spans.select("version").distinct().collect()]
    rows = spark.read.parquet(os.path.join(state_dir, "rows")).filter(F.col("version").isin(live))
    rows = rows.join(broadcast_if_small(spans), [*SERIES_KEYS, "version"])
    return rows.filter(F.col("until").isNull() | (_day(F.col("ts")) < F.col("until"))).select(*TABLE_COLUMNS)


def incremental_indicator_update(
    spark: SparkSession,
    raw: DataFrame,
    state_dir: str,
    step: dt.timedelta = dt.timedelta(days=365),
    stop_after: int | None = None,
) -> DataFrame:
    """Bring the indicator table under ``state_dir`` up to date with ``raw``.

    Starts after the latest committed arrival, or with it if more rows have
    arrived at that very instant since. ``stop_after`` stops after that many
    increments in this call (a controlled stop); calling again resumes. Returns
    the table.
    """
    received = F.col("received_at")
    done = max(commits(spark, state_dir), default=None)
    new, before, more = raw, None, False
    if done:
        latest = ntz_literal(done.latest)
        more = raw.filter(received == latest).count() != done.rows_at_latest
        new, before = (raw.filter(received >= latest), raw.filter(received < latest)) if more else (
            raw.filter(received > latest), raw.filter(received <= latest)
        )
    version = done.version if done else 0
    increments = latest_arrivals(new, step)[:stop_after]
    if increments:
        ends = [ntz_literal(latest) for latest, _ in increments]
        at_end = dict(raw.filter(received.isin(ends)).groupBy("received_at").count().collect())
        folder = run_folder(spark, "incoming_bars")
        incoming = _stage_incoming(new.filter(received <= ends[-1]), step, folder)
        for latest, period in increments:
            version += 1
            arrived = incoming.filter(F.col("period") <= period).select(*raw.columns)
            arrived = arrived if before is None else before.unionByName(arrived)
            taken = incoming.filter(F.col("period") == period).select(*raw.columns)
            _write_version(arrived, taken, state_dir, version, recount=more)
            path, fs = _commit_files(spark, state_dir, Commit(version, latest, at_end[latest]).name)
            fs.create(path, False).close()
            more = False
        remove_own_folder(spark, folder)
    return read_indicator_table(spark, state_dir)
