"""The market analysis job: clean bars, indicators and statistics, published as
Parquet datasets for BI tools, and a one-row-per-series headline table."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import reports, stats, volume
from candela.operators.joins import broadcast_if_small
from candela.sources.parquet import audit_exports, read_back, status_of, write_parquet
from candela.storage import exists, remove_own_folder, run_folder, stage
from candela.schema import SERIES_KEYS

# Dataset names of the published analysis, in publication order.
DATASETS = (
    "yearly_stats",
    "monthly_stats",
    "daily_stats",
    "yearly_volatility",
    "volume_by_day",
    "volume_price_correlation",
    "latest_data_with_indicators",
)


#: The period of each published table of statistics, None where there is one figure for all time.
PERIODS = {
    "yearly_stats": "year",
    "monthly_stats": "month",
    "daily_stats": "day_of_week",
    "yearly_volatility": "year",
    "volume_by_day": "day_of_week",
    "volume_price_correlation": None,
}


def analysis_tables(bars: DataFrame, latest_n: int = 1000, keys=SERIES_KEYS) -> dict[str, DataFrame]:
    """The seven published tables, all derived from the same clean bars."""
    return {
        "yearly_stats": stats.yearly_stats(bars, keys),
        "monthly_stats": stats.monthly_stats(bars, keys),
        "daily_stats": stats.weekday_stats(bars, keys),
        "yearly_volatility": stats.yearly_volatility(bars, keys),
        "volume_by_day": volume.volume_by_weekday(bars, keys),
        "volume_price_correlation": volume.volume_price_correlation(bars, keys),
        "latest_data_with_indicators": reports.latest_bars(bars, latest_n, keys),
    }


def export_results(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table as a one-file Parquet dataset under ``out_dir``, replacing it."""
    for name, df in tables.items():
        write_parquet(df, os.path.join(out_dir, name), single_file=True)


def analyze_market(spark: SparkSession, bars: DataFrame, out_dir: str, keys=SERIES_KEYS) -> DataFrame:
    """Publish the seven datasets under ``out_dir`` and return their audit.

    ``bars`` (clean bars) is staged once as a Parquet table under
    ``out_dir/_clean_bars`` and every dataset is computed from that table;
    the staging table is removed once the datasets are written.
    Returns ``dataset, n_rows, status`` read back from the written folders.
    """
    staging = os.path.join(out_dir, "_clean_bars")
    staged = stage(spark, bars, staging)
    export_results(analysis_tables(staged, keys=keys), out_dir)
    remove_own_folder(spark, staging)
    return audit_exports(spark, out_dir, DATASETS)


def publish_instrument_exports(spark: SparkSession, bars: DataFrame, instruments: DataFrame, out_dir: str) -> DataFrame:
    """Publish the seven datasets for each listed symbol in a folder of its own, and audit them.

    Writes ``out_dir/instrument=<symbol>/dataset=<name>``, one file each, replacing
    what was in ``out_dir``. Every dataset is computed once for all symbols together.
    Returns ``symbol, dataset, n_rows, status`` for every symbol of ``instruments``;
    one without clean bars has seven missing datasets.
    """
    listed = instruments.select("symbol").distinct()
    staged = stage(spark, bars.join(broadcast_if_small(listed), "symbol", "left_semi"), run_folder(spark, "instrument_exports"))
    for number, (name, table) in enumerate(analysis_tables(staged).items()):
        rows = table.withColumns({"instrument": F.col("symbol"), "dataset": F.lit(name)}).repartition("symbol")
        writer = rows.write.mode("append" if number else "overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("instrument", "dataset").parquet(out_dir)

    # One scan counts them all: every file has the symbol, whatever else it holds.
    stored = spark.read.schema("symbol string, instrument string, dataset string").parquet(out_dir)
    counts = stored.groupBy("symbol", "dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    wanted = listed.withColumn("dataset", F.explode(F.array(*map(F.lit, DATASETS))))
    return wanted.join(counts, ["symbol", "dataset"], "left").withColumn("status", status_of(F.col("n_rows")))


def publish_with_record(spark: SparkSession, bars: DataFrame, instruments: DataFrame, out_dir: str) -> DataFrame:
    """Publish every instrument's datasets under ``out_dir/exports`` and report what moved since the run before.

    Each run leaves a numbered record under ``out_dir/records``: the rows of each dataset
    and the newest bar of each series. It is written last and whole, so a run that was cut
    short leaves none, and the next one compares with the last complete run. Returns one row
    per symbol and published dataset (see :func:`progress_report`).
    """
    bars = stage(spark, bars, run_folder(spark, "published_bars"))
    audit = publish_instrument_exports(spark, bars, instruments, os.path.join(out_dir, "exports")).filter("status = 'OK'")
    newest = bars.groupBy("symbol", "venue").agg(F.max("ts").alias("newest")).groupBy("symbol").agg(
        F.max("newest").alias("newest_bar"), F.map_from_entries(F.collect_list(F.struct("venue", "newest"))).alias("venues")
    )
    records = os.path.join(out_dir, "records")
    done = completed_runs(spark, records)
    path = os.path.join(records, f"run={len(done)}")
    audit.select("symbol", "dataset", "n_rows").join(newest, "symbol").write.mode("overwrite").parquet(path)
    return progress_report(*(spark.read.parquet(p) for p in (path, done[-1] if done else path)), first=not done)


def completed_runs(spark: SparkSession, records: str) -> list[str]:
    """Folders of the complete records under ``records``, oldest first."""
    found = []
    while exists(spark, os.path.join(records, f"run={len(found)}", "_SUCCESS")):
        found.append(os.path.join(records, f"run={len(found)}"))
    return found


def progress_report(record: DataFrame, previous: DataFrame, first: bool = False) -> DataFrame:
    """Compare a run's record with the one before, to notice a feed that stopped.

    ``status`` is ``new`` for a symbol that the earlier run didn't publish, ``stopped`` if
    its newest bar is no later than before, else ``moving``. ``stopped_venues`` counts the
    venues without a later bar, so one silent venue shows while others move. With
    ``first`` there is no earlier run.
    """
    old = previous.filter(F.lit(not first)).select(
        "symbol", "dataset", F.col("n_rows").alias("previous_rows"), F.col("newest_bar").alias("previous_newest_bar"), F.col("venues").alias("_old")
    )
    still = F.filter(F.map_entries("_old"), lambda v: ~F.coalesce(F.try_element_at("venues", v["key"]) > v["value"], F.lit(False)))
    status = F.when(F.col("_old").isNull(), "new").when(F.col("newest_bar") <= F.col("previous_newest_bar"), "stopped").otherwise("moving")
    return record.join(old, ["symbol", "dataset"], "left").select(
        "symbol", "dataset", "n_rows", "previous_rows", "newest_bar", "previous_newest_bar",
        F.when(F.col("_old").isNull(), 0).otherwise(F.size(still)).cast("long").alias("stopped_venues"), status.alias("status"),
    )


def published_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics published for a single series as ``dataset, period, metric, value``.

    Exact figures only: the approximate median volume is left out.
    """
    parts = []
    for name, period in PERIODS.items():
        table = spark.read.parquet(os.path.join(out_dir, name)).drop("median_volume")
        metrics = [c for c in table.columns if c != period]
        table = table.select(
            F.lit(name).alias("dataset"), (F.col(period) if period else F.lit(0)).alias("period"),
            *(F.col(c).cast("double").alias(c) for c in metrics),
        )
        parts.append(table.unpivot(["dataset", "period"], metrics, "metric", "value"))
    return reduce(DataFrame.unionByName, parts)


def export_latest_indicators(spark: SparkSession, bars: DataFrame, out_dir: str, n: int = 1000) -> DataFrame:
    """Publish each series' newest ``n`` indicator rows as ``latest_data_with_indicators``."""
    path = os.path.join(out_dir, "latest_data_with_indicators")
    latest = reports.latest_bars(bars, n)
    write_parquet(latest, path, single_file=True)
    return read_back(spark, path, latest)


def write_bars_parquet(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Write bars to ``path`` (replacing it) and return what reading it back gives."""
    write_parquet(bars, path)
    return read_back(spark, path, bars)


def market_summary(bars: DataFrame, keys=SERIES_KEYS, **indicator_kw) -> DataFrame:
    """One headline row per series, joining small per-series tables on the series keys.

    ``bars`` should be a staged (or cached) table: every part reads it.
    """
    k = list(keys)
    yearly = stats.yearly_stats(bars, keys)
    parts = [
        stats.latest_year_price(yearly, keys),
        stats.price_extremes(yearly, keys),
        stats.best_worst_month(stats.monthly_stats(bars, keys), keys).select(
            *k, "best_month", "best_avg_price", "worst_month", "worst_avg_price"
        ),
        stats.volatility_summary(stats.yearly_volatility(bars, keys), keys),
        volume.volume_price_correlation(bars, keys),
        reports.latest_snapshot(bars, keys, **indicator_kw),
    ]
    out = bars.select(*k).distinct()
    for p in parts:
        out = out.join(p, k, "left")
    return out.select(
        *k,
        "latest_year",
        "latest_year_avg_price",
        "overall_max",
        "overall_min",
        "best_month",
        "best_avg_price",
        "worst_month",
        "worst_avg_price",
        "avg_yearly_volatility",
        "max_yearly_volatility",
        "correlation",
        "latest_ts",
        "latest_close",
        "rsi_14",
        "macd",
        "macd_signal",
        "band_upper",
        "sma_20",
        "band_lower",
    )


