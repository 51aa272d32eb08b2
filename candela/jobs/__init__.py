"""Runnable jobs: one function ``(spark, data_dir) -> DataFrame`` per analysis.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``
(``minute_bars``, ``trades``, ``quotes``, ``bar_csv_lines``, ``instruments``, ``venues``). Jobs that
write datasets write under the session's shared checkpoint folder (see
:mod:`candela.storage`) and return what reading their output back gives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import cleaning, correlation, listings, quality, ranking, reports, smoothing, stats, trades, volume
from candela.operators import as_of, backtest, drawdown, forecast, median_bands, patterns, tree, tuning
from candela.operators import market_index as index
from candela.operators import indicators as ind
from candela.operators.indicators import with_indicators, with_price_change
from candela.plans import incremental, ingest, market
from candela.plans.clean import clean_bars as _clean
from candela.plans.clean import write_quarantine
from candela.schema import BAR_VALUES
from candela.storage import job_folder, run_folder, stage
from candela.sources import csv_lines
from candela.sources.tables import read_csv_lines, read_instruments, read_minute_bars, read_quotes, read_trades, read_venues

HOT_VENUE = "XHUB"
HOT_SYMBOL = "KVA-USD"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_minute_bars(spark, data_dir)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(_raw(spark, data_dir))


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_indicators(_bars(spark, data_dir))


# ---- raw-bar filters and features -------------------------------------------------

def valid_bars(spark, data_dir):
    return cleaning.valid_bars(_raw(spark, data_dir))


def valid_bars_strict(spark, data_dir):
    return cleaning.valid_bars_strict(_raw(spark, data_dir))


def with_event_time(spark, data_dir):
    return cleaning.with_event_time(_raw(spark, data_dir))


def with_calendar(spark, data_dir):
    return cleaning.with_calendar(cleaning.with_event_time(_raw(spark, data_dir)))


def bar_features(spark, data_dir):
    return cleaning.with_bar_features(_raw(spark, data_dir))


def filter_price_outliers(spark, data_dir):
    return cleaning.filter_price_outliers(cleaning.valid_bars_strict(_raw(spark, data_dir)))


def price_profile(spark, data_dir):
    return cleaning.price_profile(cleaning.valid_bars_strict(_raw(spark, data_dir)))


def quarantine_invalid_bars(spark, data_dir):
    out = job_folder(spark, "quarantine_invalid_bars", data_dir)
    return write_quarantine(spark, _raw(spark, data_dir), out)


def dedupe_bars(spark, data_dir):
    return cleaning.dedupe_bars(_raw(spark, data_dir))


def bar_quality_report(spark, data_dir):
    return quality.bar_quality_report(_raw(spark, data_dir))


def clean_bars(spark, data_dir):
    return _bars(spark, data_dir)


# ---- aggregates over clean bars ----------------------------------------------------

def cleaned_price_profile(spark, data_dir):
    return cleaning.cleaned_price_profile(_bars(spark, data_dir))


def yearly_stats(spark, data_dir):
    return stats.yearly_stats(_bars(spark, data_dir))


def monthly_stats(spark, data_dir):
    return stats.monthly_stats(_bars(spark, data_dir))


def weekday_stats(spark, data_dir):
    return stats.weekday_stats(_bars(spark, data_dir))


def hour_of_day_stats(spark, data_dir):
    return stats.hour_of_day_stats(_bars(spark, data_dir))


def yearly_volatility(spark, data_dir):
    return stats.yearly_volatility(_bars(spark, data_dir))


def overall_volatility(spark, data_dir):
    return stats.overall_volatility(_bars(spark, data_dir))


def price_extremes(spark, data_dir):
    return stats.price_extremes(stats.yearly_stats(_bars(spark, data_dir)))


def volatility_summary(spark, data_dir):
    return stats.volatility_summary(stats.yearly_volatility(_bars(spark, data_dir)))


def best_worst_month(spark, data_dir):
    return stats.best_worst_month(stats.monthly_stats(_bars(spark, data_dir)))


def latest_year_price(spark, data_dir):
    return stats.latest_year_price(stats.yearly_stats(_bars(spark, data_dir)))


def return_quantiles(spark, data_dir):
    return stats.return_quantiles(_bars(spark, data_dir))


def volume_profile(spark, data_dir):
    return volume.volume_profile(_bars(spark, data_dir))


def volume_profile_exact(spark, data_dir):
    return volume.volume_profile(_bars(spark, data_dir), exact=True)


def volume_bounds(spark, data_dir):
    return volume.volume_bounds(_bars(spark, data_dir))


def filter_volume_outliers(spark, data_dir):
    return volume.filter_volume_outliers(_bars(spark, data_dir))


def volume_by_weekday(spark, data_dir):
    return volume.volume_by_weekday(_bars(spark, data_dir))


def volume_by_weekday_exact(spark, data_dir):
    return volume.volume_by_weekday(_bars(spark, data_dir), exact=True)


def weekday_volume_labeled(spark, data_dir):
    return volume.with_day_name(volume.volume_by_weekday(_bars(spark, data_dir)))


def volume_price_correlation(spark, data_dir):
    return volume.volume_price_correlation(_bars(spark, data_dir))


# ---- rollups, quality and instrument/venue joins ------------------------------------------


def series_gaps(spark, data_dir):
    return quality.series_gaps(_bars(spark, data_dir))


def listing_violations(spark, data_dir):
    return listings.listing_violations(_bars(spark, data_dir), read_instruments(spark, data_dir))


def quote_asset_yearly_volume(spark, data_dir):
    return listings.quote_asset_yearly_volume(_bars(spark, data_dir), read_instruments(spark, data_dir))


def venue_local_weekday_stats(spark, data_dir):
    return listings.venue_local_weekday_stats(_bars(spark, data_dir), read_venues(spark, data_dir))


def yearly_volatility_top_symbols(spark, data_dir):
    return ranking.yearly_volatility_top_symbols(stats.yearly_volatility(_bars(spark, data_dir)))


def pairwise_return_correlation(spark, data_dir):
    return correlation.pairwise_return_correlation(_bars(spark, data_dir))


def yearly_return_top_movers(spark, data_dir):
    return ranking.yearly_return_top_movers(_bars(spark, data_dir))


# ---- rolling indicators ------------------------------------------------------------

_KEY = ["venue", "symbol", "ts", "close"]


def technical_indicators(spark, data_dir):
    return _indicators(spark, data_dir)


def price_change(spark, data_dir):
    return with_price_change(_bars(spark, data_dir)).select(*_KEY, "prev_close", "change")


def moving_averages(spark, data_dir):
    out = ind.with_sma(_bars(spark, data_dir))
    return out.select(*_KEY, "sma_7", "sma_12", "sma_14", "sma_20", "sma_26", "sma_30", "sma_90")


def rolling_stddev(spark, data_dir):
    return ind.with_rolling_stddev(_bars(spark, data_dir)).select(*_KEY, "stddev_20")


def bollinger_bands(spark, data_dir):
    return ind.with_bollinger(_bars(spark, data_dir)).select(*_KEY, "sma_20", "stddev_20", "band_upper", "band_lower")


def macd(spark, data_dir):
    return ind.with_macd(_bars(spark, data_dir)).select(*_KEY, "macd", "macd_signal", "macd_hist")


def rsi(spark, data_dir):
    return ind.with_rsi(_bars(spark, data_dir)).select(*_KEY, "rsi_14", "rsi_30")


def hot_series_indicators(spark, data_dir):
    raw = _raw(spark, data_dir).filter((F.col("venue") == HOT_VENUE) & (F.col("symbol") == HOT_SYMBOL))
    return with_indicators(_clean(raw))


def latest_bars(spark, data_dir):
    return reports.latest_bars(_bars(spark, data_dir), 1000)


def latest_snapshot(spark, data_dir):
    return reports.latest_snapshot(_bars(spark, data_dir))


def latest_year(spark, data_dir):
    return reports.latest_year(_bars(spark, data_dir))


def bollinger_series(spark, data_dir):
    return reports.bollinger_series(reports.latest_year(_bars(spark, data_dir)))


def macd_series(spark, data_dir):
    return reports.macd_series(reports.latest_year(_bars(spark, data_dir)))


def rsi_series(spark, data_dir):
    return reports.rsi_series(reports.latest_year(_bars(spark, data_dir)))


def macd_crossovers(spark, data_dir):
    return reports.macd_crossovers(_bars(spark, data_dir))


def bollinger_breaches(spark, data_dir):
    return reports.bollinger_breaches(_indicators(spark, data_dir))


def rsi_zone_counts(spark, data_dir):
    return reports.rsi_zone_counts(_indicators(spark, data_dir))


def ema_macd(spark, data_dir):
    return smoothing.ema_macd(_bars(spark, data_dir))


def wilder_rsi(spark, data_dir):
    return smoothing.wilder_rsi(_bars(spark, data_dir))


def rolling_vwap(spark, data_dir):
    return ind.rolling_vwap(_bars(spark, data_dir))


def indicator_gaps_report(spark, data_dir):
    return ind.indicator_gaps_report(_bars(spark, data_dir))


def worst_drawdown(spark, data_dir):
    return drawdown.worst_drawdown(_bars(spark, data_dir))


def backtest_rsi_rule(spark, data_dir):
    return backtest.backtest_rsi_rule(_bars(spark, data_dir))


def tune_rsi_rule(spark, data_dir):
    return tuning.tune_rsi_rule(_bars(spark, data_dir))


def venue_session_stats(spark, data_dir):
    return listings.venue_session_stats(_bars(spark, data_dir), read_venues(spark, data_dir))


def rolling_median_bands(spark, data_dir):
    return median_bands.rolling_median_bands(_bars(spark, data_dir))


def price_patterns(spark, data_dir):
    return patterns.price_patterns(patterns.latest_usable_bars(_raw(spark, data_dir)))


def indicators_as_of(spark, data_dir):
    return as_of.indicators_as_of(_raw(spark, data_dir))


def market_index(spark, data_dir):
    return index.market_index(_bars(spark, data_dir))


def series_tree(spark, data_dir):
    return tree.series_tree(pairwise_return_correlation(spark, data_dir))


# ---- trades and quotes ---------------------------------------------------------------

def bars_from_trades(spark, data_dir):
    return trades.bars_from_trades(read_trades(spark, data_dir))


def reconcile_bars_with_trades(spark, data_dir):
    return trades.reconcile_bars_with_trades(_raw(spark, data_dir), read_trades(spark, data_dir))


def liquidity_indicators(spark, data_dir):
    return trades.liquidity_indicators(read_trades(spark, data_dir), read_quotes(spark, data_dir))


def trade_bursts(spark, data_dir):
    return trades.trade_bursts(read_trades(spark, data_dir))


def repair_bars(spark, data_dir):
    return trades.repair_bars(_raw(spark, data_dir), read_trades(spark, data_dir))


# ---- CSV exports -------------------------------------------------------------------

def read_bars_csv(spark, data_dir):
    return csv_lines.read_bars_csv(read_csv_lines(spark, data_dir))


def csv_rejected_lines(spark, data_dir):
    return csv_lines.csv_rejected_lines(read_csv_lines(spark, data_dir))


def load_clean_bars(spark, data_dir):
    parsed = csv_lines.read_bars_csv(read_csv_lines(spark, data_dir)).drop("file_name", "line_no")
    # Cleaning reads the bars twice; the lines are parsed once.
    return _clean(stage(spark, parsed, run_folder(spark, "parsed_bars")))


def ingest_csv_exports(spark, data_dir):
    out = job_folder(spark, "ingest_csv_exports", data_dir)
    return ingest.ingest_csv_exports(spark, read_csv_lines(spark, data_dir), out)


# ---- published datasets ------------------------------------------------------------

def write_bars_parquet(spark, data_dir):
    out = job_folder(spark, "write_bars_parquet", data_dir)
    return market.write_bars_parquet(spark, _bars(spark, data_dir), out)


def export_latest_indicators(spark, data_dir):
    out = job_folder(spark, "export_latest_indicators", data_dir)
    return market.export_latest_indicators(spark, _bars(spark, data_dir), out)


def analyze_market(spark, data_dir):
    out = job_folder(spark, "analyze_market", data_dir)
    return market.analyze_market(spark, _bars(spark, data_dir), out)


def publish_instrument_exports(spark, data_dir):
    out = job_folder(spark, "publish_instrument_exports", data_dir)
    return market.publish_instrument_exports(spark, _bars(spark, data_dir), read_instruments(spark, data_dir), out)


def analyze_single_series(spark, data_dir):
    """The hot symbol's bars of all venues as one series, without venue and symbol."""
    raw = _raw(spark, data_dir).filter(F.col("symbol") == HOT_SYMBOL).select("epoch_s", *BAR_VALUES)
    out = job_folder(spark, "analyze_single_series", data_dir)
    market.analyze_market(spark, _clean(raw, keys=()), out, keys=())
    return market.published_statistics(spark, out)


def incremental_indicator_update(spark, data_dir):
    state = job_folder(spark, "incremental_indicator_update", data_dir)
    return incremental.incremental_indicator_update(spark, _raw(spark, data_dir), state)


def market_summary(spark, data_dir):
    staged = stage(spark, _bars(spark, data_dir), job_folder(spark, "market_summary", data_dir))
    return market.market_summary(staged)



def expected_sql() -> dict[str, str]:
    """DuckDB statements stating the result of jobs exactly, keyed by job name.

    Each ``<job>.sql`` file beside this module is one self-contained statement
    over the input tables registered as views under their names.
    """
    import pathlib

    here = pathlib.Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
