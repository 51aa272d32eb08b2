"""The RSI backtest and the range forecast, against plain versions and by quality."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from candela import jobs
from candela.operators.backtest import backtest_rsi_rule
from candela.operators.indicators import with_indicators
from candela.operators.reports import macd_crossovers
from candela.plans.clean import clean_bars
from candela.sources.tables import read_minute_bars
from tests.conftest import data_root
from tests.helpers import bars_from_closes


def _account(rows):
    """One series traded bar by bar."""
    account = peak = 1.0
    trades, entry, fall, before = [], None, 0.0, rows[0]["close"]
    for r in rows:
        if entry:
            account *= r["close"] / before
        before = r["close"]
        if entry is None and r["rsi_14"] < 30 - 1e-6:
            entry = r["close"]
        elif entry and r["rsi_14"] > 70 + 1e-6:
            trades.append((entry, r["close"]))
            entry = None
        peak = max(peak, account)
        fall = max(fall, (peak - account) / peak)
    trades += [(entry, before)] if entry else []
    gain = sum(math.log(b / a) for a, b in trades)
    return len(trades), sum(b > a for a, b in trades), gain, math.log(before / rows[0]["close"]), fall


@pytest.mark.parametrize("block_rows", [40, 50_000])
def test_backtest_equals_trading_bar_by_bar(spark, block_rows):
    rng = random.Random(5)
    wave = [100 + 20 * math.sin(i / 9) + rng.random() * 8 for i in range(700)]
    bars = bars_from_closes(spark, wave)
    for symbol, closes in {"UP": range(1, 99), "DOWN": range(99, 1, -1), "ONE": [3], "FLAT": [0.1] * 90}.items():
        bars = bars.union(bars_from_closes(spark, closes, symbol=symbol))
    found = {r["symbol"]: tuple(r)[2:] for r in backtest_rsi_rule(bars, block_rows=block_rows).collect()}
    series = {}
    for r in with_indicators(bars).orderBy("ts").collect():
        series.setdefault(r["symbol"], []).append(r)
    assert found.keys() == series.keys()
    assert found["S"][0] > 5
    for symbol, rows in series.items():
        assert found[symbol] == pytest.approx(_account(rows), abs=1e-9), symbol


def test_flat_prices_make_no_crossovers(spark):
    for price in (0.1, 0.7, 1234.567):
        closes = [price] * 60 + [price * 1.1] * 90
        assert macd_crossovers(bars_from_closes(spark, closes), block_rows=50).count() == 1


def test_each_instrument_gets_its_own_datasets(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = jobs.publish_instrument_exports(spark, data_dir).collect()
    again = jobs.publish_instrument_exports(spark, data_dir).collect()
    assert sorted(first) == sorted(again)
    listed = {r["symbol"] for r in spark.read.parquet(f"{data_dir}/instruments.parquet").select("symbol").collect()}
    assert len(first) == 7 * len(listed)
    bars = clean_bars(read_minute_bars(spark, data_dir)).filter(F.col("symbol").isin(*listed))
    years = {r["symbol"]: r["n"] for r in bars.groupBy("symbol").agg(F.count_distinct("venue", "year").alias("n")).collect()}
    found = {r["symbol"]: (r["n_rows"], r["status"]) for r in first if r["dataset"] == "yearly_stats"}
    assert found == {s: (years[s], "OK") if s in years else (None, "MISSING") for s in listed}
