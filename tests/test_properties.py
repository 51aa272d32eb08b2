"""Properties of the blocked indicators over random series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candela.operators.indicators import with_indicators
from tests.helpers import BAR_SCHEMA, BASE

COLS = ["venue", "symbol", "ts", "open", "high", "low", "close", "volume"]
IND = ["sma_7", "sma_90", "stddev_20", "band_upper", "macd", "macd_signal", "rsi_14", "rsi_30"]

prices = st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=260)
gaps = st.lists(st.integers(min_value=0, max_value=3), min_size=260, max_size=260)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bars(spark, closes, steps, symbol="S"):
    rows, t = [], BASE
    for c, g in zip(closes, steps):
        t = t + dt.timedelta(minutes=g)  # a step of 0 repeats the time (ties)
        rows.append(("V", symbol, t, float(c), float(c + 1), float(c - 1), float(c), 1.0 + c % 3))
    return spark.createDataFrame(rows, BAR_SCHEMA)


@SETTINGS
@given(closes=prices, steps=gaps, block=st.integers(min_value=1, max_value=120))
def test_any_block_size_gives_the_same_rows(spark, closes, steps, block):
    bars = _bars(spark, closes, steps)
    a = with_indicators(bars, block_rows=block).select(*COLS, *IND)
    b = with_indicators(bars, block_rows=10_000).select(*COLS, *IND)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(closes=prices, steps=gaps, extra=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=30))
def test_appending_bars_keeps_earlier_values(spark, closes, steps, extra):
    before = with_indicators(_bars(spark, closes, steps), block_rows=37).select(*COLS, *IND)
    later = _bars(spark, closes + extra, steps[: len(closes)] + [1] * len(extra))
    after = with_indicators(later, block_rows=37).select(*COLS, *IND)
    assert before.exceptAll(after).count() == 0


@SETTINGS
@given(closes=prices, steps=gaps)
def test_rsi_in_range_and_keyed_run_equals_separate_runs(spark, closes, steps):
    a, b = _bars(spark, closes, steps, "A"), _bars(spark, list(reversed(closes)), steps, "B")
    together = with_indicators(a.unionByName(b), block_rows=29).select(*COLS, *IND)
    apart = with_indicators(a, block_rows=29).unionByName(with_indicators(b, block_rows=29)).select(*COLS, *IND)
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0
    bad = together.filter((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100) | (F.col("rsi_30") < 0) | (F.col("rsi_30") > 100))
    assert bad.count() == 0
