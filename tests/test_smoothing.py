"""Exponential MACD and Wilder RSI: blocked runs equal the sequential recursion."""

import random

import numpy as np
import pytest

from candela.operators.smoothing import ema_macd, wilder_rsi
from tests.helpers import bars_from_closes


def ema(values, alpha):
    out = [values[0]]
    for x in values[1:]:
        out.append(alpha * x + (1 - alpha) * out[-1])
    return np.array(out)


def wilder(values, n):
    out = [np.nan] * n + [np.mean(values[1 : n + 1])]
    for x in values[n + 1 :]:
        out.append((out[-1] * (n - 1) + x) / n)
    return np.array(out)


def _closes(n, seed=11):
    rnd = random.Random(seed)
    p, out = 100.0, []
    for _ in range(n):
        p = max(1.0, p * (1 + rnd.gauss(0, 0.01)))
        out.append(round(p, 2))
    return out


def test_ema_macd_blocks_match_recursion(spark):
    closes = _closes(3000)
    bars = bars_from_closes(spark, closes)
    got = [r.asDict() for r in ema_macd(bars, block_rows=800).orderBy("ts").collect()]
    x = np.array(closes)
    e12, e26 = ema(x, 2 / 13), ema(x, 2 / 27)
    sig = ema(e12 - e26, 0.2)
    assert len(got) == len(closes)
    assert [r["ema_12"] for r in got] == pytest.approx(list(e12), rel=1e-12)
    assert [r["macd_signal"] for r in got] == pytest.approx(list(sig), rel=1e-9, abs=1e-9)
    assert got[0]["macd"] == 0 and got[0]["macd_signal"] == 0


def test_wilder_blocks_match_recursion(spark):
    closes = _closes(2500, seed=5)
    got = [r.asDict() for r in wilder_rsi(bars_from_closes(spark, closes), block_rows=700).orderBy("ts").collect()]
    x = np.array(closes)
    ch = np.diff(x, prepend=x[0])
    ag, al = wilder(np.where(ch > 0, ch, 0.0), 14), wilder(np.where(ch < 0, -ch, 0.0), 14)
    assert all(r["avg_gain"] is None and r["rsi_wilder_14"] is None for r in got[:14])
    assert got[14]["avg_gain"] == pytest.approx(ag[14])
    for r, g, lo in list(zip(got, ag, al))[14:]:
        assert r["avg_gain"] == pytest.approx(g, rel=1e-12) and r["avg_loss"] == pytest.approx(lo, rel=1e-12)
        assert 0 <= r["rsi_wilder_14"] <= 100


def test_wilder_is_100_without_losses(spark):
    got = wilder_rsi(bars_from_closes(spark, [100 + i for i in range(30)])).orderBy("ts").collect()
    assert [r["rsi_wilder_14"] for r in got[14:]] == [100.0] * 16


def test_long_flat_stretch_over_a_block_edge_keeps_the_averages(spark):
    closes = _closes(500, seed=3)
    closes = closes + [closes[-1]] * 1200 + _closes(100, seed=4)
    ch = np.diff(np.array(closes), prepend=closes[0])
    ag, al = wilder(np.maximum(ch, 0.0), 14), wilder(np.maximum(-ch, 0.0), 14)
    got = wilder_rsi(bars_from_closes(spark, closes), block_rows=600).orderBy("ts").collect()
    assert len(got) == len(closes)
    assert [r["rsi_wilder_14"] for r in got[14:]] == pytest.approx(list(100 - 100 / (1 + ag / al))[14:], rel=1e-9)


def test_block_sizes_do_not_matter_without_keys(spark):
    closes = _closes(120, seed=8)
    bars = bars_from_closes(spark, closes).drop("venue", "symbol")
    for size in (1, 60, 500):
        got = ema_macd(bars, keys=(), block_rows=size).orderBy("ts").collect()
        assert [r["ema_26"] for r in got] == pytest.approx(list(ema(closes, 2 / 27)), rel=1e-12)
        assert wilder_rsi(bars, keys=(), block_rows=size).count() == 120
