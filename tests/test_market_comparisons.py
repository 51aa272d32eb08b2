"""Tuned trading rules and leading venues against plain versions."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from candela import jobs
from candela.operators import tuning
from candela.operators.correlation import pairwise_return_correlation
from candela.operators.tuning import SETTINGS, tune_rsi_rule
from candela.storage import RUN_FOLDERS
from tests.conftest import data_root
from tests.helpers import BASE, bars_from_closes


def _earned(rows, period, lower):
    """Log return of the rule over ``rows`` alone."""
    bought, total = None, 0.0
    for r in rows:
        rsi = r[f"rsi_{period}"]
        if bought is None and rsi < lower - 1e-6:
            bought = r.close
        elif bought is not None and rsi > 100 - lower + 1e-6:
            total, bought = total + math.log(r.close / bought), None
    return total + (math.log(rows[-1].close / bought) if bought is not None else 0.0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tuned_settings_equal_trying_them_all(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    series = defaultdict(list)
    for r in jobs.technical_indicators(spark, data_dir).collect():
        series[r.venue, r.symbol].append(r)
    expected = {}
    for key, rows in series.items():
        rows.sort(key=lambda r: (r.ts, r.open, r.high, r.low, r.close, r.volume))
        for year in sorted({r.year for r in rows})[1:]:
            past, now = [r for r in rows if r.year < year], [r for r in rows if r.year == year]
            scores = [_earned(past, *s) for s in SETTINGS]
            best = next(i for i, s in enumerate(scores) if s >= max(scores) - 1e-9)
            tested = [_earned(now, *SETTINGS[i]) for i in (best, 0)]
            expected[(*key, year)] = (*SETTINGS[best], scores[best], *tested, math.log(now[-1].close / now[0].close))
    for block_rows in (50_000, 40):
        found = tune_rsi_rule(jobs.clean_bars(spark, data_dir), block_rows=block_rows).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: pytest.approx(v, abs=1e-9) for k, v in expected.items()}
        assert len(found) == len(expected) > 10


def test_tuning_reads_a_bounded_number_of_rows_in_a_task(spark, monkeypatch):
    bars = bars_from_closes(spark, [100 + 9 * math.sin(k / 5) for k in range(700)], step_minutes=1440)
    expected = tune_rsi_rule(bars).collect()
    monkeypatch.setattr(tuning, "ROWS_PER_TASK", 7)
    found = tune_rsi_rule(bars)
    # Two years of ten settings.
    assert "hashpartitioning(venue, symbol, 3), REPARTITION_BY_NUM" in re.sub(r"#\d+", "", found._jdf.queryExecution().executedPlan().toString())
    assert found.collect() == expected and len(expected) == 1


def _agreements(bars, max_lag):
    """Every lag of every pair of venues, one by one."""
    prices = defaultdict(dict)
    for r in sorted(bars, key=lambda r: (r.ts, r.open, r.high, r.low, r.close, r.volume)):
        prices[r.symbol, r.venue][math.floor((r.ts - BASE).total_seconds() / 60)] = r.close
    moves = {}
    for key, line in prices.items():
        minutes = sorted(line)
        moves[key] = {m: (line[m] > line[p]) - (line[m] < line[p]) for p, m in zip(minutes, minutes[1:])}
    expected = set()
    for symbol, a in moves:
        for other, b in moves:
            if symbol == other and a < b:
                sums = dict.fromkeys(range(-max_lag, max_lag + 1), 0)
                for t, move in moves[symbol, a].items():
                    for k in sums:
                        sums[k] += move * moves[symbol, b].get(t + k, 0)
                lag = max(sums, key=lambda k: (sums[k], -abs(k), -k))
                expected.add((symbol, a, b, lag, sums[lag], sums[0], a if lag > 0 else b if lag < 0 else None))
    return expected


def _stretches(closes):
    """Standard scores of the logarithms of 30 closes from each start; none where nothing moves."""
    scores = []
    for i in range(len(closes) - 29):
        logs = np.log(closes[i:i + 30])
        scores.append((logs - logs.mean()) / logs.std() if len(set(closes[i:i + 30])) > 1 else np.full(30, np.nan))
    return np.array(scores)


def test_daily_returns_are_dealt_out_as_one_row_a_series(spark):
    bars = [bars_from_closes(spark, [100 + (i * i) % k for i in range(40)], venue=v, step_minutes=1440) for v, k in (("A", 37), ("B", 31), ("C", 29))]
    found = pairwise_return_correlation(bars[0].union(bars[1]).union(bars[2])).collect()
    assert [r.n_days for r in found] == [39, 39, 39]
    assert spark.read.parquet(RUN_FOLDERS[-1]).count() == 3
