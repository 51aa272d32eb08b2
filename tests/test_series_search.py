"""Summaries, past knowledge, regimes and patterns against plain versions."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators.as_of import indicators_as_of
from candela.operators.indicators import with_indicators
from candela.operators.patterns import latest_usable_bars, price_patterns
from candela.operators.summaries import range_statistics, write_summaries
from candela.sources.tables import read_minute_bars
from tests.conftest import data_root
from tests.helpers import BASE, bars_from_closes


def test_any_two_times_are_answered_from_summaries(spark, tmp_path):
    rng = random.Random(2)
    start, minutes = dt.datetime(2021, 11, 29, 22, 10), sorted(rng.randrange(1_200_000) for _ in range(6000))
    rows = [("V", "S", start + dt.timedelta(minutes=m), 1000 + rng.random() / 10) for m in minutes] + [("V", "ONE", start, 5.0)]
    rows += [("V", "S", start, 7.0)] * 3 + [("V", "S", None, 1.0)]
    bars = spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, close double")
    write_summaries(bars, str(tmp_path))
    times = [start + dt.timedelta(minutes=rng.randrange(1_200_000)) for _ in range(60)]
    times += [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2022, 3, 1), dt.datetime(2022, 3, 1, 5), start]
    asked = [("V", "S", *sorted(rng.sample(times, 2))) for _ in range(150)]
    asked += [("V", "ONE", start, start + dt.timedelta(seconds=1)), ("V", "ONE", dt.datetime(2000, 1, 1), start), ("V", "S", times[0], times[0])]
    requests = spark.createDataFrame(asked, "venue string, symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    answers = range_statistics(spark, str(tmp_path), requests).collect()
    assert len(answers) == len(set(asked))
    for r in answers:
        held = sorted(c for v, s, t, c in rows if s == r.symbol and t and r.start_ts <= t < r.end_ts)
        assert r.n_rows == len(held)
        if not held:
            assert r.avg_close is None and r.q50_close is None
            continue
        assert (r.min_close, r.max_close) == (held[0], held[-1]) and r.avg_close == pytest.approx(np.mean(held), rel=1e-12)
        assert r.std_close == (pytest.approx(np.std(held, ddof=1), rel=1e-6) if len(held) > 1 else None)
        for p, q in ((0.05, r.q05_close), (0.5, r.q50_close), (0.95, r.q95_close)):
            wanted = math.ceil(p * len(held))
            assert min(abs(i + 1 - wanted) for i, c in enumerate(held) if c == q) <= 0.005 * len(held) + 1


def test_sketches_of_answers_are_not_shuffled(spark, tmp_path):
    write_summaries(bars_from_closes(spark, [1, 2, 3]).select("venue", "symbol", "ts", "close"), str(tmp_path))
    requests = spark.createDataFrame([("V", "S", BASE, BASE + dt.timedelta(hours=1))], "venue string, symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    plan = range_statistics(spark, str(tmp_path), requests)._jdf.queryExecution().executedPlan().toString().splitlines()
    merged = [at for at, step in enumerate(plan) if "kll_merge_agg" in step and "partial_" not in step]
    assert merged and all("partial_kll_merge_agg" in plan[at + 1] for at in merged)


def test_indicators_as_of_equal_recomputing_each_day(spark):
    raw = read_minute_bars(spark, os.path.join(data_root(), "odd"))
    busiest = raw.groupBy("venue", "symbol").count().orderBy(F.desc("count")).limit(3).select("venue", "symbol")
    raw = raw.join(busiest, ["venue", "symbol"])
    found = {(r.venue, r.symbol, r.as_of): r for r in indicators_as_of(raw).collect()}
    days = sorted({k[2] for k in found})
    assert len(days) > 100
    for day in [*random.Random(1).sample(days, 6), days[-1]]:
        known = latest_usable_bars(raw.filter(F.col("received_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")))
        last = {(r.venue, r.symbol): r for r in with_indicators(known.drop("received_at"), tail=1).collect()}
        for (venue, symbol, as_of), r in found.items():
            if as_of == day:
                want = last[venue, symbol]
                assert (r.ts, r.close) == (want.ts, want.close)
                assert (r.sma_20, r.macd, r.rsi_14) == pytest.approx((want.sma_20, want.macd, want.rsi_14), rel=1e-9, abs=1e-9 * r.close)


def test_withdrawn_and_corrected_bars_as_of(spark):
    day = lambda d, h=12: dt.datetime(2024, 3, d, h)
    epoch = lambda t: (t - dt.datetime(1970, 1, 1)).total_seconds()
    rows = [(day(1), 10.0, day(1)), (day(2), 11.0, day(2)), (day(2), 12.0, day(4)), (day(3), 13.0, day(3)), (day(3), math.nan, day(5))]
    raw = spark.createDataFrame(
        [("V", "S", epoch(t), c, c, c, c, 1.0, at) for t, c, at in rows],
        "venue string, symbol string, epoch_s double, open double, high double, low double, close double, volume double, received_at timestamp_ntz",
    )
    found = [(r.as_of.day, r.ts.day, r.close, r.sma_20, r.now_close) for r in indicators_as_of(raw).orderBy("as_of").collect()]
    assert found == [(1, 1, 10, 10, 10), (2, 2, 11, 10.5, 12), (3, 3, 13, pytest.approx(34 / 3), None), (4, 3, 13, pytest.approx(35 / 3), None), (5, 2, 12, 11, 12)]


def test_day_ends_are_looked_at_without_python_workers(spark):
    raw = spark.createDataFrame(
        [("V", "S", 1.7e9, 1.0, 1.0, 1.0, 1.0, 1.0, BASE)],
        "venue string, symbol string, epoch_s double, open double, high double, low double, close double, volume double, received_at timestamp_ntz",
    )
    found = indicators_as_of(raw)
    assert "InPandas" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.close, r.sma_20, r.macd, r.rsi_14) for r in found.collect()] == [(1, 1, 0, 100)]


def _cheapest(moves, min_run, price):
    """Every division tried, by memory of the best cost up to each move."""
    total = np.concatenate([[0.0], np.cumsum(moves**2)])
    best = [0.0] + [math.inf] * len(moves)
    for t in range(min_run, len(moves) + 1):
        for s in range(t - min_run + 1):
            best[t] = min(best[t], best[s] + (t - s) * math.log(max((total[t] - total[s]) / (t - s), 1e-12)) + price)
    return best[-1]


def test_patterns_do_not_depend_on_blocks(spark):
    bars = latest_usable_bars(read_minute_bars(spark, os.path.join(data_root(), "sf0.01"))).drop("received_at")
    whole, cut = (sorted(price_patterns(bars, block_rows=n).collect()) for n in (50_000, 3))
    assert whole == cut and len(whole) > 100
