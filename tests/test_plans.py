"""Plan shape: no whole-series single task, no Python UDF, pruned scans."""

import contextlib
import datetime as dt
import io
import os

import pytest

from candela import jobs
from candela.operators.indicators import with_indicators
from tests.conftest import data_root
from tests.helpers import bars_from_closes


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_indicator_plan_has_no_single_partition_exchange(spark):
    plan = _plan(jobs.technical_indicators(spark, os.path.join(data_root(), "sf0.001")))
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.yearly_stats(spark, os.path.join(data_root(), "sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("received_at" not in s for s in schemas)


def test_strict_filter_reaches_the_scan(spark):
    plan = _plan(jobs.valid_bars_strict(spark, os.path.join(data_root(), "sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(open,0.0)" in pushed[0]


def test_hot_series_filter_reaches_the_scan(spark):
    plan = _plan(jobs.hot_series_indicators(spark, os.path.join(data_root(), "sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(venue,XHUB)" in p and "EqualTo(symbol,KVA-USD)" in p for p in pushed)


def test_cleaning_does_not_shuffle_the_bars(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "64k")
    try:
        plan = _plan(jobs.clean_bars(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.unset(key)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_latest_rows_drop_older_bars_before_any_shuffle(spark):
    plan = _plan(jobs.latest_bars(spark, os.path.join(data_root(), "sf0.01")))
    # Steps are listed from the scans up.
    steps = plan.split("\n\n")
    cut = next(i for i, step in enumerate(steps) if "BroadcastHashJoin" in step and ">= _since" in step)
    shuffle = next(i for i, step in enumerate(steps) if "Exchange" in step and "hashpartitioning" in step and ") Exchange" in step)
    assert cut < shuffle


@pytest.mark.parametrize("tail", [1, 40, "latest_year"])
def test_end_of_series_equals_whole_history(spark, tail):
    start = dt.datetime(2023, 12, 30)
    bars = bars_from_closes(spark, [100 + (7 * i) % 31 for i in range(300)], step_minutes=17, start=start)
    bars = bars.union(bars_from_closes(spark, [5, 6, 6], symbol="SHORT", start=start)).union(bars.limit(3))
    whole = with_indicators(bars, block_rows=50).collect()
    kept = []
    for symbol in ("S", "SHORT"):
        rows = sorted((r for r in whole if r.symbol == symbol), key=lambda r: (r.ts, r.close))
        kept += rows[-tail:] if tail != "latest_year" else [r for r in rows if r.ts.year == rows[-1].ts.year]
    found = with_indicators(bars, tail=tail, block_rows=50).collect()
    assert sorted(found, key=str) == sorted(kept, key=str)
