"""Streamed alerts against following the bars one by one."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candela.functions.time import epoch_to_ts, ntz_literal
from candela.operators.cleaning import valid_bars_strict
from candela.sources.tables import read_minute_bars
from candela.streaming.alerts import stream_rsi_alerts
from tests.conftest import data_root


def _alerts(bars):
    counted = defaultdict(list)
    for r in sorted(bars, key=lambda r: (r.received_at, r.ts, r.open, r.high, r.low, r.close, r.volume)):
        rows = counted[r.venue, r.symbol]
        if not rows or r.ts > rows[-1].ts:
            rows.append(r)
    found = {}
    for key, rows in counted.items():
        zone = entered = None
        for i, r in enumerate(rows):
            changes = [rows[j].close - rows[j - 1].close for j in range(max(1, i - 13), i + 1)]
            gain, loss = sum(c for c in changes if c > 0), -sum(c for c in changes if c < 0)
            rsi = 100 - 100 / (1 + gain / loss) if loss > 0 else 100.0
            now = "overbought" if rsi > 70 + 1e-6 else "oversold" if rsi < 30 - 1e-6 else "neutral"
            if now != zone:
                zone, entered = now, i
            if zone != "neutral" and i - entered == 2:
                found[(*key, r.ts)] = (zone, rows[entered].ts, r.close, pytest.approx(rsi, abs=1e-9))
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_stay_is_alerted_once_across_restarts(spark, tmp_path, dataset):
    raw = read_minute_bars(spark, os.path.join(data_root(), dataset)).filter(F.col("received_at").isNotNull())
    times = sorted(r[0] for r in raw.select("received_at").collect())
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    cuts = [times[0], times[len(times) // 3], times[len(times) // 3 + 5], None]
    for start, end in zip(cuts, cuts[1:]):
        part = raw.filter(F.col("received_at") >= ntz_literal(start))
        part = part if end is None else part.filter(F.col("received_at") < ntz_literal(end))
        part.repartition(3).write.mode("append").parquet(landing)
        stream_rsi_alerts(spark, landing, sink, checkpoint, state_partitions=2)
    # Starting once more without new bars changes nothing.
    found = stream_rsi_alerts(spark, landing, sink, checkpoint).collect()
    expected = _alerts(valid_bars_strict(raw).withColumn("ts", epoch_to_ts(F.col("epoch_s"))).filter("ts is not null").collect())
    assert {(r.venue, r.symbol, r.alert_ts): (r.zone, r.entered_ts, r.close, r.rsi_14) for r in found} == expected
    assert len(found) == len(expected) > 10
