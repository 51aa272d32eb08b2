"""Jobs that write tables: reruns, stops and restarts end in one complete run's result."""

import datetime as dt
import os
import time
import uuid

from pyspark.sql import functions as F

from candela.operators.cleaning import dedupe_bars
from candela.operators.indicators import with_indicators
from candela.plans import incremental, ingest, market
from candela.plans.clean import clean_bars
from candela.operators.cleaning import valid_bars_strict
from candela.schema import RAW_SCHEMA
from candela.functions.time import ntz_literal, ts_seconds


def _fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _feed(spark):
    """A made-up raw feed: two series, a re-send, an exact repeat, an invalid
    row, a late bar and a bar too late for its hour."""
    t0 = dt.datetime(2024, 5, 1, 10, 0)
    rows = []
    for i in range(200):
        ts = t0 + dt.timedelta(minutes=i)
        for sym, base in (("AAA", 100.0), ("BBB", 50.0)):
            p = base + (i % 17) - 8
            rows.append(("V", sym, (ts - dt.datetime(1970, 1, 1)).total_seconds(), p, p + 1, p - 1, p, 1.0 + i % 5, ts + dt.timedelta(seconds=30)))
    late_ts = t0 + dt.timedelta(minutes=30)
    e = (late_ts - dt.datetime(1970, 1, 1)).total_seconds()
    rows.append(("V", "AAA", e + 15, 90.0, 91.0, 89.0, 90.5, 2.0, t0 + dt.timedelta(hours=2)))  # late, counted
    rows.append(("V", "AAA", e + 20, 90.0, 91.0, 89.0, 90.5, 2.0, t0 + dt.timedelta(hours=5)))  # too late for its hour
    rows.append(("V", "AAA", e, 95.0, 96.0, 94.0, 95.5, 3.0, t0 + dt.timedelta(hours=3)))  # re-send of a bar
    rows.append(rows[10])  # exact repeat
    rows.append(("V", "BBB", e, -1.0, 1.0, 1.0, 1.0, 1.0, t0 + dt.timedelta(hours=1)))  # invalid
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _land(spark, raw, landing, parts):
    """Write ``raw`` into ``landing`` as ``parts`` files in arrival order."""
    lo, hi = raw.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    for k in range(parts):
        part = raw.filter(F.col("received_at") >= ntz_literal(lo + step * k))
        if k < parts - 1:
            part = part.filter(F.col("received_at") < ntz_literal(lo + step * (k + 1)))
        part.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.0)


def test_incremental_update_resumes_after_a_stop(spark, tmp_path):
    raw = _feed(spark)
    state = _fresh(tmp_path)
    step = dt.timedelta(minutes=45)
    incremental.incremental_indicator_update(spark, raw, state, step=step, stop_after=2)
    out = incremental.incremental_indicator_update(spark, raw, state, step=step)
    expect = with_indicators(clean_bars(raw))
    assert _same(out, expect.select(*out.columns))


def test_incremental_update_takes_rows_that_arrive_later_in_the_same_period(spark, tmp_path):
    raw = _feed(spark)
    state = _fresh(tmp_path)
    half = raw.agg(F.percentile_approx(ts_seconds(F.col("received_at")), 0.5)).first()[0]
    early = raw.filter(ts_seconds(F.col("received_at")) <= half)
    incremental.incremental_indicator_update(spark, early, state)
    out = incremental.incremental_indicator_update(spark, raw, state)
    assert _same(out, with_indicators(clean_bars(raw)).select(*out.columns))


def test_an_increment_is_seen_whole_or_not_at_all(spark, tmp_path):
    raw = _feed(spark)
    state = _fresh(tmp_path)
    early = raw.filter(F.col("received_at") < ntz_literal(dt.datetime(2024, 5, 1, 12)))
    table = incremental.incremental_indicator_update(spark, early, state)
    before = with_indicators(clean_bars(early)).select(*table.columns)
    # the job stops after writing its next version, before committing it
    incremental._write_version(raw, raw, state, 2)
    assert _same(incremental.read_indicator_table(spark, state), before)
    after = incremental.incremental_indicator_update(spark, raw, state)
    assert _same(after, with_indicators(clean_bars(raw)).select(*after.columns))
    done = incremental.commits(spark, state)
    incremental.incremental_indicator_update(spark, raw, state)
    assert incremental.commits(spark, state) == done


def test_increments_write_only_the_days_they_change(spark, tmp_path):
    """Made-up bars every hour; one crash of the price moves the outlier limit below a bar dropped before."""
    start, rows = dt.datetime(2024, 1, 1), []
    closes = [100.0 + i % 7 for i in range(1200)]
    closes[300] = 20.0
    closes[1100:] = [15.0 + i % 3 for i in range(100)]
    for i, c in enumerate(closes):
        at = start + dt.timedelta(hours=i)
        rows.append(("V", "S", (at - dt.datetime(1970, 1, 1)).total_seconds(), c, c, c, c, 1.0, at))
    raw, state, written = spark.createDataFrame(rows, RAW_SCHEMA), _fresh(tmp_path), []
    for hours in (800, 900, 1000, 1200):
        arrived = raw.filter(F.col("received_at") < ntz_literal(start + dt.timedelta(hours=hours)))
        out = incremental.incremental_indicator_update(spark, arrived, state, step=dt.timedelta(days=3650))
        assert _same(out, with_indicators(clean_bars(arrived)).select(*out.columns))
        version = len(incremental.commits(spark, state))
        written.append(spark.read.parquet(os.path.join(state, "rows", f"version={version}")).count())
    # Each day is written whole: 900 and 1000 start within a day. The last increment brings a dropped bar back.
    assert written == [799, 100 + 800 % 24, 100 + 900 % 24, 1200]


def test_ingest_rerun_replaces(spark, tmp_path):
    # made-up export lines, including broken ones
    lines = spark.createDataFrame(
        [
            ("exports/V/AB-USD/2024-01.csv", 1, "Timestamp,Open,High,Low,Close,Volume"),
            ("exports/V/AB-USD/2024-01.csv", 2, "1704067200,1,2,0.5,1.5,3"),
            ("exports/V/AB-USD/2024-01.csv", 3, "1704067260,1,2,0.5,1.5,0"),
            ("exports/V/AB-USD/2024-01.csv", 4, "1704067320,1,2"),
            ("exports/V/AB-USD/2024-01.csv", 5, "1704067380,1,x,0.5,1.5,3"),
        ],
        "file_name string, line_no int, line string",
    )
    out = _fresh(tmp_path)
    first = ingest.ingest_csv_exports(spark, lines, out).collect()
    again = ingest.ingest_csv_exports(spark, lines, out).collect()
    assert len(first) == len(again) == 1
    q = {r["line_no"]: r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert q == {3: "non_positive", 4: "short_row", 5: "bad_number"}


def test_published_datasets_round_trip(spark, tmp_path):
    bars = clean_bars(_feed(spark))
    out = _fresh(tmp_path)
    audit = {r["dataset"]: (r["n_rows"], r["status"]) for r in market.analyze_market(spark, bars, out).collect()}
    assert set(audit) == set(market.DATASETS) and all(s == "OK" for _, s in audit.values())
    assert audit["latest_data_with_indicators"][0] == bars.count()
    for name in market.DATASETS:
        files = [f for f in os.listdir(os.path.join(out, name)) if f.startswith("part-")]
        assert len(files) == 1
    written = market.write_bars_parquet(spark, bars, os.path.join(out, "bars"))
    again = market.write_bars_parquet(spark, bars, os.path.join(out, "bars"))
    assert written.schema == bars.schema and _same(again, bars)


def test_market_summary_one_row_per_series(spark):
    bars = clean_bars(_feed(spark))
    s = market.market_summary(bars)
    assert s.count() == 2 and s.filter(F.col("latest_ts").isNull()).count() == 0
