"""Rolling indicators: hand-derived values and block-edge equivalence."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators.indicators import DEFAULT_PARAMS, with_indicators, with_price_change
from tests.helpers import BAR_SCHEMA, BASE, bars_from_closes


def _by_ts(df):
    return [r.asDict() for r in df.orderBy("venue", "symbol", "ts").collect()]


def test_ramp_values(spark):
    out = _by_ts(with_indicators(bars_from_closes(spark, [100 + i for i in range(120)]), block_rows=50))
    r0, r1, r25, r119 = out[0], out[1], out[25], out[119]
    assert r0["sma_7"] == 100 and r0["sma_90"] == 100
    assert r0["stddev_20"] is None and r0["band_upper"] is None
    assert r0["macd"] == 0 and r0["macd_signal"] == 0
    assert r1["sma_7"] == pytest.approx(100.5) and r1["stddev_20"] == pytest.approx(0.707107, abs=1e-6)
    assert r1["band_upper"] == pytest.approx(101.914214, abs=1e-6)
    assert r25["sma_7"] == pytest.approx(122) and r25["sma_90"] == pytest.approx(112.5)
    assert r25["stddev_20"] == pytest.approx(5.916080, abs=1e-6) and r25["band_upper"] == pytest.approx(127.332160, abs=1e-6)
    assert r25["macd"] == pytest.approx(7) and r25["macd_signal"] == pytest.approx(5)
    assert r119["sma_7"] == pytest.approx(216) and r119["sma_90"] == pytest.approx(174.5)
    assert r119["macd"] == pytest.approx(7) and r119["macd_signal"] == pytest.approx(7)
    assert all(r["rsi_14"] == 100 and r["rsi_30"] == 100 for r in out)


def test_degenerate_series(spark):
    flat = _by_ts(with_indicators(bars_from_closes(spark, [100] * 40)))
    assert all(r["rsi_14"] == 100 and r["macd"] == 0 for r in flat)
    assert all(r["band_upper"] == 100 and r["band_lower"] == 100 for r in flat[1:])
    falling = _by_ts(with_indicators(bars_from_closes(spark, [100 - i for i in range(40)])))
    assert falling[0]["rsi_14"] == 100 and all(r["rsi_14"] == 0 for r in falling[1:])
    one = _by_ts(with_indicators(bars_from_closes(spark, [5])))
    assert len(one) == 1 and one[0]["stddev_20"] is None and one[0]["band_lower"] is None
    empty = spark.createDataFrame([], BAR_SCHEMA)
    assert with_indicators(empty).count() == 0


def test_arrays_give_exactly_the_values_of_windows(spark):
    """Made-up closes with flat stretches and very large numbers, in blocks shorter than the longest frame too."""
    rng = random.Random(5)
    closes = [rng.choice([7.0, 7.1, rng.uniform(0.001, 90), 1.5e308 * (i > 380)]) or 3.3 for i in range(400)]
    bars = bars_from_closes(spark, closes)
    for rows in (bars, bars.limit(1), bars.limit(0)):
        for block_rows in (37, 50_000):
            windows, arrays = (_by_ts(with_indicators(rows, block_rows=block_rows, in_arrays=way)) for way in (False, True))
            assert list(map(repr, arrays)) == list(map(repr, windows))


def test_zigzag_rsi_and_change(spark):
    bars = bars_from_closes(spark, [10, 12, 11, 14, 13])
    rsi = [r["rsi_14"] for r in _by_ts(with_indicators(bars))]
    assert rsi[:2] == [100, 100]
    assert rsi[2:] == pytest.approx([66.666667, 83.333333, 71.428571], abs=1e-6)
    ch = _by_ts(with_price_change(bars))
    assert [r["change"] for r in ch] == [None, 2, -1, 3, -1]
    assert ch[0]["prev_close"] is None and ch[1]["prev_close"] == 10


def _whole_series_window(df):
    w = Window.partitionBy("venue", "symbol").orderBy("ts", "open", "high", "low", "close", "volume")

    def last(n):
        return w.rowsBetween(1 - n, 0)

    out = df.withColumns({f"sma_{n}": F.avg("close").over(last(n)) for n in DEFAULT_PARAMS.sma_periods})
    out = out.withColumn("stddev_20", F.stddev_samp("close").over(last(20)))
    out = out.withColumn("macd", F.col("sma_12") - F.col("sma_26"))
    return out.withColumn("rn", F.row_number().over(w))


def _series_with_edges(spark, seed=7):
    """Two series, gaps, tied times, exact copies and a hot run of one repeated bar."""
    rnd = random.Random(seed)
    rows = []
    for sym in ("AAA", "BBB"):
        t, price = BASE, 100.0
        for i in range(2200):
            t = t + dt.timedelta(minutes=rnd.choice([1, 1, 1, 2, 5, 90]))
            if rnd.random() < 0.2:
                continue
            price = max(1.0, price + rnd.choice([-1, 0, 1]) * rnd.random())
            bar = ("X", sym, t, price, price + 1, price - 1, price, float(rnd.randint(1, 9)))
            rows.append(bar)
            if rnd.random() < 0.05:
                rows.append(bar)  # exact copy
            if rnd.random() < 0.05:
                rows.append(("X", sym, t, price, price + 1, price - 1, price + 0.5, 3.0))  # tied time
    rows.extend([rows[500]] * 300)  # a long run of one repeated bar
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize("block_rows", [1, 50, 89, 90, 1000])
def test_blocked_equals_whole_series_window(spark, block_rows):
    bars = _series_with_edges(spark)
    got = with_indicators(bars, block_rows=block_rows).select(
        "venue", "symbol", "ts", "open", "high", "low", "close", "volume", "sma_7", "sma_90", "stddev_20", "macd"
    )
    ref = _whole_series_window(bars).select(*got.columns)
    assert got.count() == bars.count()
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_latest_rows_use_full_history(spark):
    from candela.operators.reports import latest_bars, latest_year

    bars = _series_with_edges(spark)
    full = with_indicators(bars, block_rows=97)
    tail = latest_bars(bars, n=1000, block_rows=97)
    n = bars.groupBy("symbol").count().collect()
    assert tail.count() == sum(min(1000, r["count"]) for r in n)
    assert tail.exceptAll(full).count() == 0
    ly = latest_year(bars, block_rows=97)
    top = full.groupBy("symbol").agg(F.max(F.year("ts")).alias("y"))
    expect = full.join(top, "symbol").filter(F.year("ts") == F.col("y")).drop("y").select(*ly.columns)
    assert ly.exceptAll(expect).count() == 0 and expect.exceptAll(ly).count() == 0


def test_one_long_series_spreads_over_many_tasks(spark):
    from candela.operators.indicators import indicator_rows

    bars = bars_from_closes(spark, [100 + (i % 37) for i in range(5000)])
    # Adaptive execution would merge this small shuffle into one partition;
    # switch that off to see how blocks are distributed.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = indicator_rows(bars, block_rows=100).withColumn("_part", F.spark_partition_id())
        assert rows.select("_block").distinct().count() == 50
        per_part = [r["count"] for r in rows.groupBy("_part").count().collect()]
    finally:
        spark.conf.unset(key)
    assert len(per_part) > 1 and max(per_part) < 5000
