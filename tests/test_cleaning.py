"""Cleaning, CSV parsing, outlier filters, volume statistics and calendar aggregates."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candela.functions.time import epoch_to_ts
from candela.operators import cleaning, stats, volume
from candela.operators.drawdown import worst_drawdown
from candela.operators.indicators import with_indicators
from candela.operators.median_bands import rolling_median_bands
from candela.operators.patterns import price_patterns
from candela.operators.quantiles import lower_median
from candela.plans.clean import clean_bars, enrich
from candela.sources.csv_lines import csv_rejected_lines, read_bars_csv
from candela.schema import RAW_SCHEMA, SERIES_KEYS
from tests.compare import assert_same_rows, spark_rows
from tests.helpers import bars_from_closes, with_calendar_columns

# Made-up export file with deliberately broken lines.
DIRTY_CSV = [
    "Timestamp,Open,High,Low,Close,Volume",
    "1704067200.0,100,110,90,105,2",
    "1704067260.9,105,106,104,104,1",
    "1704067320.0,104,104,104,104,0",
    "1704067380.0,-1,104,100,102,1",
    "1704067440.0,102,oops,100,101,1",
    "1704067500.0,101,102",
    "1704067560.0,101,99,103,100,1",
    ",100,101,99,100,1",
    "1704067680.0,100,101,99,NaN,1",
    "",
    "Timestamp,Open,High,Low,Close,Volume\r",
    " 1704067740 , 1e2,1.0E2,99.5,.5,3,extra,fields\r",
]


def _lines(spark, lines, name="exports/XV/AB-USD/2024-01.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_dirty_csv(spark):
    parsed = {r["line_no"]: r for r in read_bars_csv(_lines(spark, DIRTY_CSV)).collect()}
    assert sorted(parsed) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 13]
    assert parsed[2]["venue"] == "XV" and parsed[2]["symbol"] == "AB-USD"
    assert parsed[6]["high"] is None and parsed[7]["low"] is None and parsed[9]["epoch_s"] is None
    assert math.isnan(parsed[10]["close"])
    assert (parsed[13]["epoch_s"], parsed[13]["open"], parsed[13]["close"], parsed[13]["volume"]) == (1704067740.0, 100.0, 0.5, 3.0)
    rejected = {r["line_no"]: r["reason"] for r in csv_rejected_lines(_lines(spark, DIRTY_CSV)).collect()}
    assert rejected == {6: "bad_number", 7: "short_row", 9: "bad_number"}


def test_strict_and_lenient_validity(spark):
    parsed = read_bars_csv(_lines(spark, DIRTY_CSV)).drop("file_name", "line_no")
    strict = {r["epoch_s"] for r in cleaning.valid_bars_strict(parsed).collect()}
    assert strict == {1704067200.0, 1704067260.9, 1704067560.0, 1704067740.0}
    lenient = cleaning.valid_bars(parsed).collect()
    assert len(lenient) == 6  # also the NULL-time and the NaN-close rows
    feats = {r["ts"]: r for r in enrich(cleaning.valid_bars_strict(parsed)).collect()}
    first = feats[dt.datetime(2024, 1, 1, 0, 0)]
    assert first["day_of_week"] == 2 and first["bar_return"] == pytest.approx(0.05)
    assert first["bar_range"] == pytest.approx(0.2) and first["log_volume"] == pytest.approx(1.098612, abs=1e-6)
    assert dt.datetime(2024, 1, 1, 0, 1) in feats  # fraction of a second truncated
    assert feats[dt.datetime(2024, 1, 1, 0, 6)]["bar_range"] == pytest.approx(-0.039604, abs=1e-6)


def test_quarantine_reasons_partition_the_input(spark):
    raw = spark.createDataFrame(
        [
            ("V", "S", float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 1)),
            ("V", "S", 1.0, None, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 1)),
            ("V", "S", 1.0, float("inf"), 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 1)),
            ("V", "S", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, dt.datetime(2024, 1, 1)),
            ("V", "S", 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, dt.datetime(2024, 1, 1)),
        ],
        RAW_SCHEMA,
    )
    reasons = [r["reason"] for r in cleaning.quarantine_invalid_bars(raw).orderBy("epoch_s", "volume").collect()]
    assert sorted(reasons) == ["bad_time", "missing_value", "non_positive", "not_finite"]
    assert cleaning.valid_bars_strict(raw).count() + len(reasons) == raw.count()


@pytest.mark.parametrize("extra, kept", [(1.0, False), (10000.0, True), (99.0, True)])
def test_price_outliers(spark, extra, kept):
    bars = bars_from_closes(spark, [100] * 99 + [extra])
    out = cleaning.filter_price_outliers(bars)
    assert out.filter(F.col("close") == extra).count() == (1 if kept else 0)
    assert out.filter(F.col("close") == 100).count() == 99


def test_one_bar_and_constant_volume_are_kept(spark):
    assert cleaning.filter_price_outliers(bars_from_closes(spark, [5])).count() == 1
    three = with_calendar_columns(bars_from_closes(spark, [1, 2, 3], volumes=[0.1, 0.1, 0.1]))
    assert volume.filter_volume_outliers(three).count() == 3
    b = volume.volume_bounds(three).first()
    assert b["n_inside"] == 3


def test_volume_profile_and_correlation(spark):
    vols = list(range(1, 20)) + [1000]
    closes = [100 + v for v in range(1, 20)] + [100]
    bars = with_calendar_columns(bars_from_closes(spark, closes, volumes=vols))
    exact = volume.volume_profile(bars, exact=True).first()
    assert exact["n_rows"] == 20 and exact["total_volume"] == 1190 and exact["avg_volume"] == pytest.approx(59.5)
    assert exact["std_volume"] == pytest.approx(221.438479, abs=1e-6) and exact["median_volume"] == 10
    assert volume.volume_profile(bars).first()["median_volume"] == 10
    b = volume.volume_bounds(bars).first()
    assert b["lower"] == 0 and b["upper"] == pytest.approx(723.815437, abs=1e-6) and b["n_inside"] == 19
    assert volume.volume_price_correlation(bars).first()["correlation"] == pytest.approx(1.0)
    flat = with_calendar_columns(bars_from_closes(spark, [100] * 40))
    assert volume.volume_price_correlation(flat).first()["correlation"] is None


def test_calendar_aggregates(spark):
    days = [(dt.datetime(2022, 12, 31), 10, 1), (dt.datetime(2023, 1, 1), 20, 2), (dt.datetime(2023, 1, 2), 40, 4),
            (dt.datetime(2024, 1, 7), 60, 6), (dt.datetime(2024, 2, 29), 100, 8)]
    rows = [("V", "S", d, float(c), float(c), float(c), float(c), float(v)) for d, c, v in days]
    bars = with_calendar_columns(spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"))
    yearly = {r["year"]: r for r in stats.yearly_stats(bars).collect()}
    assert [yearly[y]["avg_price"] for y in (2022, 2023, 2024)] == [10, 30, 80]
    vol = {r["year"]: r["yearly_volatility"] for r in stats.yearly_volatility(bars).collect()}
    assert vol[2022] is None and vol[2023] == pytest.approx(47.140452, abs=1e-6) and vol[2024] == pytest.approx(35.355339, abs=1e-6)
    summary = stats.volatility_summary(stats.yearly_volatility(bars)).first()
    assert summary["avg_yearly_volatility"] == pytest.approx(41.247896, abs=1e-6)
    assert stats.overall_volatility(bars).first()["overall_volatility"] == pytest.approx(77.776277, abs=1e-6)
    bw = stats.best_worst_month(stats.monthly_stats(bars)).first()
    assert (bw["best_month"], bw["best_month_name"], bw["worst_month"], bw["worst_month_name"]) == (2, "February", 12, "December")
    ext = stats.price_extremes(stats.yearly_stats(bars)).first()
    assert (ext["overall_max"], ext["overall_min"]) == (100, 10)
    wk = {r["day_of_week"]: r for r in volume.volume_by_weekday(bars, exact=True).collect()}
    assert (wk[1]["median_volume"], wk[1]["total_volume"], wk[1]["avg_volume"], wk[1]["n_rows"]) == (2, 8, 4, 2)
    assert stats.latest_year_price(stats.yearly_stats(bars)).first()["latest_year"] == 2024


def test_exact_lower_median_against_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 4, 57, 5000][g]
        for _ in range(n):
            rows.append((g, rnd.choice([rnd.lognormvariate(0, 2), float(rnd.randint(1, 5)), -rnd.random()])))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in lower_median(df, ["g"], "v").collect()}
    for g in range(6):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[math.ceil(len(vals) / 2) - 1]


def test_clean_bars_does_not_depend_on_session_zone(spark):
    raw = spark.createDataFrame(
        [("V", "S", 1710037110.5, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 3, 10, 3))], RAW_SCHEMA
    )
    row = clean_bars(raw).first()
    assert row["ts"] == dt.datetime(2024, 3, 10, 2, 18, 30) and row["hour"] == 2


def test_csv_files_reader(spark, tmp_path):
    folder = tmp_path / "exports" / "XV" / "AB-USD"
    folder.mkdir(parents=True)
    (folder / "2024-01.csv").write_text("\n".join(DIRTY_CSV[:10]) + "\n")
    from candela.sources.csv_lines import read_csv_files

    rows = read_csv_files(spark, str(tmp_path / "exports" / "*" / "*" / "*.csv")).collect()
    assert len(rows) == 9 and {r["venue"] for r in rows} == {"XV"} and {r["symbol"] for r in rows} == {"AB-USD"}
    by_ts = {r["epoch_s"]: r for r in rows if r["epoch_s"] is not None}
    assert by_ts[1704067440.0]["high"] is None and math.isnan(by_ts[1704067680.0]["close"])
    assert by_ts[1704067500.0]["low"] is None


def test_event_time_zone_and_labels(spark):
    raw = spark.createDataFrame([("V", "S", 1704067200.0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 1))], RAW_SCHEMA)
    tokyo = cleaning.with_event_time(raw, tz="Asia/Tokyo").first()
    assert tokyo["ts"] == dt.datetime(2024, 1, 1, 9, 0)
    labelled = cleaning.with_calendar_labels(cleaning.with_calendar(cleaning.with_event_time(raw))).first()
    assert (labelled["month_name"], labelled["day_name"]) == ("January", "Monday")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_constant_volume_is_inside_its_bounds(spark, parts):
    bars = bars_from_closes(spark, [5.1] * 1000, volumes=[0.1] * 1000).repartition(parts)
    assert volume.volume_bounds(bars).first()["n_inside"] == 1000
    assert volume.filter_volume_outliers(bars).count() == 1000
    assert volume.volume_price_correlation(bars).first()["correlation"] is None


def test_time_in_milliseconds_keeps_its_bar(spark):
    times = spark.createDataFrame([(1.6e9,), (1.6e12,), (float("nan"),)], "epoch_s double")
    assert times.select(epoch_to_ts(F.col("epoch_s")).alias("ts")).filter("ts is not null").count() == 2


def test_one_series_without_venue_and_symbol(spark):
    raw = spark.createDataFrame(
        [(1.7e9 + 60 * i, *[100.0] * 4, 1.0) for i in range(99)] + [(1.8e9, *[1.0] * 4, 1.0)],
        "epoch_s double, open double, high double, low double, close double, volume double",
    )
    bars = clean_bars(raw, keys=())
    assert bars.count() == 99 and bars.columns[0] == "ts"
    assert with_indicators(bars, keys=(), tail=5).count() == 5
    assert volume.volume_bounds(bars, keys=()).first()["n_inside"] == 99


def test_bars_whose_time_spark_cannot_hold_keep_their_indicators(spark):
    rows = [("V", "S", 1.7e9 + 60 * i, 1.0 + i, 2.0 + i, 0.5 + i, 1.0 + i, 3.0, None) for i in range(5)]
    # A time given in microseconds by mistake.
    rows.append(("V", "S", 1.7e15, 3.0, 3.0, 3.0, 3.0, 3.0, None))
    bars = clean_bars(spark.createDataFrame(rows, RAW_SCHEMA))
    found = with_indicators(bars).orderBy("ts").collect()
    assert len(found) == bars.count() == 6
    assert found[0]["ts"] is None and found[0]["sma_7"] == 3


@pytest.mark.parametrize("n", [1, 120])
def test_operators_take_a_single_series_without_keys(spark, n):
    closes = [10 + i % 7 for i in range(n)]
    keyed = with_calendar_columns(bars_from_closes(spark, closes, volumes=range(1, n + 1)))
    single = keyed.drop("venue", "symbol")
    operators = [
        lambda b, k: volume.volume_profile(b, k, exact=True), volume.volume_bounds, volume.volume_price_correlation, worst_drawdown,
        lambda b, k: rolling_median_bands(b, keys=k), lambda b, k: price_patterns(b, keys=k),
        lambda b, k: volume.volume_by_weekday(b, k, exact=True),
    ]
    for operator in operators:
        alone, one = operator(single, ()), operator(keyed, SERIES_KEYS).drop("venue", "symbol")
        assert alone.dtypes == one.dtypes
        assert_same_rows(spark_rows(alone), spark_rows(one), rtol=1e-12)
