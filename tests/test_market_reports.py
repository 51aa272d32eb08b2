"""The correlation tree, the market index and the publishing record."""

import datetime as dt
import math
import random

import pytest

from candela.operators import tree
from candela.operators.market_index import market_index
from candela.operators.tree import series_tree
from candela.plans.market import publish_with_record
from tests.helpers import bars_from_closes, with_calendar_columns

PAIRS = "venue_a string, symbol_a string, venue_b string, symbol_b string, n_days long, correlation double"


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_tree_keeps_links_that_connect_something_new(spark, links_per_task):
    rng = random.Random(3)
    series = [(f"V{i % 3}", f"S{i:02}") for i in range(40)]
    links = [(*a, *b, 30, rng.choice([None, *(x / 20 for x in range(-20, 21))])) for a in series[:30] for b in series[:30] if a < b]
    links += [(*series[i], *series[i + 1], 30, 0.5) for i in range(30, 39)]
    expected, group = [], {s: {s} for s in series}
    for link in sorted((x for x in links if x[5] is not None), key=lambda x: (-x[5], x[:4])):
        a, b = link[:2], link[2:4]
        if b not in group[a]:
            expected.append((*link[:4], link[5]))
            joined = group[a] | group[b]
            group |= dict.fromkeys(joined, joined)
    found = series_tree(spark.createDataFrame(links, PAIRS), links_per_task).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    assert {r.tree_size for r in found} == {30, 10}
    assert series_tree(spark.createDataFrame([], PAIRS)).count() == 0


def test_tasks_hold_links_without_the_names_of_their_series(spark, monkeypatch):
    forest = tree._forest

    def only_numbers(links):
        assert all(kind.kind in "if" for kind in links.dtypes), "a million links with names take several times the memory"
        return forest(links)

    monkeypatch.setattr(tree, "_forest", only_numbers)
    links = [("V", "A", "V", "B", 30, 0.5), ("V", "A", "V", "C", 30, 0.4), ("V", "B", "V", "C", 30, 0.3)]
    found = series_tree(spark.createDataFrame(links, PAIRS)).collect()
    assert sorted(tuple(r) for r in found) == [("V", "A", "V", "B", 0.5, 3), ("V", "A", "V", "C", 0.4, 3)]


def test_index_weighs_moves_by_last_months_turnover(spark):
    start = dt.datetime(2024, 1, 30)
    day = 24 * 60
    bars = bars_from_closes(spark, [10, 10, 11, 12.1], symbol="A-USD", step_minutes=day, volumes=[3] * 4, start=start)
    bars = bars.union(bars_from_closes(spark, [20, 20, 10], symbol="B-USD", step_minutes=day, volumes=[0.5] * 3, start=start))
    bars = bars.union(bars_from_closes(spark, [5, 6], symbol="C-EUR", step_minutes=day, start=start))
    rows = market_index(with_calendar_columns(bars)).orderBy("day").collect()
    assert [(r.quote_asset, r.day.day, r.n_members, r.n_traded) for r in rows] == [("USD", 1, 2, 2), ("USD", 2, 2, 1)]
    first = 0.75 * math.log(1.1) + 0.25 * math.log(0.5)
    assert [r.log_return for r in rows] == pytest.approx([first, 0.75 * math.log(1.1)])
    assert rows[1].index_level == pytest.approx(100 * math.exp(first + 0.75 * math.log(1.1)))


def test_report_notices_a_venue_that_stopped(spark, tmp_path):
    listed = spark.createDataFrame([("A-USD",), ("B-USD",), ("C-USD",), ("D-USD",)], "symbol string")
    part = lambda symbol, n, venue="V": with_calendar_columns(bars_from_closes(spark, range(1, n + 1), venue, symbol))
    earlier = part("A-USD", 5).union(part("A-USD", 4, "W")).union(part("B-USD", 5))
    first = publish_with_record(spark, earlier, listed, str(tmp_path)).collect()
    assert len(first) == 14 and {r.status for r in first} == {"new"} and {r.previous_rows for r in first} == {None}
    later = part("A-USD", 9).union(part("A-USD", 4, "W")).union(part("B-USD", 5)).union(part("C-USD", 2))
    found = {(r.symbol, r.dataset): r for r in publish_with_record(spark, later, listed, str(tmp_path)).collect()}
    assert len(found) == 21
    got = {s: (found[s, "yearly_stats"].status, found[s, "yearly_stats"].stopped_venues) for s in ("A-USD", "B-USD", "C-USD")}
    assert got == {"A-USD": ("moving", 1), "B-USD": ("stopped", 1), "C-USD": ("new", 0)}
    latest = found["A-USD", "latest_data_with_indicators"]
    assert (latest.n_rows, latest.previous_rows) == (13, 9) and latest.newest_bar > latest.previous_newest_bar
