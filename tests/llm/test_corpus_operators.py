"""Operators that compare or place documents, against brute force on small rows."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import components, decontamination, mixing, sharding, signature_tree, similar_documents

DOCS = "doc_id long, text string, source string, n long, shard string"


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, (sources or {}).get(i, "s"), 0, "clash") for i, t in enumerate(texts)], DOCS)


def _variants(rng, count):
    """Texts that copy one another with a few changed words."""
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é"]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 60))] for _ in range(count // 4)]
    while len(texts) < count:
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(copy + [rng.choice(vocabulary)] * rng.randint(0, 2))
    return [" ".join(t) for t in texts]


def _components(sets):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", block)
    texts = [*_variants(random.Random(8), 240), None, "", " \n", "One", "one", "x " * 5000]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    rows = similar_documents.similar_components(_docs(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, _components(sets), strict=True))]


def test_no_documents_at_all(spark):
    none = _docs(spark, ["a"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert similar_documents.similar_components(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(_docs(spark, ["a b"]), benchmark).first().n_words == 2
    assert sharding.shard_documents(none).count() == 0
    assert mixing.mix_documents(none, F.array("source")).count() == 0


def test_signature_tree_finds_all_links():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 80), dtype=np.uint64)
        for _ in range(rng.integers(1, 8)):
            sets.append(np.unique(np.where(rng.random(len(base)) < 0.08, rng.integers(0, 2**63, len(base), dtype=np.uint64), base)))
    assert signature_tree.similar_groups(sets, 80).tolist() == _components([set(s.tolist()) for s in sets])


def test_connected_components(spark, tmp_path):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (50, 51), (51, 50)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "c"))
    expected = {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100), 50: 50, 51: 50}
    rows = found.collect()
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)


def test_contamination(spark):
    rng = random.Random(2)
    words = ["Alpha", "beta", "É", "é", "c1"] + [f"q{i}" for i in range(40)]
    items = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 12, 13, 14, 30, 30)] + [None, "!?", "q1 q2"]
    texts = [", ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [f"{texts[k]} {(items[k % 8]).upper() if k % 2 else items[k % 8]}, {texts[k + 1]}" for k in range(20)]
    texts += [None, "", "q1", texts[3], ("x " * 3000) + items[6]]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: find.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in enumerate(items):
        w = cut(t)
        for s in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[s : s + 13]), set()).add(str(i))
    expected = []
    for d, t in enumerate(texts):
        w, hit, found = cut(t), set(), set()
        for window, owners in windows.items():
            for p in range(len(w) - len(window) + 1):
                if tuple(w[p : p + len(window)]) == window:
                    hit |= set(range(p, p + len(window)))
                    found |= owners
        expected.append((d, len(w), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_contamination(_docs(spark, texts), benchmark).collect())) == expected


def test_sharding(spark):
    docs = _docs(spark, [None, "é", *(f"t{i}" for i in range(3000))])
    rows = sharding.shard_documents(docs.union(docs.limit(3))).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(by_shard) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) < 1.6 * min(map(len, by_shard.values()))
    assert {r["size"] for r in rows if r.doc_id == 1} == {10} and 60 < sum(r.grown_shard == 24 for r in rows) < 200


@pytest.mark.parametrize("n", [7, 24, 31])
def test_growing_by_a_shard_gives_the_placement_for_one_more(spark, n):
    docs = _docs(spark, [f"t{i}" for i in range(2000)])
    grown = {r.doc_id: r.grown_shard for r in sharding.shard_documents(docs, n).collect()}
    assert grown == {r.doc_id: r.shard for r in sharding.shard_documents(docs, n + 1).collect()}


def test_null_text_has_no_words_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = mixing.mix_documents(_docs(spark, [None, "a b", ""]), F.array("source")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {r.doc_id: r["size"] for r in rows} == {0: 0, 1: 2, 2: 0}


def test_heavier_shard_moves_documents_only_into_its_subtree(spark):
    tree, docs = sharding.regular_tree(16), spark.range(3000).withColumnRenamed("id", "doc_id")
    heavier = [[list(rack) for rack in region] for region in tree]
    heavier[1][0][2] = 3.0
    moved = sharding.place(sharding.place(docs, "doc_id", tree), "doc_id", heavier, "new_")
    moves = moved.filter("shard <> new_shard").select("shard", "new_shard").distinct().collect()
    assert moves and all(8 <= r.new_shard < 16 for r in moves)
    assert all(r.new_shard == 10 for r in moves if 8 <= r.shard < 12)


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = {i: [None, "a", "b", "c", "d"][min(4, int(rng.expovariate(0.7)))] for i in range(2000)}
    docs = _docs(spark, [None if i == 5 else "w " * rng.randint(0, 40) for i in range(2000)], sources)
    rows = mixing.mix_documents(docs, F.array("source")).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        s = r.pattern[0]
        taken[s] += r.taken
        size[s] += r["size"]
        target[s] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 40 and target[s] <= 2 * size[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs, F.array("source")).collect()))


def test_overlapping_sources_share_their_documents():
    flow = mixing.cheapest_flow({("a", "b"): 100, ("a",): 50, ("b",): 10}, {"a": 60, "b": 100}, 2)
    assert sum(f.get("a", 0) for f in flow.values()) == 60 and sum(f.get("b", 0) for f in flow.values()) == 100
    assert all(sum(f.values()) <= n for f, n in zip(flow.values(), (100, 50, 10), strict=True))
    flow = mixing.cheapest_flow({("a", "b"): 100, ("a",): 10}, {"a": 60, "b": 100}, 2)
    assert sum(flow["a", "b"].values()) == 150 and flow["a",] == {"a": 10}
