"""Periodic runs against their plain definition."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from candela.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _plain_runs(words, min_length=6, repeats=4):
    n, runs = len(words), {}
    for period in range(1, n // repeats + 1):
        start = 0
        while start < n - period:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, repeats * period) and (start, end) not in runs:
                runs[start, end] = period
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in runs.items())


def test_runs_match_their_definition():
    rng = random.Random(5)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            at, p = rng.randrange(len(words) + 1), rng.randrange(1, 12)
            words[at:at] = (words[at : at + p] or [1]) * rng.randrange(2, 7)
        assert periodic_runs(np.array(words, dtype=np.int64), 6, 4) == sorted(_plain_runs(words), key=lambda r: (r[0], r[2])), words


def test_documents_keep_one_period_of_each_run(spark):
    prose = " ".join(f"w{i}" for i in range(50))
    loop = "so it goes on " * 5
    texts = [None, "", " \t\n", "one", prose, loop, f"{prose}\n{loop}  end", "a " * 6, "a " * 5, f"{loop}{prose} " * 4, loop]
    rows = [(i % 10, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    found = find_runs(docs).collect()
    assert len(found) == len(texts)
    by_text = {(r.doc_id, r.collapsed) for r in found}
    plain = [(i % 10, *_collapsed((t or "").encode().split())) for i, t in enumerate(texts)]
    assert by_text == {(i, c) for i, c, _ in plain}
    digests = {(r.doc_id, r.collapsed_sha256): r for r in run_digests(find_runs(docs)).collect()}
    for i, text, runs in plain:
        r = digests[i, sha256(text.encode()).hexdigest()]
        assert r.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *(best or (None,) * 3))
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])


def _collapsed(words):
    runs = _plain_runs(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), runs


def test_very_long_and_missing_rows(spark):
    long = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("repeat('x y z ', 300000)").alias("text"))
    row = find_runs(long).first()
    assert [tuple(r) for r in row.runs] == [(0, 900_000, 3)] and row.collapsed == "x y z"
    assert find_runs(long.limit(0)).count() == 0
