"""Word-by-word language identification."""

import itertools

import numpy as np

from candela.llm.language_id import forward_backward, identify_languages, train

# Made-up sentences: each language has words and endings of its own.
NORTH = "the northing wolding of the frosting is bolding and the wind is colding"
SOUTH = "la soleta del maro es una calleta y la playeta es otra grandeta"


def test_chances_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths, steps = np.array([5, 3, 3, 1]), rng.random((3, 3)) + 0.1
    words = rng.random((12, 3)) + 0.1
    forward, backward = forward_backward(words, lengths, steps)
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)
    start = 0
    for n in lengths:
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = steps[:, path[0]].sum() * np.prod([words[start + i, k] for i, k in enumerate(path)])
            weight *= np.prod([steps[a, b] for a, b in zip(path, path[1:])])
            expected[range(n), path] += weight
        np.testing.assert_allclose(chances[start : start + n], expected / expected.sum(axis=1, keepdims=True))
        start += n


def _model(spark):
    rows = [(" ".join(np.random.default_rng(i).permutation(t.split())), k) for i in range(60) for k, t in (("n", NORTH), ("s", SOUTH))]
    return train(spark.createDataFrame([*rows, ("no label", None), (None, "n"), ("123", "x")], "text string, lang string"))


def test_switching_texts_are_split_and_odd_texts_have_a_result(spark):
    model = _model(spark)
    assert model.languages == ["n", "s"]
    texts = [NORTH, SOUTH.upper(), f"{NORTH}. {SOUTH}!", None, "", "12 + 34 ½", f"{SOUTH} " * 20_000, "ß", NORTH]
    docs = spark.createDataFrame([(i % 8, t, "s", 9.0) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, score double")
    found = sorted(identify_languages(docs, model).collect(), key=lambda r: r.doc_id)
    assert len(found) == 9 and found[0] == found[1]
    rows = {r.doc_id: r for r in found}
    assert [rows[i].lang_pred for i in (0, 1, 3, 4, 5, 6)] == ["n", "s", "und", "und", "und", "s"]
    assert all(0 <= r.score <= 1 for r in found) and rows[0].score > 0.9 and rows[7].lang_pred in ("n", "s")
    n = len(NORTH.split())
    assert [tuple(s) for s in rows[2].spans] == [(0, n, "n"), (n, len(SOUTH.split()), "s")]
    assert rows[3].spans == [] and rows[3].score == 0


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(none)
    assert identify_languages(none, model).count() == 0
    text = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert identify_languages(text, model).first().lang_pred == "und"
