"""The steps of the corpus pipeline on documents whose ids are missing or repeated."""

import pytest

import corpus_pipeline
from candela.storage import RUN_FOLDERS, exists

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS).repartition(3)


def _left(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_each_document_gets_its_own_verdict(spark, tmp_path, doc_id):
    spark.createDataFrame([(1, _text("q", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(doc_id, _text(name), "s") for name in "abc"]
    expected = sorted(((doc_id, t) for _, t, _ in clean), key=str)
    low = _docs(spark, [*clean, (doc_id, "too short", "s")])
    assert _left(corpus_pipeline.drop_low_quality(spark, low, str(tmp_path))) == expected
    held = _docs(spark, [*clean, (doc_id, _text("q", 20), "s")])
    assert _left(corpus_pipeline.drop_contaminated(spark, held, str(tmp_path))) == expected
    near = _docs(spark, [*clean, *clean])
    assert _left(corpus_pipeline.drop_near_duplicates(spark, near, str(tmp_path))) == expected


def test_smallest_id_of_similar_documents_stays(spark):
    rows = [(9, _text("a")), (3, _text("a") + " end"), (None, _text("a")), (5, _text("b")), (6, None), (6, None), (6, ""), (8, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, [(*r, "s") for r in rows]), "")
    assert _left(found) == sorted([(3, _text("a") + " end"), (5, _text("b")), (6, None), (6, ""), (8, "")], key=str)


def test_mix_takes_documents_without_ids_one_by_one(spark):
    rows = [(None, _text(f"{s}{i}x"), s) for s, n in (("a", 20), ("b", 60)) for i in range(n)]
    mixed = corpus_pipeline.mix_sources(spark, _docs(spark, rows), "").groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in mixed} == {"a": 40, "b": 80}


def test_run_leaves_only_its_result(spark, tmp_path):
    rows = [(i, _text(f"d{i}x"), f"s{i % 3}") for i in range(60)] + [(100, _text("d7x"), "s0"), (101, _text("q", 20), "s1"), (102, "short", "s1")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, _text("q", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    earlier = set(RUN_FOLDERS)
    found = corpus_pipeline.run(spark, str(tmp_path))
    kept = found.select("doc_id").distinct().collect()
    assert {r.doc_id for r in kept} <= set(range(60)) and len(kept) > 20
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "region", "rack", "shard"]
    left = [f for f in RUN_FOLDERS if f not in earlier and exists(spark, f)]
    assert len(left) == 1 and all(left[0] in f for f in found.inputFiles())


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
