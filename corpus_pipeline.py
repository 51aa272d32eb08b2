"""From raw documents to a sharded training corpus.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; :func:`run` writes every step's result as Parquet in the
session's shared folder and reads it back for the next, so a lost executor costs
a re-read. ``docs`` has the columns of the ``documents`` table, which all steps but the
last keep. Ids may be missing or repeated: a step that drops or repeats documents first
numbers the rows, and every row gets the verdict on its own text.

A step's result reads tables that the step staged. They are removed when the next step
begins, so write a result before you call another step.
"""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, mixing, quality_rules, sharding, similar_documents
from candela.operators.joins import broadcast_if_small
from candela.storage import RUN_FOLDERS, remove_own_folder, run_folder, stage

SHARDS = 24

#: What earlier steps staged and nobody reads any more.
_left_over: list[str] = []


def _clear(spark: SparkSession, docs: DataFrame) -> None:
    """Remove the tables that earlier steps staged, except those that ``docs`` is read from."""
    files = docs.inputFiles() if _left_over else []
    in_use = {f for f in _left_over if any(os.path.basename(f) in file for file in files)}
    for folder in _left_over:
        if folder not in in_use:
            remove_own_folder(spark, folder)
    _left_over[:] = in_use


def _step(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A step that first clears up after the ones before it."""

    @wraps(work)
    def run_step(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _clear(spark, docs)
        begun = len(RUN_FOLDERS)
        try:
            return work(spark, docs, data_dir)
        finally:
            _left_over.extend(RUN_FOLDERS[begun:])

    return run_step


def _numbered(spark: SparkSession, docs: DataFrame, step: str) -> DataFrame:
    """``docs`` with a unique ``_row``; staged, as the numbers would change with the next read."""
    return stage(spark, docs.withColumn("_row", F.monotonically_increasing_id()), run_folder(spark, f"{step}_rows"))


def _by_row(rows: DataFrame) -> DataFrame:
    """The same documents with their row number as the id."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(spark: SparkSession, rows: DataFrame, dropped: DataFrame, step: str) -> DataFrame:
    """Leave out the ``dropped`` row numbers; few are broadcast, so that texts stay where they are."""
    dropped = stage(spark, dropped.toDF("_row"), run_folder(spark, step))
    return rows.join(broadcast_if_small(dropped), "_row", "left_anti").drop("_row")


@_step
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the text rules or come from a failing source."""
    rows = _numbered(spark, docs, "low_quality")
    judged = quality_rules.judge_documents(_by_row(rows))
    return _without(spark, rows, judged.filter("not kept").select("doc_id"), "low_quality")


@_step
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of repeated rows.

    Documents without words are similar to none; they repeat one another if id and text are equal.
    """
    rows = _numbered(spark, docs, "near_duplicates")
    found = similar_documents.similar_components(_by_row(rows)).withColumnRenamed("doc_id", "_row")
    names = rows.select("_row", "doc_id", F.xxhash64("text").alias("text"))
    found = stage(spark, found.join(names, "_row"), run_folder(spark, "near_duplicates"))
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless, F.col("text"))]
    first = found.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    copies = found.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return _without(spark, rows, copies, "copies")


@_step
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a twentieth or more."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    rows = _numbered(spark, docs, "contaminated")
    found = decontamination.find_contamination(_by_row(rows), benchmark)
    return _without(spark, rows, found.filter("contaminated").select("doc_id"), "contaminated")


@_step
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    rows = _numbered(spark, docs, "source_mix")
    mixed = mixing.mix_documents(rows, F.array("source"), keep=("_row",)).filter("taken > 0")
    copies = mixed.select("_row", (F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    copies = stage(spark, copies, run_folder(spark, "copies_taken"))
    rows = rows.join(broadcast_if_small(copies), "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


@_step
def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the region, rack and shard that each document belongs to."""
    return sharding.place(docs, "doc_id", sharding.regular_tree(SHARDS))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for number, (_, step) in enumerate(STAGES):
        folder = run_folder(spark, f"corpus_{number}")
        docs = stage(spark, step(spark, docs, data_dir), folder)
        _clear(spark, docs)
        if number + 1 < len(STAGES):
            _left_over.append(folder)
    return docs
