"""Runnable jobs: one function ``(spark, data_dir) -> DataFrame`` per operator.

``data_dir`` holds ``documents``, ``benchmark`` and ``pages`` as Parquet tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, html_extraction, language_id, mixing, quality_rules, secret_scan, sharding
from candela.llm import similar_documents, tokenizer_alignment, url_filters


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own text and by its source's record."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 24 shards."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark text in every document."""
    return decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share most of their word sequences."""
    return similar_documents.similar_components(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_articles(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide how many words of every document a mix of its sources takes."""
    return mixing.mix_documents(_table(spark, data_dir, "documents"), F.array("source"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the block and allow lists."""
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials and keys in every document."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with a model that has not seen a third of them.

    The held-out third, chosen by the id's checksum, shows how well the model does.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two public tokenizers on every document."""
    return tokenizer_alignment.alignment_report(_table(spark, data_dir, "documents"))
