"""Block and allow lists for URLs, matched by host suffix and path prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: host, path and verdict of each rule: the top-level domain net and the German
#: pages of example.com are blocked, the English pages of example.net and the
#: French pages of org are allowed.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
PREFIX_CHARS = 8


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    capital = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return pages.withColumn("host", F.translate(found, capital, capital.lower())).withColumn("path", path)


def _expressions(host, path, labels: int, folders: int):
    """Every host suffix joined with every path prefix that a rule could name."""
    names = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), ".")
    )
    parts = F.split(path, "/")
    depth = F.least(F.size(parts) - 1, F.lit(folders))
    folder = F.when(depth > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )).otherwise(F.array().cast("array<string>"))
    prefixes = F.array_distinct(F.concat(folder, F.array(path)))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page with ``host``, ``path``, the winning ``rule`` and ``verdict``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains where the path begins with the rule's; a rule path names a folder
    (ending in ``/``) or one whole path. The longest rule wins, a block over an
    allow of equal length. Pages that no rule fits get ``default``, as do null
    URLs. Repeated pages are judged once each.

    URLs are expanded only as deep as the deepest rule goes, and each distinct
    host and path once. Expressions meet the rules on a short prefix of their
    digest, which keeps the join key small; the full digest then confirms.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    deepest = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/"))).alias("folders")
    ).first()
    labels, folders = deepest["labels"] or 1, deepest["folders"] or 1
    listed = rules.withColumn("rule", F.concat("host", "path")).withColumn("digest", F.sha2("rule", 256))
    listed = listed.select(
        F.substring("digest", 1, PREFIX_CHARS).alias("key"), F.col("digest").alias("rule_digest"), "rule",
        F.col("verdict").alias("rule_verdict"),
    )
    judged = with_host_and_path(pages.select("page_id", "url"))
    places = judged.select("host", "path").distinct()
    tried = places.select(
        "host", "path", F.explode(_expressions(F.col("host"), F.col("path"), labels, folders)).alias("expression")
    ).withColumn("digest", F.sha2("expression", 256)).withColumn("key", F.substring("digest", 1, PREFIX_CHARS))
    best = (
        tried.join(listed, "key").filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), (F.col("rule_verdict") == "block").alias("b"), "rule", "rule_verdict")).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.rule_verdict"), F.lit(default)).alias("verdict"),
    )
