"""Connected components of a graph held in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.storage import stage


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (``a, b``).

    Every round links each node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones; after a few rounds each component is a star
    around its smallest node. Minima are partial aggregates, so nodes with very many
    neighbours don't land in one task. Rounds are staged under ``folder``.
    """
    spark = edges.sparkSession
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = stage(spark, links, f"{folder}/0")
    seen, done = None, 0
    while seen != (seen := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select("v", "m")
        done += 1
        links = stage(spark, smaller.union(least.select("u", "m")).toDF("u", "v").distinct(), f"{folder}/{done}")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
