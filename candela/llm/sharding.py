"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A document descends the tree: at
each level every child draws a hash-based exponential number whose mean is one
over the child's weight, and the smallest draw wins. Changing a weight below
one node leaves the draws of all others as they were, so documents move only
into or out of that subtree. A shard that is added gets a region of its own and
therefore takes documents only into itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.running import running_totals

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

#: Regions of racks of shard weights; shards are numbered from 0 in this order.
Tree = list[list[list[float]]]


def regular_tree(n_shards: int, begun_with: int | None = None) -> Tree:
    """Equal shards: those that the store was begun with in full regions, each later one in its own.

    A store that keeps to the number it was ``begun_with`` (all its shards by default)
    grows by one shard at a time into the tree for one more. Below that number every
    shard has its own region.
    """
    begun_with = begun_with or n_shards
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    regions = begun_with // per_region if n_shards >= begun_with else 0
    full = [[[1.0] * SHARDS_PER_RACK for _ in range(RACKS_PER_REGION)] for _ in range(regions)]
    return full + [[[1.0]] for _ in range(n_shards - regions * per_region)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [[weight]]]


def _array(values: list) -> Column:
    return F.array(*(_array(v) if isinstance(v, list) else F.lit(v) for v in values))


def _draw(weights: Column, *path: Column) -> Column:
    """Index of the child that wins the weighted draw for the hashed ``path``."""

    def entry(weight, i):
        uniform = (F.shiftrightunsigned(F.xxhash64(*path, i), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        score = F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))
        return F.struct(score.alias("score"), i.alias("child"))

    return F.array_min(F.transform(weights, entry))["child"]


def _below(values: Column, *path: Column) -> Column:
    """The entry of a nested array that ``path`` leads to."""
    for index in path:
        values = F.get(values, index)
    return values


def place(rows: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """Add ``region``, ``rack`` (numbers within their parent) and ``shard``.

    Each name gets ``prefix``. The place depends on ``key`` and the tree alone;
    rows with a null key share one place.
    """
    region, rack, shard = (prefix + name for name in ("region", "rack", "shard"))
    racks = [[float(sum(r)) for r in g] for g in tree]
    first, at = [], 0
    for g in tree:
        first.append([])
        for r in g:
            first[-1].append(at)
            at += len(r)
    key = F.col(key)
    rows = rows.withColumn(region, _draw(_array([float(sum(g)) for g in racks]), key))
    rows = rows.withColumn(rack, _draw(_below(_array(racks), F.col(region)), key, F.col(region)))
    leaf = _draw(_below(_array(tree), F.col(region), F.col(rack)), key, F.col(region), F.col(rack))
    return rows.withColumn(shard, _below(_array(first), F.col(region), F.col(rack)) + leaf)


def shard_documents(docs: DataFrame, n_shards: int = 24, begun_with: int = 24) -> DataFrame:
    """One row per document with its shard and its gapless slot in that shard.

    ``size`` is the text's UTF-8 length plus 8 and ``text_crc32`` its checksum
    (null text: empty). ``grown_shard`` is where the document would be with one
    more shard: its present shard or the new one. Repeated rows share a shard
    and get slots of their own. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    tree = regular_tree(n_shards, begun_with)
    rows = place(rows, "doc_id", tree)
    rows = running_totals(rows, "shard", F.col("doc_id"), F.lit(1), ["doc_id", "size", "text_crc32"], docs.count())
    rows = place(rows, "doc_id", with_new_shard(tree), "grown_")
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("before").cast("long").alias("slot"), F.col("grown_shard").cast("int").alias("grown_shard"), "region", "rack",
    )
