"""The strongest correlations that connect all series without a loop."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.operators.worker_code import ship_package_code
from candela.storage import run_folder, stage

SIDES = (["venue_a", "symbol_a"], ["venue_b", "symbol_b"])
LINKS_PER_TASK = 1_000_000


def _forest(links: pd.DataFrame) -> pd.DataFrame:
    """The links that connect something new when taken from the strongest on, with the size of their tree.

    Series are numbers (``a, b``) in order of their names, so a million links take some 100 MB.
    """
    links = links.sort_values(["correlation", "a", "b"], ascending=[False, True, True], ignore_index=True)
    series, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    ends = ends.reshape(-1, 2).astype(np.int32)
    parent, size = list(range(len(series))), [1] * len(series)

    def root(k: int) -> int:
        while (above := parent[k]) != k:
            parent[k] = parent[above]
            k = above
        return k

    kept = []
    for at, (a, b) in enumerate(zip(map(int, ends[:, 0]), map(int, ends[:, 1]))):
        a, b = sorted((root(a), root(b)), key=size.__getitem__)
        if a != b:
            parent[a] = b
            size[b] += size[a]
            kept.append(at)
    return links.iloc[kept].assign(tree_size=[size[root(int(a))] for a in ends[kept, 0]])


def series_tree(correlations: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Correlations kept if no stronger ones connect their two series already, and the ``tree_size`` in series.

    Equal correlations are taken in order of the series' names; those that are NULL are no links. A
    link that closes a loop of stronger ones in any part of the table does so in the whole.
    Parts are therefore thinned out side by side, each to fewer links than it has series,
    until what is left fits one task. Meanwhile a series goes by a number instead of its names.
    """
    spark, folder = correlations.sparkSession, run_folder(correlations.sparkSession, "series_tree")
    links = correlations.filter("correlation is not null").select(*SIDES[0], *SIDES[1], "correlation")
    links = stage(spark, links, f"{folder}/0")
    ends = [F.struct(*(F.col(name).alias(name[:-2]) for name in side)) for side in SIDES]
    series = links.select(F.inline(F.array(*ends))).distinct()
    # Sorted rows get rising numbers, without all of them being in one task.
    series = stage(spark, series.orderBy("venue", "symbol").withColumn("number", F.monotonically_increasing_id()), f"{folder}/series")
    numbers = [
        broadcast_if_small(series.select(F.col("number").alias(end), F.col("venue").alias(venue), F.col("symbol").alias(symbol)))
        for end, (venue, symbol) in zip("ab", SIDES)
    ]
    left, before, turn = links.count(), None, 0
    for number, side in zip(numbers, SIDES):
        links = links.join(number, side)
    links = links.select("a", "b", "correlation")

    schema = "a long, b long, correlation double, tree_size long"
    ship_package_code()
    # Once the parts' forests are no smaller than before, they hold little more than one link a series.
    while left > links_per_task and left != before:
        turn, before = turn + 1, left
        part = F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.lit(-(-left // links_per_task)))
        links = stage(spark, links.groupBy(part).applyInPandas(_forest, schema).drop("tree_size"), f"{folder}/{turn}")
        left = links.count()
    tree = links.groupBy().applyInPandas(_forest, schema)
    return tree.join(numbers[0], "a").join(numbers[1], "b").select(*SIDES[0], *SIDES[1], "correlation", "tree_size")
