"""Mixing documents to target weights of overlapping sources.

Documents are added up by membership pattern (the set of sources they belong
to), which turns the corpus into a small flow network: each pattern offers its
words once free of charge and again at a rising cost, and each source takes up
to its quota from the patterns that belong to it. The cheapest flow says how
many words of each pattern to take; documents are then chosen by a seeded hash
until the pattern's share is reached.
"""

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.running import running_totals
from candela.storage import run_folder, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def targets_by_weight(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Split ``share`` times all words by weight, at most ``most`` times a source's own.

    What a full source cannot take goes to the others by weight, until none is
    above its limit.
    """
    left = share * sum(sizes.values())
    targets = dict.fromkeys(sizes, 0.0)
    open_ = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= most * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def cheapest_flow(capacity: dict, quotas: dict, repeats: int) -> dict:
    """Words to take from each pattern (a tuple of sources), ``{pattern: {source: words}}``.

    The n-th copy of a pattern's words costs n - 1 a word. As that cost only
    rises, filling the quotas with first copies, then opening second copies and
    so on, always along augmenting paths that may reroute earlier flow, gives a
    flow of least cost.
    """
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    members: dict = {}
    for p in capacity:
        for s in p:
            members.setdefault(s, []).append(p)
    room = dict(quotas)
    for _ in range(repeats):
        spare = dict(capacity)
        for start in capacity:
            while spare[start] > 0:
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if ("source", s) in came:
                            continue
                        came["source", s] = p
                        if room.get(s, 0) > 0:
                            end = ("source", s)
                            break
                        for other in members[s]:
                            if other not in came and flow[other][s] > 0:
                                came[other] = ("source", s)
                                queue.append(other)
                if end is None:
                    break
                path, node = [], end
                while node is not None:
                    path.append(node)
                    node = came[node]
                undone = [(path[i], path[i + 1]) for i in range(1, len(path) - 1, 2)]
                amount = min([spare[start], room[end[1]], *(flow[p][s[1]] for p, s in undone)])
                for i in range(0, len(path) - 1, 2):
                    flow[path[i + 1]][path[i][1]] += amount
                for p, s in undone:
                    flow[p][s[1]] -= amount
                spare[start] -= amount
                room[end[1]] -= amount
    return flow


def mix_documents(
    docs: DataFrame, sources: Column, weights: tuple = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document with ``taken``, the words that the mix takes of it.

    ``sources`` is an array of the sources a document belongs to; an entry may be
    null, which is a source of its own and sorts last. Sources in order of code
    points get ``weights`` in turn. ``taken`` is a whole multiple of the
    document's ``size`` in words, ``most`` times at most, so a pattern meets its
    share to within half a document. Null texts have no words. Repeated rows count
    as documents of their own. ``source_size`` and ``target`` are those of the
    first source. Columns named in ``keep`` stay, to tell documents with equal ids apart.

    The network has one node per source and per pattern in use; sources are the
    entries of a mixing plan, so it stays small while the documents grow.
    """
    spark = docs.sparkSession
    words = (F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), ""))).cast("long")
    rows = docs.select("doc_id", F.array_distinct(sources).alias("pattern"), words.alias("size"), *keep)
    rows = stage(spark, rows.withColumn("name", F.to_json("pattern", {"ignoreNullFields": "false"})), run_folder(spark, "mixing"))
    sums = rows.groupBy("name").agg(F.first("pattern").alias("pattern"), F.sum("size").alias("size"), F.count("*").alias("n")).collect()

    sizes: dict = {}
    for r in sums:
        for s in r["pattern"]:
            sizes[s] = sizes.get(s, 0) + r["size"]
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    by_turn = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets = targets_by_weight(sizes, by_turn, share, most)
    capacity = {tuple(r["pattern"]): r["size"] for r in sums}
    flow = cheapest_flow(capacity, {s: round(t) for s, t in targets.items()}, most)
    plan = spark.createDataFrame(
        [
            (r["name"], sizes[p[0]] if p else 0, targets[p[0]] if p else 0.0, *divmod(sum(flow[p].values()), max(1, r["size"])))
            for r in sums
            for p in [tuple(r["pattern"])]
        ],
        "_name string, source_size long, target double, copies long, rest long",
    )
    rows = running_totals(rows, "name", F.struct(F.lit(seed), "doc_id"), F.col("size"), ["doc_id", "size", *keep], sum(r["n"] for r in sums))
    rows = rows.join(F.broadcast(plan), F.col("name") == F.col("_name"))
    once_more = F.col("before") + F.col("size") / 2 <= F.col("rest")
    copies = F.col("copies") + F.when(once_more & (F.col("rest") > 0), 1).otherwise(0)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"), "pattern", *keep)
