"""Documents joined by the Jaccard similarity of their word sequences.

1. Every text becomes a set of hashed shingles, a digest of that set and 40 band
   keys of four minima each. Texts with equal sets are one node from here on.
2. Nodes that share a band key are candidates; connected, they form clusters. Two
   sets with a similarity of 0.8 share no key with a probability of 7 in 10**10.
3. Each cluster's texts meet in a task, where a signature tree finds the exact links.
   Clusters with more shingles than a task should hold are cut into blocks, and every
   pair of blocks meets in a task of its own.
4. The links' connected components are the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.signature_tree import similar_groups
from candela.llm.words import Texts, mix, slices, windows
from candela.operators.worker_code import ship_package_code
from candela.storage import run_folder, stage

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 4
BLOCK_SHINGLES = 2_000_000
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
_FLIPS, _FACTORS = _SEEDS[0], _SEEDS[1] | np.uint32(1)


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingles; fewer words than one shingle holds count as one."""
    words, bounds = texts.words(lower=True)
    hashes, first = windows(words, bounds, SHINGLE)
    ends = np.searchsorted(first, bounds)
    for k in range(len(texts)):
        if ends[k + 1] > ends[k]:
            yield np.unique(hashes[ends[k] : ends[k + 1]])
        elif (n := bounds[k + 1] - bounds[k]) > 0:
            yield windows(words[bounds[k] : bounds[k + 1]], np.array([0, n]), n)[0]
        else:
            yield words[:0]


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of the set's minima under the band's hash functions."""
    low = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, ((short[at : at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=low)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        keys = mix(keys + row)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            rows = []
            for tokens in shingle_sets(texts):
                digest = [int(mix(tokens ^ np.uint64(s)).sum(dtype=np.uint64).view(np.int64)) for s in (1, 2)]
                rows.append((len(tokens), *digest, band_keys(tokens) if len(tokens) else []))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SKETCH, strict=True)]
            ids = batch.column(0).slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n", "set1", "set2", "bands"])


_SKETCH = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


def _link(table: pa.Table) -> pa.Table:
    """Exact groups among the texts of one cluster or pair of blocks."""
    sets = [s for texts in slices(table["text"]) for s in shingle_sets(texts)]
    nodes = table["node"].to_numpy()
    return pa.table({"a": nodes, "b": nodes[similar_groups(sets, PERCENT)]})


def similar_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Words are runs of characters other than ASCII white space, A-Z in lower case; a
    text with fewer than five is one shingle. Null and empty texts have no shingles
    and no links. Repeated rows are equal texts. Rows without an id get the component
    of equal texts but link nothing themselves. Other columns are ignored.
    """
    ship_package_code()
    spark = docs.sparkSession
    folder = run_folder(spark, "similar_documents")
    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sketches = stage(
        spark, texts.mapInArrow(_sketch, f"doc_id {ids}, n long, set1 long, set2 long, bands array<long>"), f"{folder}/sketches"
    )
    nodes = sketches.filter("n > 0").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    nodes = stage(spark, nodes, f"{folder}/nodes")

    keys = nodes.filter("node is not null").select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    near = keys.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(near, f"{folder}/clusters").join(nodes.select("node", "n"), "node")
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # A block meets every block, itself only where it is alone.
    other = F.explode(F.sequence(F.when(F.col("blocks") > 1, 1).otherwise(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    members = members.select("node", "component", "block", "blocks", other.alias("step"))
    partner = F.pmod(F.col("block") + F.col("step"), "blocks")
    members = members.select(
        "node", "component", F.least("block", partner).alias("left"), F.greatest("block", partner).alias("right")
    )
    together = texts.join(members, F.col("doc_id") == F.col("node")).select("component", "left", "right", "node", "text")
    links = together.groupBy("component", "left", "right").applyInArrow(_link, f"a {ids}, b {ids}")
    linked = connected_components(links, f"{folder}/links")

    classes = nodes.join(linked, "node", "left").select("set1", "set2", F.coalesce("component", "node").alias("component"))
    out = sketches.join(classes, ["set1", "set2"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
