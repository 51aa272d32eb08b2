"""Finding benchmark text in documents by a prefix-filtered join.

An item's words are cut into windows; a document is hit where a whole window
occurs in it. A window can occur only where all its shingles (runs of up to
three words) do, so it is enough to look for its rarest one: shingles are ordered
by how often the documents hold them, and each window joins on the first of its
own. Length and position bounds drop matches that leave no room for the window, and
the words themselves decide the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.storage import run_folder, stage

WINDOW = 13
SHINGLE = 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters between words: ASCII other than digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The text's words as they stand; null has none."""
    return F.coalesce(F.array_remove(F.split(text, BREAK), ""), F.array().cast("array<string>"))


def lowered(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters left alone."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def _shingles(words: Column, sizes: list[int]) -> Column:
    """Position and hash of every run of the given numbers of words.

    Letter case is folded whole here, which is fast and can only add matches.
    """

    def of(k: int) -> Column:
        at = lambda i: F.struct(i.alias("pos"), F.xxhash64(F.lit(k), *(F.get(words, i + j) for j in range(k))).alias("shingle"))
        last = F.size(words) - k
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at)).otherwise(
            F.array().cast("array<struct<pos: int, shingle: bigint>>")
        )

    return F.concat(*(of(k) for k in sizes))


def _windows(benchmark: DataFrame) -> DataFrame:
    """Every item's windows of ``WINDOW`` words; an item with fewer is one window."""
    items = benchmark.select("item_id", words_of(lowered(F.col("text"))).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - WINDOW, F.lit(0)))
    cut = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i + 1, WINDOW))).alias("words"))
    return cut.withColumn("window", F.sha2(F.array_join("words", " "), 256)).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_pct: int = 5) -> DataFrame:
    """One row per document with the benchmark text that it holds.

    ``n_hit`` counts the document's words inside any occurrence of a window and
    ``n_items`` the items with such windows; ``contaminated`` means that hits make
    up ``min_pct`` per cent of the words or more. Null and empty texts have no words
    and are clean; repeated rows get equal results; other columns are ignored.

    Documents are read three times: for the shingles they share with the
    benchmark, to compare the words of the few that may hold a window, and to count
    words. The benchmark's shingles are broadcast only if they are
    few. What is found for a text is keyed by its hash; as the comparison is made on
    the document's own words, equal hashes of different texts do no harm.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    owners = stage(spark, _windows(benchmark), f"{folder}/windows")
    windows = owners.select("window", "words", F.size("words").alias("length")).dropDuplicates(["window"])
    folded = F.transform("words", F.upper)
    parts = windows.select("window", "words", "length", F.explode(F.when(
        F.col("length") >= SHINGLE, _shingles(folded, [SHINGLE])
    ).otherwise(F.slice(_shingles(folded, list(range(1, SHINGLE))), -1, 1))).alias("at"))
    parts = stage(spark, parts.select("window", "words", "length", "at.pos", "at.shingle"), f"{folder}/shingles")
    sizes = [r[0] for r in parts.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]

    text_key = F.xxhash64("text")
    texts = docs.select(text_key.alias("text_key"), words_of(F.upper("text")).alias("folded"))
    held = texts.select("text_key", F.size("folded").alias("n"), F.explode(_shingles(F.col("folded"), sizes or [SHINGLE])).alias("at"))
    known = broadcast_if_small(parts.select("shingle").distinct())
    held = held.select("text_key", "n", F.col("at.pos").alias("doc_pos"), F.col("at.shingle").alias("shingle")).join(known, "shingle")
    held = stage(spark, held, f"{folder}/held")

    counts = held.groupBy("shingle").agg(F.count("*").alias("n_held"))
    rarest = parts.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n_held", F.lit(0)).alias("n_held"), "shingle", "pos")).alias("first"),
        F.first("words").alias("words"), F.first("length").alias("length"),
    )
    rarest = rarest.select("window", "words", "length", "first.shingle", "first.pos").filter(F.col("first.n_held") > 0)
    start = F.col("doc_pos") - F.col("pos")
    places = held.join(rarest, "shingle").filter((start >= 0) & (start + F.col("length") <= F.col("n")))
    places = places.groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct(start.alias("start"), "length", "window", "words"))).alias("places")
    )

    places = stage(spark, places, f"{folder}/places")

    # Few documents hold candidates: only their texts travel, if any do.
    near = docs.select("doc_id", "text", text_key.alias("text_key"))
    near = near.join(broadcast_if_small(places.select("text_key")), "text_key", "left_semi").distinct()
    # The outer function binds the words, which are else cut anew for every place.
    own = F.array(words_of(lowered(F.col("text"))))
    hits = F.transform(own, lambda w: F.filter("places", lambda p: F.slice(w, p["start"] + 1, p["length"]) == p["words"]))
    rows = near.join(places, "text_key").withColumn("hits", hits[0])
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["start"] + h["length"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(a["end"], h["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    found = stage(spark, rows.select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), covered.alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda h: h["window"])).alias("windows"),
    ).filter("n_hit > 0"), f"{folder}/found")
    items = (
        found.select("_doc", "_key", "n_hit", F.explode("windows").alias("window"))
        .join(owners.select("window", F.col("item_id").cast("string").alias("item")), "window")
        .groupBy("_doc", "_key", "n_hit").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    every = docs.select("doc_id", text_key.alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    out = every.join(items, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    out = out.withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        "doc_id", "n_words", "n_hit", F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_pct * F.col("n_words"))).alias("contaminated"),
    )
