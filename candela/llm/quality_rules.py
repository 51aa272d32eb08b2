"""Quality rules judged per document and per host.

A few documents that break a rule say little about their host; a host where
most documents do is not worth keeping at all. The share of failing documents
of each host is shrunk towards the corpus by a beta prior fitted to the hosts
themselves, so small hosts are not condemned on thin evidence, and the hosts'
verdicts are joined back to their documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import byte_set, slices, windows
from candela.operators.worker_code import ship_package_code
from candela.storage import run_folder, stage

_SYMBOLS = byte_set(b"#*$%&|<>")
_IN_WORD = ~byte_set(b" \t\n\v\f\r")
REPEAT_WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _distinct_in_text(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Number of different hashes in each text."""
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=n_texts)


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words in each text that lie in a window found twice or more in that text."""
    hashes, first = windows(words, bounds, REPEAT_WINDOW)
    text = np.searchsorted(bounds, first, side="right")
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    same = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    twice = np.zeros(len(h), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = first[order][twice]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(2)):
            n = len(texts)
            words, bounds = texts.words()
            lines, line_text, has_word = texts.lines()
            lines, line_text = lines[has_word], line_text[has_word]
            n_lines = np.bincount(line_text, minlength=n)
            whole_chars = (texts.data & 0xC0) != 0x80
            columns = [
                np.diff(bounds),
                texts.count(whole_chars & _IN_WORD[texts.data]),
                texts.count(_SYMBOLS[texts.data]),
                n_lines,
                n_lines - _distinct_in_text(lines, line_text, n),
                _repeated_words(words, bounds),
            ]
            rows = batch.slice(texts.first_row, n)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"],
            )


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Length, symbol and repetition figures of each text, with its ``host``."""
    ship_package_code()
    ids = docs.schema["doc_id"].dataType.simpleString()
    hosts = docs.schema[host].dataType.simpleString()
    return docs.select("doc_id", F.col(host).alias("host"), F.col("text").cast("string")).mapInArrow(
        _measure, f"doc_id {ids}, host {hosts}, {MEASURES}"
    )


def failing_hosts(judged: DataFrame, max_rate: float) -> DataFrame:
    """Hosts whose shrunken share of failing documents is above ``max_rate``.

    The beta prior has the mean and spread of the hosts' own rates (method of
    moments, the spread that sampling alone explains taken off). With one host,
    or no spread beyond sampling, the prior weighs as much as a whole host.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    total = hosts.agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
        F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("thin"),
    ).first()
    if not total["n"]:
        return hosts.select("host", F.lit(0.0).alias("host_rate"))
    mean = total["bad"] / total["n"]
    noise = mean * (1 - mean)
    extra = total["spread"] - noise * total["thin"]
    weight = noise / extra - 1 if extra > 0 else total["n"] / total["hosts"]
    weight = min(max(weight, 1.0), total["n"] / total["hosts"])
    shrunk = (F.col("bad") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("host_rate")).filter(F.col("host_rate") > max_rate)


def judge_documents(
    docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_pct: int = 30, max_host_rate: float = 0.5,
    max_symbol_pct: int = 75, max_dup_line_pct: int = 50,
) -> DataFrame:
    """One row per document with its measures, rule verdict and final verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` per cent of them in repeated windows. A document also fails
    with more than ``max_symbol_pct`` symbols per 100 words, which a table with a
    stroke between its cells does not reach, or if more than ``max_dup_line_pct``
    per cent of its lines repeat earlier ones. ``kept`` is false for all failing
    documents and for every document of a host where too many fail. A null text has no
    words and fails; documents without a host form a host of their own;
    repeated rows are judged, and count, once each. Other columns of ``docs``
    are ignored. Texts are read once: the figures are staged in the session's
    shared folder before hosts are added up.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > max_symbol_pct * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > max_dup_line_pct * F.col("n_lines")
    judged = document_measures(docs, host).withColumns({"base_failed": base, "failed": base | symbols | lines})
    spark = docs.sparkSession
    judged = stage(spark, judged, run_folder(spark, "quality_rules"))
    bad = failing_hosts(judged, max_host_rate)
    out = judged.alias("d").join(bad.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return out.select(
        "d.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("failed") & F.col("host_rate").isNull()).alias("kept"),
        F.col("d.host").alias("host"),
    )
