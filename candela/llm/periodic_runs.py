"""Stretches of text that repeat with a fixed period, such as looping output.

A run is a stretch of words in which words ``period`` apart are the same, long
enough to hold the period several times. Its words are found on a diagonal: each
has an earlier occurrence that lies ``period`` words back. Following the earlier
occurrences of every single word would take quadratic time, so a word opens or
extends a diagonal only where the window that ends with it occurred last exactly
that far back; the window is as long as the period or up to twice as long. Inside a
run that holds for every word from the first whole window on, as a run has no
smaller period; in plain prose it holds for hardly any word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code

_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_lags(words: np.ndarray, repeats: int) -> np.ndarray:
    """Rows of ``word, lag, window``: the window ending with ``word`` last occurred ``lag`` words before.

    ``words`` are numbers from 0. Windows double in length; each length serves the
    lags above half of it, and only windows whose halves both repeat are looked at.
    """
    n, size, found = len(words), 1, [np.zeros((0, 3), dtype=np.int64)]
    names, at = words.astype(np.int64), np.arange(n)
    while len(at) > 1 and repeats * (size // 2 + 1) <= n:
        at = at[np.argsort(names[at], kind="stable")]
        same = names[at[1:]] == names[at[:-1]]
        lag = at[1:] - at[:-1]
        hit = same & (2 * lag > size) & (lag <= size)
        found.append(np.column_stack([at[1:][hit] + size - 1, lag[hit], np.full(hit.sum(), size)]))
        again = np.append(same, False) | np.insert(same, 0, False)
        number = np.full(n + size, -1)
        number[at[again]] = np.cumsum(np.insert(~same, 0, False))[again]
        at = np.flatnonzero((number[:n] >= 0) & (number[size:] >= 0))
        names = number[:n] * n + number[size:]
        size *= 2
    hits = np.concatenate(found)
    return hits[np.argsort(hits[:, 0], kind="stable")]


def periodic_runs(words: np.ndarray, min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period, in one pass over the words."""
    runs, open_ = [], {}

    def close(lag):
        start, last = open_.pop(lag)
        if last - start + 1 >= max(min_length, repeats * lag):
            runs.append((start, last - start + 1, lag))

    for word, lag, window in word_lags(words, repeats).tolist():
        for ended in [k for k, (_, last) in open_.items() if last < word - 1]:
            close(ended)
        start = open_[lag][0] if lag in open_ else word - window + 1 - lag
        open_[lag] = (start, word)
    for lag in list(open_):
        close(lag)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _find(batches: Iterator[pa.RecordBatch], min_length: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for text in batch.column(1).cast(pa.large_binary()):
            # Bytes split at ASCII white space alone.
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), min_length, repeats)
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            collapsed.append(b" ".join(words))
        columns = [batch.column(0), pa.array(found, _RUN), pa.array(collapsed, pa.large_binary()).cast(pa.large_string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_length: int = 6, repeats: int = 4) -> DataFrame:
    """One row per document: its periodic ``runs`` and the ``collapsed`` text.

    A run has at least ``min_length`` words and ``repeats`` times its smallest
    period, and ends where the next word would break the period; runs may overlap.
    ``start`` counts words from 0. The collapsed text keeps the first period of each
    run and joins the words left by one space. Words are separated by ASCII white
    space. A null or empty text has no runs and an empty collapsed text; repeated
    rows get a row each; other columns of ``docs`` are ignored. Texts are handled one
    by one, in memory that grows with the longest of them.
    """
    ship_package_code()
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _find(batches, min_length, repeats),
        f"doc_id {ids}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each document (then the earliest, then the shortest period) and
    checksums of all its runs, one ``start,length,period`` a line, and of its collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("r"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("r.col2")).alias("start"), F.col("r.length").alias("length"),
        (-F.col("r.col3")).alias("period"), F.floor(1000 * F.col("r.length") / -F.col("r.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
