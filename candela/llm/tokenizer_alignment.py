"""Aligning the tokens that two tokenizers cut from the same text.

Both token sequences spell the same bytes, so the places where a token of each ends
cut a text into groups of tokens that correspond, as needed to carry scores or
embeddings from one vocabulary to another. A very long text is cut into byte ranges
that separate tasks tokenize. Each gives a :class:`Fragment`: an open beginning, closed
groups and an open end, as the tokens at a cut may belong to a group of both ranges.
Joining fragments is associative, so a tree of Spark groupings puts texts together.
"""

import json
import operator
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.operators.worker_code import ship_package_code
from candela.storage import run_folder, stage

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins a space to a visible character before it.
FREE_CUT = re.compile(rb"(?<=[!-~]) ")
CONTEXT = 4096
FAN_IN = 16
#: Link counts below this many rows (about 60 bytes each) are sent to every executor.
BROADCAST_LINKS = 4_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


class TokenizerPair:
    """A byte-level tokenizer ``a`` and a piece tokenizer ``b``, made from their files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        # Byte-level vocabularies write bytes that aren't printable as characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
        model = json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = list(map(len, ranks))
        self._b_bytes = [
            bytes([int(t[3:5], 16)]) if self._b.is_byte(i) else t.replace("▁", " ").encode()
            for i, t in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        ]
        self._b_sizes = np.array(list(map(len, self._b_bytes)))

    def tokens(self, text: str, offset: int = 0) -> "Tokens | None":
        """Tokens of a text that begins with a space; None unless both spell it exactly."""
        b = self._b.encode(text[1:])
        # The byte-level vocabulary has every single byte, so it spells all texts.
        if b"".join(map(self._b_bytes.__getitem__, b)) != text.encode():
            return None
        a, b = np.array(self._a.encode_ordinary(text)), np.array(b)
        return Tokens(a, np.cumsum(self._a_sizes[a]) + offset, b, np.cumsum(self._b_sizes[b]) + offset)


@dataclass(eq=False)
class Tokens:
    """Ids and ends (byte offsets) of consecutive tokens of both kinds."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate(x) for x in zip(vars(self).values(), vars(other).values())))

    def cut(self, end: int) -> tuple["Tokens", "Tokens"]:
        """Tokens that end by ``end``, and the others."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])


NONE = Tokens(*(np.zeros(0, np.int64) for _ in range(4)))


@dataclass(eq=False)
class Groups:
    """Closed groups: their text, and how often each pair of ids overlaps in them."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: np.ndarray = field(default_factory=lambda: NONE.a)
    times: np.ndarray = field(default_factory=lambda: NONE.a)

    def __add__(self, other: "Groups") -> "Groups":
        if not self.n_groups or not other.n_groups:
            return self if self.n_groups else other
        links, at = np.unique(np.concatenate([self.links, other.links]), return_inverse=True)
        times = np.bincount(at, np.concatenate([self.times, other.times])).astype(np.int64)
        counts = (self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups)
        return Groups(*counts, f"{self.groups};{other.groups}", links, times)

    @classmethod
    def of(cls, t: Tokens) -> "Groups":
        """The groups of tokens that begin and end at common ends."""
        if not len(t.a):
            return cls()
        ends = np.sort(np.concatenate([t.a_ends, t.b_ends]), kind="stable")
        twice = ends[1:] == ends[:-1]
        common = ends[1:][twice]
        # Every stretch between two neighbouring ends of either kind is the overlap of one pair.
        ends = ends[np.append(~twice, True)]
        pairs = t.a[np.searchsorted(t.a_ends, ends)] << 32 | t.b[np.searchsorted(t.b_ends, ends)]
        links, times = np.unique(pairs, return_counts=True)

        a_group, b_group = np.searchsorted(common, t.a_ends), np.searchsorted(common, t.b_ends)
        a_in, b_in = np.bincount(a_group, minlength=len(common)), np.bincount(b_group, minlength=len(common))
        ids, marks = np.empty(len(t.a) + len(t.b), np.int64), np.zeros(len(t.a) + len(t.b), np.int64)
        ids[np.arange(len(t.a)) + (np.cumsum(b_in) - b_in)[a_group]] = t.a
        ids[np.arange(len(t.b)) + np.cumsum(a_in)[b_group]] = t.b
        last = np.cumsum(a_in + b_in) - 1
        marks[last], marks[last - b_in] = 2, 1
        written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(marks)), "")
        # An Arrow column keeps its strings one after another.
        size = np.frombuffer(written.buffers()[1], np.int32)[len(written)] - 1
        text = written.buffers()[2].to_pybytes()[:size].decode()
        return cls(len(t.a), len(t.b), len(common), text, links, times)


@dataclass(eq=False)
class Fragment:
    """What is known of a byte range: tokens up to the first common end, closed groups, tokens after the last.

    Without a common end all tokens are in ``head`` and ``closed`` is None.
    """

    head: Tokens
    closed: Groups | None = None
    tail: Tokens = NONE

    def __add__(self, other: "Fragment") -> "Fragment":
        middle = (self.head if self.closed is None else self.tail) + other.head
        common = np.intersect1d(middle.a_ends, middle.b_ends, assume_unique=True)
        head, closed = self.head, self.closed
        if closed is None:
            if not len(common):
                return Fragment(middle)
            (head, middle), closed = middle.cut(common[0]), Groups()
        done, tail = middle.cut(common[-1]) if len(common) else (NONE, middle)
        closed = closed + Groups.of(done)
        return Fragment(head, closed, tail) if other.closed is None else Fragment(head, closed + other.closed, other.tail)

    def packed(self) -> bytes:
        return pickle.dumps([x and [*vars(x).values()] for x in vars(self).values()])

    @classmethod
    def unpacked(cls, data: bytes) -> "Fragment":
        head, closed, tail = pickle.loads(data)
        return cls(Tokens(*head), closed and Groups(*closed), Tokens(*tail))


#: The beginning of a text, where both tokenizers begin.
BEGINNING = Fragment(NONE, Groups())


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
    """``offset, start, end, part`` of ranges of about ``size`` bytes of a text that begins with a space.

    ``part`` begins at ``offset`` and holds all that the tokens ending in the range depend
    on. There is no cut inside a stretch of some thousand bytes where both tokenizers could
    join tokens, such as a text without spaces.
    """
    data = text.encode()
    cuts = [(0, 0, 0)]
    for at in range(size, len(data), size):
        before, after = FREE_CUT.search(data, max(0, at - CONTEXT)), FREE_CUT.search(data, at)
        if before and after and before.start() <= at and after.start() <= at + CONTEXT:
            cuts.append((before.start(), at, after.start()))
    cuts.append((len(data), len(data), len(data)))
    for (offset, start, _), (_, end, stop) in zip(cuts, cuts[1:]):
        yield offset, start, end, data[offset:stop].decode()


def _columns(found: list[Groups]) -> list[pa.Array]:
    """The columns of ``ALIGNED``."""
    counts = [[g.n_a for g in found], [g.n_b for g in found], [g.n_groups for g in found], [int(g.times.sum()) for g in found]]
    return [
        *(pa.array(c, pa.int64()) for c in counts), pa.array([g.groups for g in found], pa.string()),
        pa.array([g.links for g in found], pa.list_(pa.int64())), pa.array([g.times.astype(np.int32) for g in found], pa.list_(pa.int32())),
    ]


def align_texts(docs: DataFrame, folder: str | None = None, range_bytes: int = 1_000_000) -> DataFrame:
    """One row per document with the aligned tokens of its text, encoded with a space before it.

    ``groups`` lists the corresponding ids of both vocabularies as ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each pair of ids whose tokens overlap, as ``a * 2**32 + b``, and
    ``times`` how often. Names of special tokens in a text are plain text. A text that is
    null or empty, or that a tokenizer does not spell exactly, has no tokens. Repeated rows
    get a row each; other columns are ignored. ``folder`` holds the tokenizers' files and
    defaults to the one that ``TOKENIZER_DIR`` names. Texts of more than ``range_bytes``
    are encoded in ranges of that size by several tasks.
    """
    files = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files)
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                tokens = pair.tokens(" " + text) if text else None
                found.append((BEGINNING + Fragment(tokens)).closed if tokens else Groups())
            yield pa.RecordBatch.from_arrays([batch.column(0), *_columns(found)], names=["doc_id", *names])

    ship_package_code()
    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short = texts.filter(~is_long).mapInArrow(align, f"doc_id {ids}, {ALIGNED}")
    return short.union(_align_in_ranges(texts.filter(is_long), files, range_bytes))


def _align_in_ranges(texts: DataFrame, files: list[bytes], range_bytes: int) -> DataFrame:
    """The same for long texts: encode their byte ranges, then join the fragments, 16 at a time."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"]):
                for number, part in enumerate(byte_ranges(" " + text, range_bytes)):
                    yield pd.DataFrame([(row, number, *part)], columns=["row", "number", "offset", "start", "end", "part"])

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenizerPair(*files)
        for frame in frames:
            for r in frame.itertuples():
                tokens = pair.tokens(r.part, r.offset)
                packed = (Fragment(NONE) + Fragment(tokens.cut(r.end)[0].cut(r.start)[1])).packed() if tokens else None
                yield pd.DataFrame({"row": [r.row], "number": [r.number], "fragment": [packed]})

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        parts = list(frame.sort_values("number")["fragment"])
        # One range that isn't spelt exactly leaves the whole text without tokens.
        packed = None if None in parts else reduce(operator.add, map(Fragment.unpacked, parts)).packed()
        return pd.DataFrame({"row": frame["row"].iloc[:1], "number": frame["number"].iloc[:1] // FAN_IN, "fragment": [packed]})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(BEGINNING + Fragment.unpacked(f)).closed if f else Groups() for f in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *_columns(found)], names=["row", *(c.split()[0] for c in ALIGNED.split(", "))])

    spark = texts.sparkSession
    folder = run_folder(spark, "long_texts")
    texts = stage(spark, texts.withColumn("row", F.monotonically_increasing_id()), f"{folder}/texts")
    cuts = "row long, number long, offset long, start long, end long, part string"
    ranges = stage(spark, texts.select("row", "text").mapInPandas(cut, cuts), f"{folder}/ranges")
    last = ranges.agg(F.max("number")).first()[0] or 0
    schema = "row long, number long, fragment binary"
    parts = ranges.repartition("row", "number").mapInPandas(encode, schema)
    while last > 0:
        parts = parts.groupBy("row", F.floor(F.col("number") / FAN_IN)).applyInPandas(join, schema)
        last //= FAN_IN
    rows = parts.select("row", "fragment").mapInArrow(finish, f"row long, {ALIGNED}")
    return texts.select("row", "doc_id").join(rows, "row").drop("row")


def alignment_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How well the tokens of each document correspond, measured by all documents.

    A pair of ids counts as often as there are documents with overlapping tokens of it.
    ``count_sum`` adds these counts up over a document's overlaps; ``n_best`` is the number
    of overlaps whose pair has the greatest count of all pairs of its first id.
    ``groups_sha256`` is the checksum of ``groups``, empty without tokens.
    """
    spark = docs.sparkSession
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    rows = align_texts(docs, folder).select(F.monotonically_increasing_id().alias("row"), *counts, digest, "links", "times")
    rows = stage(spark, rows, run_folder(spark, "aligned"))
    links = rows.select("row", F.inline(F.arrays_zip("links", "times")))
    pairs = links.groupBy("links").agg(F.count("*").alias("documents"))
    pairs = stage(spark, pairs, run_folder(spark, "links"))
    a = F.shiftright("links", 32).alias("a")
    best = pairs.groupBy(a).agg(F.max("documents").alias("most"))
    pairs = pairs.withColumn("a", a).join(best, "a").select("links", "documents", (F.col("documents") == F.col("most")).alias("best"))
    sums = links.join(broadcast_if_small(pairs, BROADCAST_LINKS), "links").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.join(sums, "row", "left").select(*counts, zero("n_best"), zero("count_sum"), "groups_sha256")
