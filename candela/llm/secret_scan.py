"""Secret scanning with one automaton for all rules.

The rules' patterns are joined into one nondeterministic automaton, made
deterministic by subset construction and minimised into a transition array. A
text's UTF-8 bytes pass through it once; it reports where a rule's shortest
match ends, and small automata of that rule alone then measure the whole match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code


@dataclass(frozen=True)
class Rule:
    """A pattern ``head`` + ``body``; matches whose body is shorter than ``least`` are dropped.

    Patterns know literals, ``\\xNN`` and escaped characters, classes with ranges,
    groups, ``|``, and the repeats ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``; all
    repeats are greedy and characters are ASCII. ``body`` must be able to follow
    the longest ``head`` only.
    """

    kind: str
    head: str
    body: str
    least: int = 1
    any_case: bool = False


#: Named credentials, access key ids, long hexadecimal strings, personal access
#: tokens and private key headers. Lengths are left to ``least``: a count in a
#: pattern multiplies the automaton's states. Eight hexadecimal characters in a
#: row are rare enough in prose that the scan seldom stops for them.
RULES = (
    Rule(
        "assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", r"[A-Za-z0-9+/_.=-]+", 8, any_case=True
    ),
    Rule("access", "", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", "", r"[0-9a-f]{8,}", 32),
    Rule("personal_token", "", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("private_key", "", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
)


class _Parser:
    """Reads a pattern into nested tuples: set, then, either, repeat."""

    def __init__(self, pattern: str, any_case: bool):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def either(self):
        options = [self.sequence()]
        while self.text[self.at : self.at + 1] == "|":
            self.at += 1
            options.append(self.sequence())
        return ("either", options) if len(options) > 1 else options[0]

    def sequence(self):
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            parts.append(self.repeated())
        return ("then", parts)

    def repeated(self):
        part = self.single()
        sign = self.text[self.at : self.at + 1]
        if sign and sign in "?*+":
            self.at += 1
            return ("repeat", part, int(sign == "+"), 1 if sign == "?" else None)
        if sign == "{":
            end = self.text.index("}", self.at)
            low, comma, _ = self.text[self.at + 1 : end].partition(",")
            self.at = end + 1
            return ("repeat", part, int(low), None if comma else int(low))
        return part

    def single(self):
        char = self.text[self.at]
        if char == "(":
            self.at += 1
            inner = self.either()
            self.at += 1
            return inner
        if char != "[":
            return self.chars({self.char()})
        self.at += 1
        found = set()
        while self.text[self.at] != "]":
            low = high = self.char()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.char()
            found |= set(range(low, high + 1))
        self.at += 1
        return self.chars(found)

    def char(self) -> int:
        char = self.text[self.at]
        self.at += 1
        if char == "\\":
            char = self.text[self.at]
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(char)

    def chars(self, found: set[int]):
        if self.any_case:
            found = {ord(x) for c in found for x in (chr(c).lower(), chr(c).upper())}
        return ("set", frozenset(found))


def _backwards(node):
    kind = node[0]
    if kind == "then":
        return (kind, [_backwards(x) for x in reversed(node[1])])
    if kind == "either":
        return (kind, [_backwards(x) for x in node[1]])
    return ("repeat", _backwards(node[1]), *node[2:]) if kind == "repeat" else node


class _Threads:
    """The nondeterministic automaton: per state its free moves and its moves on a byte set."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, node, start: int) -> int:
        """Attach ``node`` after state ``start``; returns the state behind it."""
        kind = node[0]
        if kind == "set":
            end = self.new()
            self.on[start] = (node[1], end)
            after = self.new()
            self.free[end].append(after)
            return after
        if kind == "then":
            for x in node[1]:
                start = self.add(x, start)
            return start
        end = self.new()
        if kind == "either":
            for x in node[1]:
                begin = self.new()
                self.free[start].append(begin)
                self.free[self.add(x, begin)].append(end)
            return end
        _, inner, low, high = node
        for _ in range(low):
            start = self.add(inner, start)
        begin = self.new()
        self.free[start] += [begin, end]
        self.free[self.add(inner, begin)].append(begin if high is None else end)
        if high is None:
            self.free[begin].append(end)
        elif high == low:
            self.free[start].remove(begin)
        return end

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _deterministic(threads: _Threads, start: int, ends: dict[int, int], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction, then minimisation.

    Returns the transitions (states x 256) and, per state, the bit set of rules
    whose match ends there. With ``anywhere`` a match may begin at any byte. State
    0 is the start.
    """
    first = threads.closure([start])
    number, todo, rows = {first: 0}, [first], []
    while todo:
        subset = todo.pop(0)
        moves: dict[int, set] = {}
        for s in subset:
            if threads.on[s]:
                for b in threads.on[s][0]:
                    moves.setdefault(b, set()).add(threads.on[s][1])
        row, seen = np.zeros(256, dtype=np.int64), {}
        for b in range(256):
            reached = frozenset(moves.get(b, ()))
            if reached not in seen:
                after = threads.closure(reached) | (first if anywhere else frozenset())
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                seen[reached] = number[after]
            row[b] = seen[reached]
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum({1 << ends[s] for s in subset if s in ends}) for subset in number])
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        if finer.max() == block.max():
            break
        block = finer
    _, one = np.unique(block, return_index=True)
    order = np.argsort(one)
    rank = np.argsort(order)
    return rank[block[table[one[order]]]], accepts[one[order]]


@dataclass
class _Measure:
    """Finds the longest match of one pattern from a fixed place, forwards or backwards."""

    table: list[int]
    accepts: list[bool]
    dead: int

    def longest(self, data: bytes, at: int, stop: int, step: int) -> int | None:
        state, best = 0, at if self.accepts[0] else None
        while at != stop:
            state = self.table[state * 256 + (data[at] if step > 0 else data[at - 1])]
            if state == self.dead:
                break
            at += step
            if self.accepts[state]:
                best = at
        return best


def _measure(node) -> _Measure:
    threads = _Threads()
    start = threads.new()
    table, accepts = _deterministic(threads, start, {threads.add(node, start): 0}, anywhere=False)
    dead = [s for s in range(len(table)) if not accepts[s] and (table[s] == s).all()]
    return _Measure(table.ravel().tolist(), (accepts > 0).tolist(), dead[0] if dead else -1)


class Scanner:
    """All rules compiled for scanning."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        threads, ends = _Threads(), {}
        start = threads.new()
        self.heads, self.wholes, self.backs, self.next = [], [], [], []
        for k, rule in enumerate(rules):
            head, body = (_Parser(p, rule.any_case).either() for p in (rule.head, rule.body))
            whole = ("then", [head, body])
            begin = threads.new()
            threads.free[start].append(begin)
            ends[threads.add(whole, begin)] = k
            self.heads.append(_measure(head))
            self.wholes.append(_measure(whole))
            self.backs.append(_measure(_backwards(whole)))
            alone = _Threads()
            begin = alone.new()
            table, accepts = _deterministic(alone, begin, {alone.add(whole, begin): 0}, anywhere=True)
            self.next.append((table.ravel().tolist(), (accepts > 0).tolist()))
        table, accepts = _deterministic(threads, start, ends, anywhere=True)
        # States that end a match come last, so that one comparison finds them.
        order = np.argsort(accepts > 0, kind="stable")
        rank = np.argsort(order)
        self.table = (rank[table[order]] * 256).ravel().tolist()
        self.start = int(rank[0]) * 256
        self.ending = int((accepts == 0).sum()) * 256
        self.ends = [[k for k in range(len(rules)) if a >> k & 1] for a in accepts[order]]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Byte spans ``(start, rule, end)`` of all matches, leftmost and longest, by rule not overlapping.

        After a match, the common automaton may still follow one that began inside it. The
        rule's own automaton, started afresh where the match ended, then tells which ends are
        new; it reads each byte once at most.
        """
        found, done = [], [0] * len(self.rules)
        own = [(0, 0)] * len(self.rules)
        table, state, ending = self.table, self.start, self.ending
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= ending:
                for k in self.ends[state >> 8]:
                    if at < done[k]:
                        continue
                    if done[k]:
                        (moves, accepts), (inside, read) = self.next[k], own[k]
                        for b in data[read : at + 1]:
                            inside = moves[inside * 256 + b]
                        own[k] = (inside, at + 1)
                        if not accepts[inside]:
                            continue
                    start = self.backs[k].longest(data, at + 1, done[k], -1)
                    if start is None:
                        continue
                    end = self.wholes[k].longest(data, start, len(data), 1)
                    done[k], own[k] = end, (0, end)
                    if end - self.heads[k].longest(data, start, end, 1) >= self.rules[k].least:
                        found.append((start, k, end))
        return sorted(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with ``found``: an array of ``kind, start, end``.

    Positions count code points of the whole text, end exclusive, in order of
    start, then of the rules. A null or empty text has no secrets; repeated rows
    are scanned once each; other columns are ignored.
    """

    compiled = Scanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                data, row, chars, at = text.as_py() or b"", [], 0, 0
                for start, k, end in compiled.spans(data):
                    chars += len(data[at:start].decode())
                    at = start
                    row.append({"kind": rules[k].kind, "start": chars, "end": chars + end - start})
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "found"])

    ship_package_code()
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {ids}, found array<struct<kind: string, start: long, end: long>>"
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and listings of the secrets in each document.

    ``base_sha256`` is the digest of the named credentials, access keys and hex
    strings alone, listed as ``kind:start:end``; ``spans`` lists every kind.
    """
    found = find_secrets(docs)
    listing = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"),
    )
