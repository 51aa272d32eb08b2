"""Word hashes of whole Arrow text columns, computed with numpy.

A worker sees a column of texts as one run of UTF-8 bytes. Words, lines and
word windows are hashed with array operations over that run, so no Python
string is made per word. Memory is bounded: texts are taken in slices of about
``SLICE_BYTES``; only a single longer text makes a larger slice.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_IS_SPACE = byte_set(WHITE_SPACE)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            t = np.full(size, base, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tuple(tables)
    return _powers


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each begins (one more entry for the end)."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def pieces(self, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Hash of each stretch of bytes from one start to the next."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _power_tables(len(self.data))
        sums = np.add.reduceat(codes[self.data] * up[: len(self.data)], starts)
        return mix(sums * down[starts])

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and where each text's words begin.

        Words are runs of bytes other than ASCII white space; ``lower`` ignores
        the case of A-Z.
        """
        inside = ~_IS_SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        codes = (_LOWER_CODES if lower else _CODES).copy()
        codes[_IS_SPACE] = 0
        return self.pieces(starts, codes), np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every line, its text's number, and whether it holds a word."""
        breaks = np.flatnonzero(self.data == 10) + 1
        starts = np.union1d(breaks, self.bounds[:-1])
        starts = starts[starts < len(self.data)]
        codes = _CODES.copy()
        codes[10] = 0
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
        has_word = np.add.reduceat((~_IS_SPACE[self.data]).astype(np.int64), starts) > 0
        return self.pieces(starts, codes), np.searchsorted(self.bounds, starts, side="right") - 1, has_word

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each text."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def slices(column: pa.Array) -> Iterator[Texts]:
    """The texts of an Arrow string column in bounded slices; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        yield Texts(at, raw[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words inside one text, and its first word's index."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    text = np.searchsorted(bounds, np.arange(len(words)), side="right")
    whole = text[:n] == text[size - 1 :]
    return mix(total[whole]), np.flatnonzero(whole)
