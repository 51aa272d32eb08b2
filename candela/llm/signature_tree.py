"""Similarity join of token sets by a tree of signatures.

Every set has a bitmap of its hashed tokens. Sets are the leaves of a tree whose
nodes hold the combined bitmap of all sets below and the range of their sizes. Two
nodes are compared before the sets below them: where their common bits leave no
room for the overlap that their sizes ask for, no pair below can be similar.
"""

import numpy as np

WORDS = 32
FAN = 8
CHUNK = 20_000


class _Level:
    """Nodes of one height: bitmap, size range, most tokens that share a bit, and component range."""

    def __init__(self, bits, low, high, slack, first, last):
        self.bits, self.low, self.high, self.slack, self.first, self.last = bits, low, high, slack, first, last

    def above(self) -> "_Level":
        at = np.arange(0, len(self.low), FAN)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.slack, at), np.minimum.reduceat(self.first, at), np.maximum.reduceat(self.last, at),
        )

    def possible(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Pairs of nodes below which two sets of different components may be similar."""
        joined = (self.first[i] == self.last[i]) & (self.first[j] == self.last[j]) & (self.first[i] == self.first[j])
        sizes = (100 * self.high[i] >= percent * self.low[j]) & (100 * self.high[j] >= percent * self.low[i])
        keep = np.flatnonzero(sizes & ~joined)
        i, j = i[keep], j[keep]
        common = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(self.slack[i], self.slack[j])
        return keep[(100 + percent) * most >= percent * (self.low[i] + self.low[j])]


def _signature(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(WORDS * 64, dtype=bool)
    bits[tokens % np.uint64(WORDS * 64)] = True
    return np.packbits(bits).view(np.uint64)


class _Groups:
    """Union-find over the sets' numbers; the smallest number leads."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while (self.parent != (up := self.parent[self.parent])).any():
            self.parent = up
        return self.parent


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets' intersection is ``percent`` per cent of their union or more."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _link_to_leaders(sets: list[np.ndarray], groups: _Groups, percent: int) -> None:
    """Link large groups of near copies to one of their own, a whole pass at a time."""
    sizes = np.array([len(s) for s in sets])
    tokens, starts, left = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.ones(len(sets), dtype=bool)
    while left.any():
        leader = int(np.argmax(left))
        own = sets[leader]
        both = np.add.reduceat(own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens, starts, dtype=np.int64)
        near = np.flatnonzero(left & (100 * both >= percent * (sizes + len(own) - both)))
        for k in near:
            groups.join(leader, int(k))
        left[near] = False
        if len(near) < len(sets) / 50:
            return


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted, non-empty set the smallest number of a set that similar pairs connect it to."""
    groups = _Groups(len(sets))
    if len(sets) > FAN * FAN:
        _link_to_leaders(sets, groups, percent)
    roots = groups.roots()
    order = np.lexsort(([int(s[0]) for s in sets], roots))
    sizes = np.array([len(sets[k]) for k in order])
    bits = np.stack([_signature(sets[k]) for k in order])
    slack = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [_Level(bits, sizes, sizes, slack, roots[order], roots[order])]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        height, i, j = todo.pop()
        if len(i) > CHUNK:
            half = len(i) // 2
            todo += [(height, i[:half], j[:half]), (height, i[half:], j[half:])]
            continue
        keep = levels[height].possible(i, j, percent)
        i, j = i[keep], j[keep]
        if height:
            n = len(levels[height - 1].low)
            a = (i[:, None, None] * FAN + np.arange(FAN)[None, :, None]).repeat(FAN, axis=2).ravel()
            b = (j[:, None, None] * FAN + np.arange(FAN)[None, None, :]).repeat(FAN, axis=1).ravel()
            real = (a <= b) & (b < n) if height > 1 else (a < b) & (b < n)
            if real.any():
                todo.append((height - 1, a[real], b[real]))
            continue
        for x, y in zip(order[i].tolist(), order[j].tolist(), strict=True):
            if groups.root(x) != groups.root(y) and similar(sets[x], sets[y], percent):
                groups.join(x, y)
    return groups.roots()
