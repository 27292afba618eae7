"""Similarity joins within one group of sets by a tree of signatures.

Each set has a bitmap of its tokens. Inner nodes of the tree hold the OR of the bitmaps below them and
the range of set sizes. Pairs of nodes are followed from the root down, unless the largest overlap that
their summaries allow is too small, or all their sets are linked already.
"""

from __future__ import annotations

import numpy as np

#: Sets below a leaf, and nodes below an inner node.
LEAF, FANOUT = 16, 4


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap for each set, with at least two bits for each token of the largest set."""
    width = max(64, 1 << int(2 * max(map(len, sets)) - 1).bit_length())
    bits = np.zeros((len(sets), width), bool)
    for row, tokens in zip(bits, sets):
        row[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class SignatureTree:
    """Joins sets of 64-bit tokens (sorted, distinct) that share at least ``percent`` of 100 tokens of their union.

    ``groups`` may tell which sets are known to be linked; :meth:`join` returns only links that connect more.
    """

    def __init__(self, sets: list[np.ndarray], percent: int = 80, groups: np.ndarray | None = None) -> None:
        firsts = np.array([s[:2] if len(s) > 1 else [s[0], s[0]] for s in sets], np.uint64)
        self.order = np.lexsort((firsts[:, 1], firsts[:, 0]))  # similar sets mostly have the same smallest tokens
        self.sets = [sets[i] for i in self.order]
        self.group = (np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1])[self.order]
        self.percent = percent
        sizes = np.array([len(s) for s in self.sets])
        bitmaps = _bitmaps(self.sets)
        filled = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, filled)]
        self.spans = [1]
        while len(self.levels[-1][0]) > 1:
            fan = LEAF if len(self.levels) == 1 else FANOUT
            maps, least, most, filled = self.levels[-1]
            at = np.arange(0, len(maps), fan)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
                                np.minimum.reduceat(filled, at)))
            self.spans.append(self.spans[-1] * fan)

    def _possible(self, level: int, a: slice, b: slice) -> np.ndarray:
        """Which pairs of nodes may hold linked sets.

        A set has at least as many tokens outside another set as it has bits outside the other's bitmap.
        """
        maps, least, most, filled = self.levels[level]
        shared = np.bitwise_count(maps[a, None] & maps[None, b]).sum(axis=2, dtype=np.int64)
        share, rest = 100 + self.percent, self.percent  # linked: share * overlap >= rest * (size + other size)
        left = share * (most[a, None] - np.maximum(filled[a, None] - shared, 0)) >= rest * (most[a, None] + least[None, b])
        right = share * (most[None, b] - np.maximum(filled[None, b] - shared, 0)) >= rest * (most[None, b] + least[a, None])
        return left & right

    def _linked(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        both = np.concatenate([x, y])
        both.sort()
        overlap = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * overlap >= self.percent * (len(x) + len(y) - overlap)

    def _one_group(self, level: int, a: int, b: int) -> bool:
        span = self.spans[level]
        first = self.group[a * span]
        return bool((self.group[a * span:(a + 1) * span] == first).all() and (self.group[b * span:(b + 1) * span] == first).all())

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all sets which a chain of similar pairs connects, as positions in the given list."""
        links: list[tuple[int, int]] = []
        top = len(self.levels) - 1
        pairs = [(top, 0, 0)] if top else []
        while pairs:
            level, a, b = pairs.pop()
            if self._one_group(level, a, b):
                continue
            fan = LEAF if level == 1 else FANOUT
            rows, columns = slice(a * fan, (a + 1) * fan), slice(b * fan, (b + 1) * fan)
            below = np.argwhere(self._possible(level - 1, rows, columns)) + (a * fan, b * fan)
            below = [(i, j) for i, j in below.tolist() if a != b or i < j or (i == j and level > 1)]
            if level > 1:
                pairs += sorted(((level - 1, i, j) for i, j in below), key=lambda p: p[1] == p[2])  # near pairs first, from the end
                continue
            for i, j in below:
                if self.group[i] != self.group[j] and self._linked(i, j):
                    self.group[self.group == self.group[j]] = self.group[i]
                    links.append((int(self.order[i]), int(self.order[j])))
        return links


def join_sets(sets: list[np.ndarray], percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links within one group of sets, by a tree for each range of sizes and the next one above.

    Similar sets differ in size by less than the width of a range, so a tree sees both; and the bitmaps
    of short sets need not be as wide as those of the longest.
    """
    ranges = np.floor(np.log([len(s) for s in sets]) / np.log(1.05 * 100 / percent)).astype(int)
    groups = np.unique(known, return_inverse=True)[1]
    links = []
    for low in np.unique(ranges).tolist():
        members = np.flatnonzero((ranges == low) | (ranges == low + 1))
        if len(members) > 1:
            for i, j in SignatureTree([sets[k] for k in members], percent, groups[members]).join():
                a, b = int(members[i]), int(members[j])
                groups[groups == groups[b]] = groups[a]
                links.append((a, b))
    return links
