"""Signature trees: find the similar pairs among some token sets without comparing them all.

Every node holds the OR of its sets' token bitmaps and the range of their
sizes. Two nodes are visited together only if some pair of sets below them
could still be similar enough: sizes must fit, and the bits that both bitmaps
have, plus the tokens that fell on a bit already taken, bound the overlap.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
CHUNK = 1 << 14
PAIR_BYTES = 4 << 20


class Sets:
    """Distinct sorted 64-bit tokens of many sets, end to end in one array."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets], np.int64)
        self.begin = np.concatenate([[0], np.cumsum(self.size)])
        self.tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.begin[i] : self.begin[i + 1]]

    def overlaps(self, i: int, others: np.ndarray) -> np.ndarray:
        """Exact intersection sizes of set ``i`` with each of ``others`` (none of them empty)."""
        own, sizes = self[i], self.size[others]
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        at = np.repeat(self.begin[others] - first, sizes) + np.arange(sizes.sum())
        tokens = self.tokens[at]
        found = own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens
        return np.add.reduceat(found, first, dtype=np.int64)


class Links:
    """Which sets are joined so far (union-find, the smallest position stands for a group)."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def find(self, i: int) -> int:
        while self.top[i] != i:
            self.top[i] = self.top[self.top[i]]
            i = self.top[i]
        return int(i)

    def join(self, i: int, others: np.ndarray) -> None:
        for j in others:
            a, b = sorted((self.find(i), self.find(int(j))))
            self.top[b] = a

    def flat(self) -> np.ndarray:
        while (self.top[self.top] != self.top).any():
            self.top = self.top[self.top]
        return self.top


class Level:
    def __init__(self, bits, low, high, spare, group):
        self.bits, self.low, self.high, self.spare, self.group = bits, low, high, spare, group


def bitmaps(sets: Sets, n_bits: int) -> np.ndarray:
    out = np.zeros((len(sets.size), n_bits // 8), np.uint8)
    for i in range(len(out)):
        mask = np.zeros(n_bits, np.uint8)
        mask[(sets[i] & np.uint64(n_bits - 1)).astype(np.int64)] = 1
        out[i] = np.packbits(mask)
    return out.view(np.uint64)


def build(sets: Sets, members: np.ndarray, bits: np.ndarray, group: np.ndarray) -> list[Level]:
    """Levels of a tree over ``members``, leaves first; ``group`` names the sets already joined."""
    size = sets.size[members]
    spare = size - np.bitwise_count(bits[members]).sum(1, dtype=np.int64)
    levels = [Level(bits[members], size, size, spare, group[members])]
    while len(levels[-1].low) > 1:
        x, at = levels[-1], np.arange(0, len(levels[-1].low), FANOUT)
        same = np.minimum.reduceat(x.group, at) == np.maximum.reduceat(x.group, at)
        levels.append(Level(np.bitwise_or.reduceat(x.bits, at), np.minimum.reduceat(x.low, at),
                            np.maximum.reduceat(x.high, at), np.maximum.reduceat(x.spare, at),
                            np.where(same, x.group[at], -1)))
    return levels


def _possible(x: Level, y: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes ``i`` and ``j`` may hold a pair with at least ``percent`` % Jaccard similarity."""
    keep = (100 * y.high[j] >= percent * x.low[i]) & (100 * x.high[i] >= percent * y.low[j])
    keep &= (x.group[i] != y.group[j]) | (x.group[i] < 0)
    at = np.flatnonzero(keep)
    shared, step = np.zeros(len(at), np.int64), max(1, PAIR_BYTES // (8 * x.bits.shape[1]))
    for a in range(0, len(at), step):
        part = at[a : a + step]
        shared[a : a + step] = np.bitwise_count(x.bits[i[part]] & y.bits[j[part]]).sum(1, dtype=np.int64)
    shared += np.minimum(x.spare[i[at]], y.spare[j[at]])
    keep[at] = (100 + percent) * shared >= percent * (x.low[i[at]] + y.low[j[at]])
    return keep


def link_similar(sets: Sets, left: np.ndarray, right: np.ndarray | None, links: Links, percent: int) -> None:
    """Join in ``links`` all sets connected by similar pairs, within ``left`` or between ``left`` and ``right``.

    Pairs that are connected already are not compared again, so many copies of
    one text cost about one comparison each.
    """
    n_bits = 1 << int(np.clip(np.ceil(np.log2(4 * max(1.0, np.median(sets.size)))), 9, 16))
    bits, group = bitmaps(sets, n_bits), links.flat()
    order = lambda members: members[np.lexsort((sets.tokens[sets.begin[members]], sets.size[members]))]
    left = order(left)
    x = build(sets, left, bits, group)
    right, y = (left, x) if right is None else ((r := order(right)), build(sets, r, bits, group))
    itself = right is left
    # both trees are walked from the same height, so the lower one starts with all its nodes
    top = min(len(x), len(y)) - 1
    i, j = (v.ravel() for v in np.meshgrid(np.arange(len(x[top].low)), np.arange(len(y[top].low)), indexing="ij"))
    waiting = [(top, i, j)]
    while waiting:
        k, i, j = waiting.pop()
        if len(i) > CHUNK:
            waiting += [(k, i[a : a + CHUNK], j[a : a + CHUNK]) for a in range(0, len(i), CHUNK)]
            continue
        if itself:
            i, j = i[i <= j], j[i <= j]
        keep = _possible(x[k], y[k], i, j, percent)
        i, j = i[keep], j[keep]
        if k:
            step = np.arange(FANOUT)
            a = (i[:, None] * FANOUT + np.repeat(step, FANOUT)).ravel()
            b = (j[:, None] * FANOUT + np.tile(step, FANOUT)).ravel()
            inside = (a < len(x[k - 1].low)) & (b < len(y[k - 1].low))
            waiting.append((k - 1, a[inside], b[inside]))
            continue
        sort = np.argsort(i, kind="stable")
        i, j = left[i[sort]], right[j[sort]]
        edges = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1]])) if len(i) else []
        for a, b in zip(edges, [*edges[1:], len(i)]):
            top_of = links.flat()
            others = j[a:b][top_of[j[a:b]] != top_of[i[a]]]
            if len(others):
                both = sets.overlaps(int(i[a]), others)
                links.join(int(i[a]), others[100 * both >= percent * (sets.size[i[a]] + sets.size[others] - both)])
