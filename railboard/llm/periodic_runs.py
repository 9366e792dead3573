"""Find every stretch of words that repeats with a period, by internal pattern matching.

A run with period q holds a block of 2^k words that stands again q words
later. So blocks of every dyadic length, at steps of half their length, are
looked up in the window after them: a block's occurrences are an interval of
the suffix array, and a wavelet tree over it finds the next one after any
place. Occurrences less than half a block apart form a progression, which is
taken as a whole. Each distance to an occurrence is a candidate period; its run
is extended both ways by comparing substring ranks.

Many texts are searched at once in flat arrays. Words of different texts have
different ranks, so that nothing matches across texts. Only places whose block
of four words occurs twice in their text enter the suffix array.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railboard.llm.text_units import ragged
from railboard.llm.words import text_slices

SHORTEST_BLOCK = 4
SHORTEST_RUN = 12


def _regroup(rank: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """Sort places of equal rank by the rank ``step`` further on; returns the places that still share theirs, in order."""
    n = len(rank)
    after = np.where(places + step < n, rank[np.minimum(places + step, n - 1)] + 1, 0)
    keys = rank[places].astype(np.int64) * (n + 1) + after
    by = np.argsort(keys, kind="stable")
    places, keys = places[by], keys[by]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(keys)))
    # a rank is the number of smaller suffixes: the old group's start and what comes before in the group
    old = rank[places]
    group = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
    place_in_group = np.arange(len(old)) - np.repeat(group, np.diff(np.append(group, len(old))))
    rank[places] = old + np.repeat(place_in_group[first], count)
    return places[np.repeat(count > 1, count)]


def substring_ranks(words: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ranks by length 1, 2, 4, ... until all differ, and for each length the places that share theirs."""
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]]) if len(words) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(words)))
    rank = np.empty(len(words), np.int32)
    rank[order] = np.repeat(first, count)
    shared, levels, places = order[np.repeat(count > 1, count)], [rank.copy()], []
    places.append(shared)
    step = 1
    while len(shared):
        shared = _regroup(rank, shared, step)
        levels.append(rank.copy())
        places.append(shared)
        step *= 2
    return levels, places


def reach(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from places ``x`` and ``y`` on, or before them with ``back``."""
    n, total = len(levels[0]), np.zeros(len(x), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = (x - total - (1 << k), y - total - (1 << k)) if back else (x + total, y + total)
        inside = np.flatnonzero((np.minimum(a, b) >= 0) & (np.maximum(a, b) < n))
        total[inside[levels[k][a[inside]] == levels[k][b[inside]]]] += 1 << k
    return total


class WaveletTree:
    """Finds the next value at or after a bound within any stretch of an array of distinct numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.n, self.bits = len(values), max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for b in range(self.bits - 1, -1, -1):
            zero = (values >> b & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value of at least ``bound`` in ``[lo, hi)``, or ``n`` if there is none."""
        smaller = np.zeros(len(lo), np.int64)
        a, b = lo.copy(), hi.copy()
        for k, zeros in enumerate(self.zeros):
            one = (bound >> (self.bits - 1 - k) & 1).astype(bool)
            za, zb = zeros[a].astype(np.int64), zeros[b].astype(np.int64)
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = (smaller < hi - lo) & (bound < self.n)
        a, b, left, value = lo.copy(), hi.copy(), np.where(found, smaller, 0), np.zeros(len(lo), np.int64)
        for k, zeros in enumerate(self.zeros):
            za, zb = zeros[a].astype(np.int64), zeros[b].astype(np.int64)
            one = left >= zb - za
            left = np.where(one, left - (zb - za), left)
            value |= one.astype(np.int64) << (self.bits - 1 - k)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, self.n)


class Occurrences:
    """Next occurrences of blocks, by way of the suffixes whose first block occurs twice."""

    def __init__(self, rank: np.ndarray, kept: np.ndarray):
        self.places = np.sort(kept)
        self.by_rank = self.places[np.argsort(rank[self.places])]
        self.sorted_ranks = rank[self.by_rank]
        self.tree = WaveletTree(np.searchsorted(self.places, self.by_rank))

    def interval(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes lie whose ranks are ``first`` and the ``count - 1`` after it."""
        return np.searchsorted(self.sorted_ranks, first), np.searchsorted(self.sorted_ranks, first + count)

    def after(self, lo: np.ndarray, hi: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first occurrence at or after ``place``; a place beyond all words if there is none."""
        at = self.tree.successor(lo, hi, np.searchsorted(self.places, place))
        return np.append(self.places, np.iinfo(np.int64).max // 4)[at]


def candidate_periods(levels: list[np.ndarray], shared: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of which every run with its smallest period has at least one."""
    first = SHORTEST_BLOCK.bit_length() - 1
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(shared) <= first or not len(shared[first]):
        return starts[0], periods[0]
    find = Occurrences(levels[-1], shared[first])

    def add(start, period):
        starts.append(start)
        periods.append(period)

    for k in range(first, len(shared)):
        size = 1 << k
        at = np.sort(shared[k][shared[k] % (size // 2) == 0]).astype(np.int64)
        if not len(at):
            continue
        ranks = np.sort(levels[k][shared[k]])
        own = levels[k][at]
        lo, hi = find.interval(own, np.searchsorted(ranks, own, "right") - np.searchsorted(ranks, own))
        last = at + 3 * size
        found = find.after(lo, hi, at + 1)
        near = found - at <= size // 2
        add(at[near], (found - at)[near])

        # blocks without a short period: their few occurrences one by one
        rows = np.flatnonzero(~near & (found <= last))
        while len(rows):
            add(at[rows], found[rows] - at[rows])
            found[rows] = find.after(lo[rows], hi[rows], found[rows] + 1)
            rows = rows[found[rows] <= last[rows]]

        # blocks with one: progressions of occurrences after that which the block itself is in
        rows = np.flatnonzero(near)
        s, gap, lo, hi, last = at[rows], (found - at)[rows], lo[rows], hi[rows], last[rows]
        begin, end = s - reach(levels, s, s + gap, back=True), s + gap + reach(levels, s, s + gap)
        found = find.after(lo, hi, end - size + 1)
        rows = np.flatnonzero(found <= last)
        while len(rows):
            f, x, g, b, e = found[rows], s[rows], gap[rows], begin[rows], end[rows]
            b2, e2 = f - reach(levels, f, f + g, back=True), f + g + reach(levels, f, f + g)
            # the run's edges break both progressions alike ...
            for shift in (b2 - b, e2 - e):
                fits = (shift > 0) & ((shift - (f - x)) % g == 0) & (x + shift <= last[rows])
                add(x[fits], shift[fits])
            # ... or it lies within them, and then each of these distances is a run's period
            most = np.minimum.reduce([e - b, e2 - b2, (e2 - b) // 2, last[rows] - x])
            count = np.where(e >= b2, np.maximum(0, (most - (f - x)) // g + 1), 0)
            each = np.repeat(np.arange(len(rows)), count)
            add(x[each], (f - x)[each] + g[each] * ragged(np.zeros(len(rows), np.int64), count))
            found[rows] = find.after(lo[rows], hi[rows], e2 - size + 1)
            rows = rows[found[rows] <= last[rows]]
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """``(start, length, period)`` of every run among the words, by start and period.

    A run has its smallest period at least twice and ``shortest`` words, and no
    word beside it continues the period. Each word is a number, other ones in
    every text.
    """
    levels, shared = substring_ranks(words)
    start, period = candidate_periods(levels, shared)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    start, period = np.unique(np.stack([start, period]), axis=1)
    begin = start - reach(levels, start, start + period, back=True)
    end = start + period + reach(levels, start, start + period)
    long_enough = end - begin >= np.maximum(shortest, 2 * period)
    begin, end, period = begin[long_enough], end[long_enough], period[long_enough]
    by = np.lexsort([period, end, begin])
    begin, end, period = begin[by], end[by], period[by]
    # the same stretch may have multiples of its smallest period
    new = np.ones(len(by), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([begin, end - begin, period], 1)[new]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def surplus(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words repeat: those in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] > 0


def numbered_words(texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, a number for every word that differs between texts, and the texts' bounds."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)
    flat = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode()
    ids = np.asarray(flat.indices).astype(np.int64)
    return split, ids + np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(flat.dictionary), bounds


SCHEMA = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string, collapsed string"


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, with_text: bool = True) -> DataFrame:
    """The periodic runs of the words of every row of ``docs(doc_id, text)``.

    Words are what lies between spaces and the control characters tab to
    carriage return. Returns ``doc_id``, ``n_runs``; ``start`` (word number),
    ``length``, ``period`` and ``exponent_milli`` (1000 times length by period)
    of the longest run, the first and then that of the smaller period among
    equals, null without a run; ``collapsed``, the text with the first period of
    each run only and words joined by a space; and SHA-256 digests of it and of
    the list of runs (``start,length,period`` and a line feed each).

    Null and empty texts have no words and no run. Repeated rows each get a row.
    Other columns of ``docs`` are left out, and ``collapsed`` without ``with_text``.
    """
    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                split, words, bounds = numbered_words([t or "" for t in batch.column("text")[a:b].to_pylist()])
                runs = find_runs(words, shortest)
                cuts = np.searchsorted(runs[:, 0], bounds)
                rows = []
                for k, own in enumerate(split):
                    here = runs[cuts[k] : cuts[k + 1]] - [bounds[k], 0, 0]
                    best = [None] * 4
                    if len(here):
                        start, length, period = here[np.lexsort([here[:, 2], here[:, 0], -here[:, 1]])[0]].tolist()
                        best = [start, length, period, 1000 * length // period]
                        own = [w for w, more in zip(own, surplus(len(own), here).tolist()) if not more]
                    text, listed = b" ".join(own), "".join(f"{s},{n},{p}\n" for s, n, p in here.tolist())
                    rows.append((len(here), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace") if with_text else None))
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                types = [pa.int64()] * 5 + [pa.string()] * 3
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.record_batch([batch.column("doc_id")[a:b], *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")
    return found if with_text else found.drop("collapsed")
