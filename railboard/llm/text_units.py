"""Encode texts through a table of their units, for tokenizers that never join across white space.

A unit is a run of other characters with the white space before it; a full stop
or comma after an ASCII letter or digit begins a unit of its own. A tokenizer
whose tokens hold white space at their start only, and never mix letters or
digits with other signs, gives the same ids for a text as for its units one
after another. Most units repeat. They are found, hashed and looked up in flat
arrays, and only new ones become Python strings to be encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railboard.llm.words import BYTE_VALUES, LOWER, mix, power_tables, text_bytes

SPACES = b" \t\n\x0b\f\r"
# white space beyond ASCII joins that before it, and special tokens may hold anything
WHOLE = "<\\||[\u0085   -     　]"
IS_ALNUM = np.zeros(256, bool)
IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
IS_STOP = np.zeros(256, bool)
IS_STOP[[44, 46]] = True

LONGEST_KEPT = 64
MOST_KEPT = 600_000


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions ``begin[i], begin[i] + 1, ...``, ``count[i]`` of them for each ``i``."""
    end = np.cumsum(count)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(begin - end + count, count)


class HashTable:
    """Numbers 64-bit keys in the order in which they are added. Keys are looked up many at a time."""

    def __init__(self, keys: np.ndarray, size: int = 1 << 16):
        while size < 2 * len(keys):
            size *= 2
        self.added, self.keys, self.numbers, self.mask = keys[:0], np.zeros(size, np.uint64), np.full(size, -1, np.int32), np.uint64(size - 1)
        self._place(keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        at = keys & self.mask
        out = np.where(self.keys[at] == keys, self.numbers[at], -1)
        left = np.flatnonzero((out < 0) & (self.numbers[at] >= 0))
        while len(left):
            at[left] = (at[left] + np.uint64(1)) & self.mask
            here = at[left]
            hit = self.keys[here] == keys[left]
            out[left[hit]] = self.numbers[here[hit]]
            left = left[~hit & (self.numbers[here] >= 0)]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number keys that are distinct and not in the table yet."""
        if 2 * (len(self.added) + len(keys)) > len(self.keys):
            self.__init__(np.concatenate([self.added, keys]), 2 * len(self.keys))
        else:
            self._place(keys)

    def _place(self, keys: np.ndarray) -> None:
        numbers, at = np.arange(len(self.added), len(self.added) + len(keys), dtype=np.int32), keys & self.mask
        self.added = np.concatenate([self.added, keys])
        while len(keys):
            free = self.numbers[at] < 0
            self.numbers[at[free]] = numbers[free]
            placed = self.numbers[at] == numbers
            self.keys[at[placed]] = keys[placed]
            keys, numbers, at = keys[~placed], numbers[~placed], (at[~placed] + np.uint64(1)) & self.mask


class UnitEncoder:
    """Ids of texts, by way of ``encode(units) -> (ids end to end, number of ids of each)``.

    With ``fold`` the tokenizer ignores the case of A-Z and white space. Texts
    that match ``whole`` are encoded in one piece. Units are told apart by a
    64-bit hash. Up to ``MOST_KEPT`` stay between calls; then the table starts
    anew, which changes speed but no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], fold: bool = False, spaces: bytes = SPACES, whole: str | None = WHOLE):
        self.encode, self.whole = encode, whole
        self.is_space = np.zeros(256, bool)
        self.is_space[list(spaces)] = True
        self.values = BYTE_VALUES[LOWER] if fold else BYTE_VALUES.copy()
        if fold:
            self.values[self.is_space] = 0
        self.clear()

    def clear(self) -> None:
        """Forget all units."""
        self.table = HashTable(np.zeros(0, np.uint64))
        self.ids, self.begin, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _with(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The known ids, begins and counts with those of more units at their ends."""
        ids, count = self.encode(units)
        return np.concatenate([self.ids, ids]), np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count]), np.concatenate([self.count, count])

    def _units(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where units begin and end, and which are not to be kept."""
        space, begins = self.is_space[data], np.zeros(len(data), bool)
        np.greater(space[1:], space[:-1], out=begins[1:])
        begins[1:] |= IS_STOP[data[1:]] & IS_ALNUM[data[:-1]]
        rare = np.zeros(0, np.int64)
        if self.whole:
            rare = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.whole), False).to_numpy(zero_copy_only=False))
            for k in rare.tolist():
                begins[offsets[k] : offsets[k + 1]] = False
        filled = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[filled] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        alone = ends - starts > LONGEST_KEPT
        alone[np.searchsorted(starts, offsets[rare[offsets[rare] < offsets[rare + 1]]])] = True
        return starts, ends, alone

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text's ids; null is empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starts, ends, alone = self._units(texts, data, offsets)
        power, inverse = power_tables(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * power[: len(data)], out=sums[1:])
        # counted from the unit's end, so that ignored white space before it changes nothing
        keys = mix((sums[ends] - sums[starts]) * inverse[ends])
        if len(self.begin) > MOST_KEPT:
            self.clear()
        text = data.tobytes()
        strings = lambda rows: [text[a:b].decode() for a, b in zip(starts[rows].tolist(), ends[rows].tolist())]
        at = self.table.find(keys)
        new = np.flatnonzero((at < 0) & ~alone)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            self.ids, self.begin, self.count = self._with(strings(new[first]))
            self.table.add(distinct)
            at[new] = self.table.find(keys[new])
        ids, begin, count = self.ids, self.begin, self.count
        rows = np.flatnonzero(alone)
        if len(rows):
            at[rows] = len(begin) + np.arange(len(rows))
            ids, begin, count = self._with(strings(rows))
        count = count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        return ids[ragged(begin[at], count)], total[np.searchsorted(starts, offsets)]
