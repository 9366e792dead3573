"""Byte-level BPE encoding and decoding in numpy.

The symbols of many words lie in one flat array. Each round finds the rank of
every neighbouring pair by binary search among the sorted pair keys, takes
each word's lowest-ranked pair and merges all its occurrences, until no word
has a pair left to merge.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from railboard.llm.text_units import UnitEncoder, ragged
from railboard.llm.words import SMALL_SLICE_BYTES, text_slices
from railboard.llm.worker_memory import releasing

# how the vocabulary splits a text before merging: contractions, letters, digits, other signs, white space
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.int64(1 << 40)


def _byte_of_letter() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(tokens) + 1
        self.token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.length = np.array([len(tokens.get(i, b"")) for i in range(self.size)], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.decimals = np.array([str(i) for i in range(self.size)], object)
        self.encoder = UnitEncoder(self.encode_units)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces end to end, and their number for each piece; no piece is empty."""
        length = np.array([len(p) for p in pieces], np.int64)
        symbol = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        word = np.repeat(np.arange(len(pieces)), length)
        rank = np.full(len(symbol), NEVER)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        done_words, done_symbols = [], []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            count = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), count)
            open_ = lowest < NEVER
            if not open_.all():
                done_words.append(word[~open_])
                done_symbols.append(symbol[~open_])
                symbol, word, rank, lowest = symbol[open_], word[open_], rank[open_], lowest[open_]
                continue
            hit = np.flatnonzero(rank == lowest)
            # of overlapping occurrences, as in "aaa", every other one merges, from the left
            run = np.flatnonzero(np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (word[hit[1:]] != word[hit[:-1]])]))
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.zeros(len(symbol) + 1, bool)
            changed[hit] = changed[hit - 1] = True
            stale = np.flatnonzero(changed[:-1])
            last = np.append(word[1:] != word[:-1], True)[stale]
            rank[stale[last]] = NEVER
            stale = stale[~last]
            rank[stale] = self._ranks(symbol[stale], symbol[stale + 1])
        if not done_words:
            return np.zeros(0, np.int32), length
        words, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(words, kind="stable")].astype(np.int32), np.bincount(words, minlength=len(pieces))

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split units into pieces, merge each distinct piece once and put the ids together again."""
        index: dict[str, int] = {}
        at, n = [], []
        for unit in units:
            if unit.isalpha() or (unit[0] == " " and unit[1:].isalpha()):
                at.append(index.setdefault(unit, len(index)))
                n.append(1)
                continue
            if any(map(unit.__contains__, self.special)):
                here = [p for k, part in enumerate(self.specials.split(unit)) for p in ([part] if k % 2 else SPLIT.findall(part))]
            else:
                here = SPLIT.findall(unit)
            at += [index.setdefault(p, len(index)) for p in here]
            n.append(len(here))
        special = [p for p in index if p in self.special]
        plain = [p for p in index if p not in self.special] if special else list(index)
        ids, count = self.merge([p.encode("utf-8", "surrogatepass") for p in plain]) if plain else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        counts, begins = count, np.cumsum(count) - count
        if special:
            counts, begins = np.ones(len(index), np.int64), np.zeros(len(index), np.int64)
            where = np.array([index[p] for p in plain], np.int64)
            counts[where], begins[where] = count, np.cumsum(count) - count
            begins[[index[p] for p in special]] = len(ids) + np.arange(len(special))
            ids = np.concatenate([ids, np.array([self.special[p] for p in special], np.int32)])
        at = np.array(at, np.int64)
        bounds = np.concatenate([[0], np.cumsum(counts[at])])
        ends = bounds[np.cumsum(n)] if n else bounds[:0]
        return ids[ragged(begins[at], counts[at])], np.diff(np.concatenate([[0], ends]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the bounds of each text's ids; null is empty."""
        return self.encoder(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return self.token_bytes[ragged(self.begin[ids], self.length[ids])].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def _encoded(docs: DataFrame, vocabulary: str, load, describe, fields: str) -> DataFrame:
    """``describe(bpe, ids, bounds)`` gives the columns for texts whose ids lie between successive ``bounds``."""
    @releasing
    def run(batches):
        bpe = load(vocabulary)
        for batch in batches:
            for a, b in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
                ids, bounds = bpe.encode(batch.column("text")[a:b])
                columns = {"doc_id": batch.column("doc_id")[a:b], "n_tokens": pa.array(np.diff(bounds))} | describe(bpe, ids, bounds)
                yield pa.record_batch(list(columns.values()), list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, {fields}")


def encoded_rows(docs: DataFrame, vocabulary: str, load) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row, with the encoder that ``load(vocabulary)`` gives."""
    def describe(bpe, ids, bounds):
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))}

    return _encoded(docs, vocabulary, load, describe, "ids array<int>")


def digests_of_ids(docs: DataFrame, vocabulary: str, load) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row, with the encoder that ``load(vocabulary)`` gives."""
    def describe(bpe, ids, bounds):
        names, rows = bpe.decimals[ids].tolist(), list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
        return {"ids_sha256": pa.array([hashlib.sha256(",".join(names[i:j]).encode()).hexdigest() for i, j in rows], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(ids[i:j]).encode()).hexdigest() for i, j in rows], pa.string())}

    return _encoded(docs, vocabulary, load, describe, "ids_sha256 string, decoded_sha256 string")


def document_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of every row of ``docs(doc_id, text)``.

    Whole texts are encoded with the byte-level vocabulary file. Null and empty
    texts have no tokens. Repeated rows each get a row.
    """
    return encoded_rows(docs, vocabulary, load_bpe)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for every row of ``docs(doc_id, text)``.

    As ``document_ids``, and the ids are decoded again. The first digest is of
    the decimal ids joined by commas, the second of the decoded text, so two
    encoders can be compared without storing the ids.
    """
    return digests_of_ids(docs, vocabulary, load_bpe)
