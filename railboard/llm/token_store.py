"""A store of token ids with direct access to any of them.

Ids are kept as directly addressable codes: level 1 holds the low byte of each
id, and a bitmap says which ids go on; level 2 holds the next byte of those
only, and so forth. A rank directory counts the marked bits before every 512th
place, so the bytes of the id at any place are found without decoding others.

A file, little-endian throughout::

    magic "DACIDS01" | documents, tokens, levels (3 x int64)
    doc_id of each document (int64) | end of each document (int64)
    per level: count (int64) | bytes | bitmap | directory (int64)

Each section is padded to a multiple of 8 bytes. The documents of a file, and
the files by number, are in ascending ``doc_id`` order.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from railboard.llm.files import read_whole, spread_files, write_whole
from railboard.llm.tables import stored
from railboard.llm.text_units import UnitEncoder, ragged
from railboard.llm.words import text_slices
from railboard.session import work_dir

MAGIC = b"DACIDS01"
FILE_TOKENS = 8_000_000
RANK_BITS = 512
WORDS_AT_ONCE = 1000


def _padded(x: np.ndarray) -> bytes:
    data = np.ascontiguousarray(x).tobytes()
    return data + bytes(-len(data) % 8)


def pack_ids(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The sections of a file for documents whose ids end at ``ends``."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        marked = np.bitwise_count(np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))).reshape(-1, RANK_BITS // 8).sum(1, dtype="<i8")
        levels += [np.int64(len(rest)).tobytes(), _padded((rest & 255).astype(np.uint8)), _padded(bits), _padded(np.cumsum(marked) - marked)]
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], "<i8")
    return [MAGIC, head.tobytes(), _padded(doc_ids.astype("<i8")), _padded(ends.astype("<i8")), *levels]


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token id file")
        self.data, self.at = data, 8
        docs, self.n_tokens, levels = self._take(3, "<i8")
        self.doc_ids, self.ends = self._take(docs, "<i8"), self._take(docs, "<i8")
        self.levels = []
        for _ in range(levels):
            n = int(self._take(1, "<i8")[0])
            self.levels.append((self._take(n, np.uint8), self._take(-(-n // 8), np.uint8), self._take(-(-n // RANK_BITS), "<i8")))

    def _take(self, n: int, kind) -> np.ndarray:
        x = np.frombuffer(self.data, kind, int(n), self.at)
        self.at += x.nbytes + -x.nbytes % 8
        return x

    def _rank(self, level: int, place: int) -> int:
        """Marked bits before a place."""
        _, bits, directory = self.levels[level]
        block = place // RANK_BITS
        if block == len(directory):
            return int(directory[-1] + np.bitwise_count(bits[(block - 1) * RANK_BITS // 8 :]).sum(dtype=np.int64)) if block else 0
        inside = bits[block * RANK_BITS // 8 : place // 8]
        left = int(bits[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(directory[block]) + int(np.bitwise_count(inside).sum(dtype=np.int64)) + left.bit_count()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop``, reading only their own bytes."""
        out = np.zeros(stop - start, np.uint32)
        places = slice(None)
        for k, (low, bits, _) in enumerate(self.levels):
            out[places] |= low[start:stop].astype(np.uint32) << np.uint32(8 * k)
            if start == stop or k + 1 == len(self.levels):
                break
            more = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].astype(bool)
            places = np.flatnonzero(more) if k == 0 else places[more]
            start = self._rank(k, start)
            stop = start + int(more.sum())
        return out

    def __getitem__(self, place: int) -> int:
        return int(self.ids(place, place + 1)[0])

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def ignores_case_and_space(tokenizer) -> bool:
    same = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("one two", "\n ONE \t Two ")]
    return same[0] == same[1]


@lru_cache(maxsize=1)
def library_encoder(path: str) -> UnitEncoder:
    """The tokenizers library's encoding of a vocabulary file, through the cache of text units."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(units):
        ids = [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not ignores_case_and_space(tokenizer) or not suffix:
        return UnitEncoder(encode_each, fold=ignores_case_and_space(tokenizer))
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(units):
        """Plain words go into the library as one long text, since every word's last token is marked as such."""
        plain = np.array([u.isascii() and u.strip().isalpha() for u in units], bool)
        words = [u for u, p in zip(units, plain.tolist()) if p]
        ids, _ = encode_each([" ".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)])
        last = np.flatnonzero(ends_word[ids])
        if len(last) != len(words):
            return encode_each(units)
        other_ids, other_count = encode_each([u for u, p in zip(units, plain.tolist()) if not p])
        count, begin = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        count[plain], count[~plain] = np.diff(last, prepend=-1), other_count
        begin[plain], begin[~plain] = np.concatenate([[0], last[:-1] + 1])[: len(last)], len(ids) + np.cumsum(other_count) - other_count
        return np.concatenate([ids, other_ids])[ragged(begin, count)], count

    return UnitEncoder(encode, fold=True)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write token files into ``folder``, in ascending ``doc_id`` order.

    ``end_id`` follows each document; null texts are empty. Returns the list of
    files ``(part, number, path, n_tokens)``, which together with the files is
    the store. A task that runs again writes the same files once more. Rows
    without ``doc_id`` are left out, since nothing could address them; repeated
    rows are all stored, those of one id in the order of their texts.
    """
    def run(batches):
        part = TaskContext.get().partitionId()
        encoder = library_encoder(vocabulary)
        number, doc_ids, counts, ids = 0, [], [], []

        def flush():
            path = f"{folder}/ids-{part:06d}-{number:05d}.dac"
            all_ids = np.concatenate(ids)
            write_whole(path, pack_ids(np.concatenate(doc_ids), np.cumsum(np.concatenate(counts)), all_ids))
            return pa.record_batch([[part], [number], [path], pa.array([len(all_ids)], pa.int64())], ["part", "number", "path", "n_tokens"])

        size = 0
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                got, bounds = encoder(batch.column("text")[a:b])
                doc_ids.append(np.asarray(batch.column("doc_id")[a:b]))
                counts.append(np.diff(bounds) + 1)
                ids.append(np.insert(got, bounds[1:], end_id))
                size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield flush()
                    number, doc_ids, counts, ids, size = number + 1, [], [], [], 0
        if ids:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(run, "part long, number long, path string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per stored document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read from the files.

    ``start`` is the number of ids in all documents before it. The checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                file = TokenFile(read_whole(path))
                starts = np.concatenate([[0], file.ends[:-1]])
                sums = [zlib.crc32(file.document(k).astype("<u4").tobytes()) for k in range(len(file.ends))]
                yield pa.record_batch([pa.array(file.doc_ids), pa.array(base + starts), pa.array(file.ends - starts), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return spread_files(placed.select("path", "base")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_index(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to a new token store in the shared folder and list its documents from the files."""
    folder = work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, vocabulary, folder, end_id))
