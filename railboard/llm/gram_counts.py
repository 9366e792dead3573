"""Count the words of any number of texts, and look the counts up for every text.

Texts are stored in blocks of a few megabytes. A block sends each of its
distinct words once, with its own count, to the part of the key range that the
word belongs to; there the counts of all blocks are added and sent back. So a
very common word costs one entry a block, and the number of parts grows with
the vocabulary only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from railboard.llm.tables import stored
from railboard.llm.words import text_slices

BLOCK_BYTES = 4 << 20
PART_KEYS = 1 << 20
TEXTS = -1


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers compressed, all first bytes first, since most higher bytes are zeros; their number leads."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: pa.Buffer) -> np.ndarray:
    planes = pa.decompress(data.slice(8), 8 * int.from_bytes(data.slice(0, 8).to_pybytes(), "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key begins in it, and each key's place among the distinct."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    np.not_equal(keys[order[1:]], keys[order[:-1]], out=new[1:])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), place


def text_blocks(docs: DataFrame, counted: Column) -> DataFrame:
    """``docs(doc_id, text)`` in stored blocks, each with a number and its bytes of text."""
    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column("text"), BLOCK_BYTES):
                sink, part = pa.BufferOutputStream(), batch.slice(a, b - a)
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.record_batch([pa.array([block]), pa.array([part.column("text").nbytes]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      ["block", "size", "data"])
                block += 1

    rows = docs.select("doc_id", "text", F.coalesce(counted, F.lit(False)).alias("counted"))
    return stored(rows.mapInArrow(run, "block long, size long, data binary"), "text-blocks")


def with_counts(blocks: DataFrame, keys_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                result: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table], schema: str, distinct_keys: int) -> DataFrame:
    """``result(texts, keys, bounds, counts)`` of every block of ``text_blocks``.

    ``keys_of(texts)`` gives the 64-bit keys of some texts end to end, and the
    bounds of each text's keys. ``counts`` are those keys' counts in all counted
    texts, which have about ``distinct_keys`` keys.
    """
    bits = max(4, (distinct_keys // PART_KEYS).bit_length())

    def send(batches):
        for batch in batches:
            for block, data in zip(batch.column("block"), batch.column("data")):
                texts = pa.ipc.open_stream(data.as_buffer()).read_all()
                keys, bounds = keys_of(texts.column("text").combine_chunks())
                order, starts, _ = distinct(keys)
                counted = np.repeat(texts.column("counted").to_numpy().astype(np.int64), np.diff(bounds))
                n = np.add.reduceat(counted[order], starts)
                keys = keys[order[starts]]
                cuts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(keys)]
                filled = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.record_batch([
                    pa.array([block.as_py()] * len(filled), pa.int64()), pa.array([k for k, _, _ in filled], pa.int64()),
                    pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in filled], pa.binary()),
                    pa.array([pack(n[a:b]) for _, a, b in filled], pa.binary())], ["block", "part", "keys", "data"])

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x.as_buffer()), dtype=np.uint64) for x in table.column("keys")]
        ends = np.cumsum([len(x) for x in keys])
        order, starts, place = distinct(np.concatenate(keys))
        n = np.add.reduceat(np.concatenate([unpack(x.as_buffer()) for x in table.column("data")])[order], starts)[place]
        return table.select(["block", "part"]).append_column("data", pa.array([pack(x) for x in np.split(n, ends[:-1])], pa.binary()))

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        texts = pa.ipc.open_stream(table.column("data")[0].as_buffer()).read_all()
        n = np.concatenate([unpack(x.as_buffer()) for x in table.column("data")[1:]])
        keys, bounds = keys_of(texts.column("text").combine_chunks())
        return result(texts, keys, bounds, n[distinct(keys)[2]])

    sent = blocks.select("block", "data").mapInArrow(send, "block long, part long, keys binary, data binary")
    sums = sent.groupBy("part").applyInArrow(add, "block long, part long, data binary")
    texts = blocks.select("block", F.lit(TEXTS).cast("long").alias("part"), "data")
    return texts.unionByName(sums).groupBy("block").applyInArrow(finish, schema)
