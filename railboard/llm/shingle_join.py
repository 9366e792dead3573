"""Join documents whose sets of word shingles are nearly the same, exactly, and name the groups.

1. Each text becomes its set of distinct shingles. Documents with equal sets
   are one class from here on.
2. Put the sets in any order common to all. With a similarity of t, at least
   three quarters, two different sets then share two neighbouring shingles that
   begin among the first ``2 * (1 - t) * n + 1`` of each. One shingle is soon
   shared by chance in a large table, two neighbours hardly ever. Shingles of
   frequent words come last in that order, so few unrelated classes meet.
3. All classes that share such a pair join the cluster of the smallest id
   among them, so every linked pair is together in some cluster. Signature
   trees find the links within a cluster.
4. A cluster of more than a block is divided: its texts are looked at again,
   with the shingles that are common in it last. What brought unrelated texts
   together, such as a shared footer, then no longer counts. Parts are divided
   further while each is at most half of what it came from.
5. A bitmap of each set, a thirteenth of its text's size, tells within a
   cluster which classes may have a partner at all. Only their texts move on,
   in the groups that the bitmaps allow.
6. Small clusters are packed together into tasks of about equal size. A large
   cluster that couldn't be divided is mostly near copies. It is split into blocks, each with the cluster's smallest id; classes
   that aren't connected to it within their own block are compared with the
   other blocks as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from railboard.llm.components import connected_components
from railboard.llm.signature_tree import Links, Sets, link_similar
from railboard.llm.tables import stored
from railboard.llm.words import SMALL_SLICE_BYTES, mix, small_batches, text_slices, window_hashes, words_of
from railboard.llm.worker_memory import release_memory, releasing
from railboard.operators.joins import broadcast_if_bounded
from railboard.session import materialize

BLOCK_SETS = 2000
BLOCK_SHINGLES = 2_000_000
ORDER_SAMPLE = 20_000
COMMON_WORDS = 200_000
BROADCAST_ROWS = 1_000_000
CLUSTER_SAMPLE = 250
CLUSTER_SAMPLE_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is one shingle, one without words none."""
    for a, b in text_slices(texts, SMALL_SLICE_BYTES):
        words = words_of(texts[a:b])
        windows = window_hashes(words.hashes, size)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            n = end - begin
            yield np.unique(windows[begin : end - size + 1] if n >= size else window_hashes(words.hashes[begin:end], n)[: min(n, 1)])


def _as_long(x: np.ndarray) -> np.ndarray:
    return np.asarray(x, np.uint64).view(np.int64)


class CommonWords(NamedTuple):
    """Hashes of frequent words, sorted, and how frequent each is (the logarithm of its count)."""

    hashes: np.ndarray
    levels: np.ndarray


def common_words(docs: DataFrame) -> CommonWords:
    """The words seen at least four times in about 20,000 of ``docs``, 200,000 words at most.

    They only decide which shingles are looked at first, never which links
    are found, so an estimate will do.
    """
    part = min(1.0, ORDER_SAMPLE / max(1, docs.count()))

    @releasing
    def each(batches):
        for batch in batches:
            for a, b in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
                words, n = np.unique(words_of(batch.column("text")[a:b]).hashes, return_counts=True)
                yield pa.record_batch([pa.array(_as_long(words)), pa.array(n, pa.int64())], ["word", "n"])

    some = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("order")), F.lit(1_000_000)) < part * 1_000_000)
    counts = some.select("text").mapInArrow(each, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.filter("n >= 4").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, n = top.column("word").to_numpy().astype(np.int64).view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(words)
    return CommonWords(words[order], np.log2(np.maximum(n[order], 1)).astype(np.uint64))


def ordered_sets(texts: pa.Array, size: int, common: CommonWords) -> Iterator[np.ndarray]:
    """As ``shingle_sets``, with the frequency of its words in the top byte of each shingle, so the rarest come first."""
    for a, b in text_slices(texts, SMALL_SLICE_BYTES):
        words = words_of(texts[a:b])
        level = np.zeros(len(words.hashes), np.uint64)
        if len(common.hashes) and len(level):
            at = np.minimum(np.searchsorted(common.hashes, words.hashes), len(common.hashes) - 1)
            level = np.where(common.hashes[at] == words.hashes, common.levels[at], np.uint64(0))
        windows = window_hashes(words.hashes, size) >> np.uint64(8)
        total = sum(level[k : len(level) - size + 1 + k] for k in range(size)) if len(windows) else level[:0]
        windows |= np.minimum(total, np.uint64(255)) << np.uint64(56)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            n = end - begin
            yield np.unique(windows[begin : end - size + 1] if n >= size else window_hashes(words.hashes[begin:end], n)[: min(n, 1)])


def shared_marks(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which each similar but different set has at least one as well; ``s`` is in the common order.

    They are neighbouring pairs. Let two sets of union u and intersection o
    differ in u - o shingles. Before the first pair of neighbours that both
    have, each common shingle is followed by one that only one set has. So at
    most (u - o) + (n - o) <= 2 * (1 - t) * n of the n shingles of a set come
    before that pair. Under 75 %, there may be no such pair, and single
    shingles are taken.
    """
    if percent < 75:
        return s[: len(s) + (-percent * len(s)) // 100 + 1] if len(s) else s
    return window_hashes(s[: 2 * (100 - percent) * len(s) // 100 + 2], 2)


def bitmap(s: np.ndarray) -> bytes:
    """A bit for each shingle by its low bits, with at least four places a shingle; the length is a power of two."""
    places = 64 << max(0, int(4 * len(s) - 1).bit_length() - 6)
    marks = np.zeros(places, np.uint8)
    marks[(s & np.uint64(places - 1)).astype(np.int64)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def possible_links(sizes: np.ndarray, bits: list[bytes], percent: int) -> Links:
    """Join the sets that may be similar: too many bits of one that the other lacks rule a pair out.

    Each such bit is a shingle outside the intersection. Sizes of similar sets
    differ by less than half, so one bitmap is at most twice as long as the
    other and is folded to its length.
    """
    links, order = Links(len(sizes)), np.argsort(sizes, kind="stable")
    length = np.array([len(x) for x in bits])[order]
    for places in np.unique(length):
        here, twice = np.flatnonzero(length == places), np.flatnonzero(length == 2 * places)
        same = np.frombuffer(b"".join(bits[order[i]] for i in here), np.uint64).reshape(len(here), -1)
        longer = np.frombuffer(b"".join(bits[order[i]] for i in twice), np.uint64).reshape(len(twice), 2, same.shape[1])
        marks, members = np.concatenate([same, longer[:, 0] | longer[:, 1]]), order[np.concatenate([here, twice])]
        size = sizes[members]
        for k in range(len(here)):
            end = int(np.searchsorted(size, size[k] * 100 // percent, "right"))
            other, n = marks[k + 1 : end], size[k + 1 : end]
            most = np.minimum(size[k] - np.bitwise_count(marks[k] & ~other).sum(1, dtype=np.int64), n - np.bitwise_count(other & ~marks[k]).sum(1, dtype=np.int64))
            links.join(int(members[k]), members[k + 1 : end][(100 + percent) * most >= percent * (size[k] + n)])
    return links


def _possible_groups(percent: int):
    """The groups of classes in a pack of clusters that the bitmaps allow to be linked; those alone are left out."""
    def run(table: pa.Table) -> pa.Table:
        ids, once = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        top = possible_links(table.column("n_shingles").to_numpy(), table.column("bits").to_pylist(), percent).flat()
        kept = np.bincount(top, minlength=len(top))[top] > 1
        return pa.table({"leader": ids[top[kept]], "doc_id": ids[kept], "n_shingles": table.column("n_shingles").to_numpy()[kept]})
    return run


def _describe(size: int, common: CommonWords):
    """Per document the size, a 128-bit hash and a bitmap of its set."""
    @releasing
    def run(batches):
        for batch in batches:
            n, a, b, bits = [], [], [], []
            for s in ordered_sets(batch.column("text"), size, common):
                n.append(len(s))
                a.append(s.sum(dtype=np.uint64))
                b.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                bits.append(bitmap(s))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(_as_long(a)), pa.array(_as_long(b)), pa.array(bits, pa.binary())],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "bits"])
    return run


def _marks(size: int, percent: int, common: CommonWords):
    """A row for each document and mark that similar sets must share one of."""
    @releasing
    def run(batches):
        for batch in small_batches(batches):
            marks = [shared_marks(s, percent) for s in ordered_sets(batch.column("text"), size, common)]
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(marks)), [len(x) for x in marks]), pa.int64()))
            yield pa.record_batch([ids, pa.array(_as_long(np.concatenate(marks) if marks else []), pa.int64())], ["doc_id", "mark"])
    return run


def _texts(table: pa.Table) -> pa.Array:
    texts = table.column("text").combine_chunks()
    return texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts


def _link_block(size: int, percent: int):
    """Links within one block of a cluster, or between two blocks of it (``side`` 0 and 1)."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("doc_id").to_numpy()
        _, once = np.unique(ids, return_index=True)
        table, ids = table.take(pa.array(once)), ids[once]
        sets, links = Sets(list(shingle_sets(_texts(table), size))), Links(len(ids))
        side = table.column("side").to_numpy()
        known = np.flatnonzero(table.column("known").to_numpy(zero_copy_only=False))
        if len(known):
            links.join(int(known[0]), known[1:])
        everyone = np.arange(len(ids))
        if side.any():
            link_similar(sets, everyone[side == 0], everyone[side == 1], links, percent)
        else:
            link_similar(sets, everyone, None, links, percent)
        top = ids[links.flat()]
        del sets
        release_memory()
        return pa.table({"leader": table.column("leader"), "block": table.column("block"), "a": ids, "b": top})
    return run


def _block_count() -> Column:
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")


def _common_shingles(size: int):
    """The shingles that at least two of a cluster's sampled texts have, in order, and how many have each."""
    def run(table: pa.Table) -> pa.Table:
        shingles, n = np.unique(np.concatenate([np.unique(s >> np.uint64(8)) for s in shingle_sets(_texts(table), size)]), return_counts=True)
        return pa.table({"leader": table.column("leader")[:1], "shingles": pa.array([_as_long(shingles[n > 1])], pa.list_(pa.int64())),
                         "texts": pa.array([n[n > 1]], pa.list_(pa.int64()))})
    return run


def _rare_shingles(size: int, percent: int):
    """Of each text in a block, the shingles that a similar set must share one of, those common in the cluster last."""
    def run(table: pa.Table, common: pa.Table) -> pa.Table:
        known, texts = (np.concatenate([np.zeros(0, np.int64), *common.column(c).to_pylist()]).astype(np.uint64) for c in ("shingles", "texts"))
        first = []
        for s in shingle_sets(_texts(table), size) if len(table) else ():
            s = np.unique(s >> np.uint64(8))
            if len(known):
                at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                s = np.sort(s | np.where(known[at] == s, np.minimum(texts[at], np.uint64(255)), np.uint64(0)) << np.uint64(56))
            first.append(s[: len(s) + (-percent * len(s)) // 100 + 1] if len(s) else s)
        row = np.repeat(np.arange(len(first)), [len(s) for s in first])
        return table.select(["leader", "doc_id", "n_shingles"]).take(pa.array(row, pa.int64())).append_column(
            "shingle", pa.array(_as_long(np.concatenate(first) if first else []), pa.int64()))
    return run


def _divided(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``members(leader, doc_id, n_shingles)`` with clusters of several blocks divided by shingles that are rare in them.

    Each cluster puts its shingles in an order of its own, by how many of about
    250 of its texts have them. Any order finds all links, so the sample only
    decides how small the parts get. A part of more than half its cluster
    stays as it is.
    """
    done, members = [], members.withColumn("most", F.lit(None).cast("long"))
    while True:
        sizes = members.groupBy("leader").agg(_block_count(), F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.max("most").alias("most"))
        large = materialize(sizes.filter("blocks > 1 and (most is null or n <= most)").drop("most"))
        if large.isEmpty():
            break
        done.append(members.join(large, "leader", "left_anti").drop("most"))
        rows = members.drop("most").join(large, "leader")
        # with few members, only their own texts are moved
        docs = stored(docs.join(broadcast_if_bounded(rows.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi"), "cluster-texts")
        share = F.least(CLUSTER_SAMPLE / F.col("n"), CLUSTER_SAMPLE_SHINGLES / F.col("total"))
        some = rows.filter(F.pmod(F.xxhash64("leader", "doc_id"), F.lit(1 << 50)) < share * (1 << 50))
        common = docs.join(broadcast_if_bounded(some, BROADCAST_ROWS), "doc_id").select("leader", "text").groupBy("leader").applyInArrow(
            _common_shingles(size), "leader long, shingles array<long>, texts array<long>")
        common = common.join(large, "leader").select("leader", "shingles", "texts", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        texts = docs.join(broadcast_if_bounded(rows, BROADCAST_ROWS), "doc_id").select("leader", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "n_shingles", "text")
        rare = stored(texts.groupBy("leader", "block").cogroup(common.groupBy("leader", "block")).applyInArrow(
            _rare_shingles(size, percent), "leader long, doc_id long, n_shingles long, shingle long"), "rare-shingles")
        first = rare.groupBy("leader", "shingle").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
        parts = rare.join(first, ["leader", "shingle"]).join(large.select("leader", F.floor(F.col("n") / 2).alias("most")), "leader")
        members = stored(parts.groupBy(F.col("first").alias("leader"), "doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.max("most").alias("most")), "cluster-parts")
    members = members.drop("most")
    for part in done:
        members = members.unionByName(part)
    return stored(members.distinct(), "divided-clusters") if done else members


def _placed(members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where each row of ``members(leader, doc_id, n_shingles)`` is compared: packs of small clusters, blocks of large ones, and the blocks of each."""
    blocks = members.groupBy("leader").agg(_block_count())
    n, shingles = members.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    packs = 1 + max(2 * n // BLOCK_SETS, 2 * shingles // BLOCK_SHINGLES)
    small = members.select("leader", "doc_id").join(blocks.filter("blocks = 1"), "leader").select(
        F.lit(None).cast("long").alias("leader"), "doc_id", F.pmod(F.xxhash64("leader"), F.lit(packs)).alias("block")).distinct()
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    large = members.select("leader", "doc_id").join(blocks.filter("blocks > 1"), "leader").select("leader", "doc_id", F.explode(
        F.when(F.col("doc_id") == F.col("leader"), everywhere).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))).alias("block"))
    return small, large, blocks


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the intersection of their sets of ``size``-word
    shingles is at least ``percent`` % of the union; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Null, empty or blank texts have no
    shingles and are alone. Repeated rows each get a row. A row without
    ``doc_id`` links nothing and gets the component of its text's class, null if
    no row with an id has that set. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = common_words(docs)
    sets = stored(docs.mapInArrow(_describe(size, common), "doc_id long, n_shingles long, set_a long, set_b long, bits binary"), "shingle-sets")
    filled = sets.filter("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    # marks are many, so they are made from the texts again instead of stored, and move once
    marks, same = docs.dropna(subset=["doc_id"]).mapInArrow(_marks(size, percent, common), "doc_id long, mark long"), Window.partitionBy("mark")
    members = marks.select("doc_id", F.min("doc_id").over(same).alias("leader"), F.max("doc_id").over(same).alias("last"))
    members = members.filter("leader < last").select("leader", "doc_id").distinct().join(classes.select("doc_id").dropna(), "doc_id", "left_semi")
    members = stored(members.join(filled.select("doc_id", "n_shingles").distinct(), "doc_id"), "shingle-clusters")
    members = _divided(members, docs, size, percent)
    small, large, _ = _placed(members)
    marked = small.join(filled.select("doc_id", "n_shingles", "bits"), "doc_id").groupBy("block").applyInArrow(
        _possible_groups(percent), "leader long, doc_id long, n_shingles long").distinct()
    whole = members.join(large.select("leader").distinct(), "leader", "left_semi").select("leader", "doc_id", "n_shingles")
    members = stored(marked.union(whole).distinct(), "shingle-groups")
    small, large, blocks = _placed(members)
    linked = stored(_linked(small.union(large).withColumns({"pair": F.col("block"), "side": F.lit(0), "known": F.lit(False)}), docs, size, percent), "shingle-links")

    apart = linked.join(blocks.filter("blocks > 1"), "leader").filter("b <> leader")
    pairs = apart.select("leader", "block", "blocks").distinct().withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.filter("block <> other").select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).distinct()
    edges = linked.select("a", "b")
    if pairs.take(1):
        both = linked.join(pairs.withColumnRenamed("leader", "of"), F.expr("leader = of and (block = low or block = high)"))
        both = both.select("leader", F.col("a").alias("doc_id"), "block", F.struct("low", "high").alias("pair"),
                           (F.col("block") == F.col("high")).cast("int").alias("side"), (F.col("b") == F.col("leader")).alias("known"))
        edges = edges.union(_linked(both.filter("doc_id <> leader"), docs, size, percent).select("a", "b"))
    groups = connected_components(edges)
    named = classes.join(groups, classes.doc_id == groups.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _linked(placed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Run the signature trees of each (leader, pair) on the texts of its documents."""
    # with few rows to place, the texts move once, straight to their trees
    return docs.join(broadcast_if_bounded(placed, BROADCAST_ROWS), "doc_id").select("leader", "pair", "block", "side", "known", "doc_id", "text").groupBy("leader", "pair").applyInArrow(
        _link_block(size, percent), "leader long, block long, a long, b long")
