"""A Merkle tree over a table's rows, to prove that a row is unchanged without reading the others.

Every node carries the interval of leaf ranks that it covers. A node's ancestor
on a level is found by a join on the ancestor's bucket of ranks, checked by
containment of the intervals; the siblings on the way to the root are what the
parent's children cover outside the node's own interval. No tree is ever walked
from node to node, and no task holds more than the eight children of a node.

Each group of rows (a language, say) has a tree of its own, whose root is a leaf
of the tree over all groups. Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from railboard.llm.tables import stored

CHILDREN = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PART_BITS = 33


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or as a dash if it is null."""
    values = [F.col(f"`{name}`").cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


class Manifest(NamedTuple):
    """``leaves`` has a row per table row, ``proofs`` a row per leaf or per parent of leaves, with the way up to the root."""

    leaves: DataFrame
    proofs: DataFrame


def _leaf_rows(rows: DataFrame, key: str, group: str, fields: Sequence[str]) -> DataFrame:
    """``key``, its ``copy`` number among rows with the same key, the group and the digest of every row with a key."""
    digests = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("family"), row_digest(fields).alias("digest")).filter("key is not null")
    return digests.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("digest")))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the groups in order, and the leaves of each group by key.

    Rows are dealt by ranges of the order and numbered within a part. A part
    then only needs the number of rows in the parts before it.
    """
    order = [F.asc_nulls_first("family"), F.asc("key"), F.asc("copy")]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "ranked-leaves")
    part = F.shiftright("place", PART_BITS).alias("part")
    stretches = dealt.groupBy("family", part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("family")
    stretches = stretches.select(
        "family", "part", "first", F.sum("rows").over(group).alias("n"),
        F.coalesce(F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # one row per group and part
    stretches = stretches.withColumn("tree", F.dense_rank().over(Window.orderBy(F.asc_nulls_first("family"))).cast("long") - 1)
    d, s = dealt.withColumn("part", part).alias("d"), stretches.alias("s")
    rank = F.col("place") - F.col("first") + F.col("before")
    return d.join(s, F.expr("d.part = s.part and d.family <=> s.family")).select(
        "tree", "n", rank.alias("lo"), (rank + 1).alias("hi"), "digest", "key", "copy")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and, level by level, their ancestors, until every tree has a single node."""
    levels, width, most = [leaves], 1, leaves.agg(F.max("n")).first()[0] or 0
    while width < most:
        width *= CHILDREN
        nodes = levels[-1].filter(F.col("n") > width // CHILDREN).groupBy("tree", "n", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        levels.append(stored(nodes.select(
            "tree", "n", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(joined(F.col("children")), 256).alias("digest"), "children"), "manifest-level"))
    return levels


WHOLE = "lo = 0 and hi = n"
STEPS = "array<struct<before:string,after:string>>"
NODES = "array<struct<lo:bigint,hi:bigint,digest:string>>"


def climb(nodes: DataFrame, above: DataFrame, width: int, shared: Sequence[str]) -> DataFrame:
    """Join nodes to those ``above`` that contain them, and put the siblings in front of the path from there."""
    parent = above.select("tree", F.floor(F.col("lo") / width).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                          F.col("children").alias("family_nodes"), F.col("path").alias("way"), *shared)
    inside = nodes.withColumn("bucket", F.floor(F.col("lo") / width)).join(parent, ["tree", "bucket"]).filter("`from` <= lo and hi <= `to`")
    before = joined(F.filter("family_nodes", lambda c: c["hi"] <= F.col("lo")))
    after = joined(F.filter("family_nodes", lambda c: c["lo"] >= F.col("hi")))
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    return inside.withColumn("path", F.when(F.col("family_nodes").isNull(), F.col("way")).otherwise(F.concat(step, "way"))).drop(
        "bucket", "from", "to", "family_nodes", "way")


def attach_ancestors(levels: list[DataFrame], tops: DataFrame, shared: Sequence[str]) -> DataFrame:
    """The parents of leaves, each with its ``path``: the siblings before and after it, level by level up to the root.

    ``tops(tree, n, path, ...)`` says how the path goes on above each tree's own
    root. It stands in for the parent of that root, also where it is a leaf.
    """
    columns = ["tree", "lo", "hi", "children", "path", *shared]
    tops = tops.withColumns({"lo": F.lit(0).cast("long"), "hi": F.col("n"), "children": F.lit(None).cast(NODES)})
    parents = None
    for k in range(len(levels) - 1, 0, -1):
        width = CHILDREN**k
        above = tops.filter((F.col("n") > width // CHILDREN) & (F.col("n") <= width)).select(columns)
        above = above if parents is None else parents.unionByName(above)
        parents = climb(levels[k], above, width * CHILDREN, shared).select(columns)
    lone = tops.filter("n <= 1").select(columns)
    return lone if parents is None else parents.unionByName(lone)


def build_manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = DOCUMENT_FIELDS) -> Manifest:
    """The Merkle trees over ``rows``: leaves ascend by ``key`` within a ``group``, and eight nodes have one parent.

    A group that is null comes first. Rows without a key are left out, since no
    proof could name them; rows that share one are told apart by number. Columns
    other than ``fields`` play no part.
    """
    leaves = stored(_ranked(_leaf_rows(rows, key, group, fields)), "manifest-leaves")
    levels = _levels(leaves)
    subroots = reduce(DataFrame.union, [nodes.filter(WHOLE).select("tree", "n", "digest") for nodes in levels])
    # the groups' roots are the leaves of one more tree
    every = Window.partitionBy(F.lit(0))
    groups = stored(subroots.select(F.lit(0).cast("long").alias("tree"), F.count("*").over(every).alias("n"), F.col("tree").alias("lo"),
                                    (F.col("tree") + 1).alias("hi"), F.col("n").alias("size"), "digest"), "manifest-groups")
    upper = _levels(groups)
    root = upper[-1].filter(WHOLE).select("tree", "n", F.col("digest").alias("root"), F.array().cast(STEPS).alias("path"))
    tops = climb(groups, attach_ancestors(upper, root, ["root"]), CHILDREN, ["root"]).select(
        F.col("lo").alias("tree"), F.col("size").alias("n"), "path", F.col("digest").alias("subroot"), "root")
    return Manifest(leaves, attach_ancestors(levels, stored(tops, "manifest-roots"), ["subroot", "root"]))


def check_rows(manifest: Manifest, rows: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    """Check ``rows``, as received, against a manifest, each through its own proof.

    Returns for every listed row its ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of the siblings, level by level and left to right),
    ``folded_root`` (the root that follows from the received row and the listed
    siblings) and ``verified`` (whether it is the listed root). A listed row that
    ``rows`` lacks has no ``folded_root`` and is not verified. Rows that the
    manifest doesn't list are not returned.
    """
    received = _leaf_rows(rows, key, group, fields).select("key", "copy", F.col("digest").alias("received"))
    leaves = manifest.leaves.join(received, ["key", "copy"], "left")
    proven = climb(leaves, manifest.proofs, CHILDREN, ["subroot", "root"])
    folded = F.aggregate("path", F.col("received"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
