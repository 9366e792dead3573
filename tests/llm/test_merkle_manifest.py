"""The Merkle manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest

from railboard.llm.merkle_manifest import build_manifest, check_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, N int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes, proofs):
    """The root over ``nodes``, each with the leaves below it, whose proofs grow on the way."""
    while len(nodes) > 1:
        runs, nodes = [nodes[i : i + 8] for i in range(0, len(nodes), 8)], []
        for run in runs:
            for k, (_, below) in enumerate(run):
                for x in below:
                    proofs[x] += "".join(digest for i, (digest, _) in enumerate(run) if i != k)
            nodes.append((h(*(d for d, _ in run)), [x for _, below in run for x in below]))
    return nodes[0]


def expected(rows):
    groups, proofs, subroots = defaultdict(list), defaultdict(str), {}
    for row in sorted(rows):
        groups[row[2]].append((leaf(row), [row[0]]))
    tops = [climb(groups[g], proofs) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    for digest, below in tops:
        subroots |= dict.fromkeys(below, digest)
    root = climb(tops, proofs)[0]
    return {row[0]: (leaf(row), subroots[row[0]], root, h(proofs[row[0]])) for row in rows}


def made_up(sizes):
    rows = [(g, k) for g, n in sizes.items() for k in range(n)]
    return [(i * 37 % 9973, None if k % 5 == 0 else "s", g, None if k % 7 == 0 else k, None if k % 11 == 0 else f"É text {k}", 1) for i, (g, k) in enumerate(rows)]


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {None: 9}, {"en": 130, None: 8, "ü": 1, "": 65, "z": 64},
    {f"l{k}": k + 1 for k in range(19)},
])
def test_digests_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = check_rows(build_manifest(docs), docs).collect()
    assert len(found) == len(rows) and all(r.verified and r.folded_root == r.root for r in found)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)


def test_only_changed_and_missing_rows_fail(spark):
    rows = made_up({"en": 70, "de": 3})
    changed, missing = rows[5][0], rows[71][0]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    received = [(*r[:4], "changed" if r[0] == changed else r[4], 2) for r in rows if r[0] != missing]
    found = {r.doc_id: r for r in check_rows(manifest, spark.createDataFrame(received, SCHEMA)).collect()}
    assert {i for i, r in found.items() if not r.verified} == {changed, missing}
    assert found[missing].folded_root is None and found[changed].folded_root not in (None, found[changed].root)


def test_repeated_ids_rows_without_one_and_empty_tables(spark):
    rows = [(1, "s", "en", 1, "a", 0)] * 2 + [(1, "s", "de", 1, "b", 0), (None, "s", "en", 1, "c", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = check_rows(build_manifest(docs), docs).collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows[:3])) and all(r.verified for r in found)
    assert check_rows(build_manifest(docs.limit(0)), docs.limit(0)).count() == 0
