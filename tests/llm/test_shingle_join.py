"""Near copies against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from railboard.llm import shingle_join
from railboard.llm.shingle_join import similar_documents


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies(seed, groups, copies):
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.randrange(1, copies)):
            text = [f"x{rng.randrange(9)}" if rng.random() < 0.02 else w for w in base]
            rows.append((len(rows) * 3, " ".join(text)))
    return rows


@pytest.mark.parametrize("block_sets", [2000, 6])
def test_groups_match_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block_sets)
    rows = near_copies(1, 25, 24)
    rows += [(10_001, None), (10_002, ""), (10_003, " \n"), (10_004, "One two"), (10_005, "one TWO"), (10_006, "two one")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 85)


def test_a_shared_footer_sends_each_text_few_times(spark, monkeypatch):
    rng = random.Random(5)
    footer = " ".join(f"notice{k}" for k in range(14))
    rows = [(i, " ".join(f"u{rng.randrange(10**6)}" for _ in range(40)) + " " + footer) for i in range(600)]
    rows += [(i + 1000, text.replace("notice3", "note")) for i, text in rows[:30]]
    sent, join = [], shingle_join._linked
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 50)
    monkeypatch.setattr(shingle_join, "_linked", lambda placed, *rest: sent.append(placed.count()) or join(placed, *rest))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 85)
    assert sum(sent) <= len(rows)


def test_texts_that_share_a_shingle_by_chance_do_not_meet(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, " ".join(f"u{rng.randrange(16)}" for _ in range(60))) for i in range(1500)]
    rows += [(i + 2000, text + " end") for i, text in rows[:20]]
    met, store = [], shingle_join.stored

    def count_met(df, job):
        out = store(df, job)
        if job == "shingle-clusters":
            met.append(out.count())
        return out

    monkeypatch.setattr(shingle_join, "stored", count_met)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 2000 for i, _ in rows}
    assert len(met) == 1 and met[0] < 200


@pytest.mark.parametrize("percent", [60, 75, 80, 85, 97])
def test_similar_sets_share_a_mark(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 60), 200, 401]:
        whole = np.unique(rng.integers(0, 1 << 60, n, dtype=np.uint64))
        for step in (2, 3, 7):
            # the differences are where they part most neighbours: every few places from the start
            out = np.arange(1, n, step)[: n * (100 - percent) // 100]
            for cut in range(len(out) + 1):
                a, b = np.delete(whole, out[:cut]), np.delete(whole, out[cut:])
                same = len(np.intersect1d(a, b))
                if len(out) and 100 * same >= percent * n:
                    assert len(np.intersect1d(shingle_join.shared_marks(a, percent), shingle_join.shared_marks(b, percent)))


def test_repeated_rows_other_columns_and_empty_tables(spark):
    rows = [(2, "a b c d e f", 9), (2, "a b c d e f", 9), (5, "a b c d e f", 9), (None, "a b c d e f", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = sorted(((r.doc_id or 0, r.component_id) for r in similar_documents(docs).collect()))
    assert found == [(0, 2), (2, 2), (2, 2), (5, 2)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_marks_of_a_large_batch_take_little_memory():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(300)) for _ in range(2000)]
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    common = shingle_join.CommonWords(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    rows = [0] * len(texts)
    marks = shingle_join._marks(5, 80, common)
    list(marks([batch.slice(0, 1)]))  # tables that are made once
    tracemalloc.start()
    try:
        for part in marks([batch]):
            assert part.nbytes < batch.nbytes / 2
            for i in part.column("doc_id").to_pylist():
                rows[i] += 1
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert min(rows) > 100 and most < 12 * batch.nbytes
