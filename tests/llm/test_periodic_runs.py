"""Periodic runs of words against a search through all periods."""

import random

import numpy as np

from railboard.llm.periodic_runs import WaveletTree, find_runs, periodic_runs


def all_runs(words, shortest=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= shortest:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words, letters = [], rng.choice([1, 2, 3, 5])
    while len(words) < rng.randrange(5, 200):
        if words and rng.random() < 0.6:
            period = rng.randrange(1, min(len(words), 60) + 1)
            start = rng.randrange(len(words) - period + 1)
            words += (words[start : start + period] * 6)[: rng.randrange(1, 5 * period + 1)]
        else:
            words += rng.choices(range(letters), k=rng.randrange(1, 12))
    return words


def test_runs_of_repetitive_words_equal_a_full_search():
    rng = random.Random(7)
    for _ in range(600):
        texts, expected, at = [repetitive(rng) for _ in range(rng.randrange(1, 4))], [], 0
        for words in texts:
            expected += [(s + at, n, q) for s, n, q in all_runs(words)]
            at += len(words)
        flat = np.array([w + 10 * k for k, words in enumerate(texts) for w in words])
        assert list(map(tuple, find_runs(flat).tolist())) == expected


def test_long_texts_of_few_words():
    assert find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    assert find_runs(np.arange(90_000) % 30_000).tolist() == [[0, 90_000, 30_000]]
    assert find_runs(np.zeros(0, np.int64)).tolist() == find_runs(np.zeros(11, np.int64)).tolist() == []


def test_next_value_in_a_stretch():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 100):
        values, tree = rng.permutation(n), None
        tree = WaveletTree(values)
        lo, bound = rng.integers(0, n + 1, 200), rng.integers(0, n + 1, 200)
        hi = np.maximum(lo, rng.integers(0, n + 1, 200))
        expected = [min((v for v in values[a:b] if v >= x), default=n) for a, b, x in zip(lo, hi, bound)]
        assert tree.successor(lo, hi, bound).tolist() == expected


def test_texts_with_nulls_repeats_and_none(spark):
    rows = [(1, "x " + "a b\n" * 7 + "c", 1), (1, "x " + "a b\n" * 7 + "c", 1), (2, None, 1), (None, "", 1), (3, "a " * 11, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, START long")
    found = sorted(((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    best = (1, 1, 1, 14, 2, 7000, "x a b c")
    assert found == sorted([best, best, (2, 0, *[None] * 4, ""), (0, 0, *[None] * 4, ""), (3, 0, *[None] * 4, " ".join("a" * 11))], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
