"""The realised mix against the weights that the temperature asks for."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railboard.llm.source_mixing import exponent_for_entropy, exponent_for_repeats, mix_sources

SIZES = {"big": 1200, "middle": 400, "small": 100}


def documents(spark):
    rows = [(k, s, 1 + k % 7) for k, s in enumerate(s for s, n in SIZES.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_sources_meet_their_weights_and_lose_no_document(spark):
    docs = documents(spark)
    rows = mix_sources(docs, F.col("size"), max_repeats=3.0).collect()
    natural, mixed = Counter(), Counter()
    for r in docs.collect():
        natural[r.source] += r["size"]
    for r in rows:
        mixed[r.source] += r.n_tokens
    assert {r.doc_id for r in rows} == set(range(sum(SIZES.values())))
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    most = natural["big"]
    # the smallest source is read three times while the largest is read once
    exponent = math.log(3) / math.log(most / natural["small"])
    for source, tokens in natural.items():
        assert mixed[source] == pytest.approx(tokens * (most / tokens) ** exponent, abs=8)


def test_exponents_reach_their_targets(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10)], "name string, n_tokens long")
    weights = [n ** exponent_for_entropy(sizes, 0.9) for n in (1000, 100, 10)]
    shares = [w / sum(weights) for w in weights]
    assert -sum(p * math.log(p) for p in shares) == pytest.approx(0.9 * math.log(3), abs=1e-4)
    assert 100 ** (1 - exponent_for_repeats(sizes, 10.0)) == pytest.approx(10, abs=1e-3)


def test_nulls_repeats_and_none(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "a", 5), (2, "a", 0), (3, "b", None)], "doc_id long, source string, size long")
    found = Counter(r.doc_id for r in mix_sources(docs, F.coalesce("size", F.lit(0))).collect())
    assert found[1] >= 2 and found[None] >= 1 and found[2] == found[3] == 1
    assert mix_sources(docs.limit(0), F.col("size")).count() == 0
