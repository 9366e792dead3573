"""Stages of the corpus pipeline on small tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, encode_texts, keep_good_texts, keep_known_languages, keep_one_of_each_group, mix_by_source, run

SYLLABLES = {"aa": "ka to mi re", "bb": "sch ung er tz"}
ODD_COLUMNS = "doc_id long, text string, lang string, source string, n_words long, N_TOKENS long, pass long, _row long, row string, failed string"


def made_up_text(rng, lang, n=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [(made_up_text(rng, lang), lang) for lang in ["aa", "bb"] * 60]
    texts += [(None, None), ("", "aa"), ("1 2 3", None), ("ka to", "aa"), texts[0], (texts[1][0] + " more", "bb"), ("same words " * 60, "aa")]
    return [(k, text, lang, None if k % 9 == 0 else f"s{min(k % 7, 2)}", 777, 555, 333, 111, "r", "f") for k, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, ODD_COLUMNS)


def test_stages_keep_all_columns_and_clean_documents(spark, docs, rows):
    clean = set(range(120))
    for stage, gone in ((keep_known_languages, {120, 121, 122}), (keep_good_texts, {120, 121, 122, 123, 126}), (keep_one_of_each_group, {124, 125})):
        kept = stage(spark, docs, "")
        found = list(map(tuple, kept.collect()))
        assert kept.columns == docs.columns and set(found) <= set(rows) and len(found) == len(set(found))
        ids = {r[0] for r in found}
        assert clean <= ids and not ids & gone
    mixed = mix_by_source(spark, docs, "")
    counts = Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and set(counts) == set(rows) and set(counts.values()) <= {1, 2}


def test_encoding_of_the_mix(spark, docs, rows):
    found = {r.doc_id: r for r in encode_texts(spark, docs, "").collect()}
    assert set(found) == {r[0] for r in rows} and all(len(r.ids) == r.n_tokens for r in found.values())
    assert found[120].ids == found[121].ids == [] and found[0].ids == found[124].ids


def test_stages_take_empty_tables(spark, docs):
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_run_applies_every_stage(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = run(spark, scratch)
    assert {r.doc_id for r in found.collect()} == set(range(120))
    assert found.filter(F.size("ids") != F.col("n_tokens")).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{x}{k}" for k in range(30)) for x in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (2, texts[1]), (1, texts[0]), (5, ""), (5, ""), (6, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*zip([1, 1, None, None], texts), (5, ""), (6, None)], key=str)


def test_texts_stay_in_place_when_copies_are_dropped(spark, capsys):
    rows = [(k, f"text {k % 8} of eight made up here", "en", "web", 30) for k in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each_group(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(8))
        capsys.readouterr()
        kept.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
