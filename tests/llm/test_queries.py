"""The corpus jobs on small tables: folds, thresholds and ids that the jobs fix themselves."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from railboard.llm import queries as Q


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices(["ka", "to", "mi", "re", "su"], k=rng.randrange(2, 6))) for _ in range(400)]
    texts = {k: " ".join(rng.choices(words, k=80)) for k in range(60)}
    # of 80 words, one changed at the end touches one of 77 shingles, and two in the middle touch eight
    texts[60] = texts[0].rsplit(" ", 1)[0] + " other"
    middle = texts[1].split(" ")
    middle[20] = middle[50] = "other"
    texts |= {61: " ".join(middle), 62: "few words", 63: None, 64: "", 65: "a b c " * 40, 66: " ".join(rng.choices(words, k=70)) + " #" * 15}
    return texts


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, None if k % 10 == 9 else "aa", f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(base, "documents.parquet"))
    vectors = [(k, v) for k, v in enumerate(np.random.default_rng(3).normal(size=(120, 8)).tolist())]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(os.path.join(base, "embeddings.parquet"))
    pages = [(1, "u", "<p>Same text.</p>"), (2, "v", "<p>Same text.</p>"), (3, "w", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(os.path.join(base, "pages.parquet"))
    return base


def rows_of(job, spark, folder):
    return {r[0]: r for r in job(spark, folder).collect()}


def test_languages_hold_out_one_fold_of_three(spark, folder, texts):
    found = rows_of(Q.document_languages, spark, folder)
    assert {k: r.held_out for k, r in found.items()} == {k: fold(k, 3) == 1 for k in texts}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {63, 64}


def test_quality_keeps_no_text_that_fails_the_base_rules(spark, folder):
    found = rows_of(Q.document_quality, spark, folder)
    assert {k for k, r in found.items() if r.base_failed} == {62, 63, 64, 65}
    assert {k for k, r in found.items() if not r.kept} == {62, 63, 64, 65, 66}


def test_copies_share_85_percent_of_their_four_word_shingles(spark, folder, texts):
    found = rows_of(Q.near_duplicate_groups, spark, folder)
    assert {k: r.component_id for k, r in found.items()} == {k: 0 if k == 60 else k for k in texts}
    assert [found[k].n_shingles for k in (62, 63, 64, 65)] == [1, 0, 0, 3]


def test_stored_ids_end_with_one(spark, folder, texts):
    found = rows_of(Q.stored_token_ids, spark, folder)
    assert found[63].n_tokens == found[64].n_tokens == 1 and found[63].ids_crc32 == zlib.crc32((1).to_bytes(4, "little"))
    assert [found[k].start for k in sorted(found)] == np.cumsum([0] + [found[k].n_tokens for k in sorted(found)])[:-1].tolist()


def test_probabilities_learn_from_six_folds_of_seven(spark, folder, texts):
    found = rows_of(Q.document_probabilities, spark, folder)
    known = Counter(w for k, t in texts.items() if fold(k, 7) != 2 for w in [*(t or "").lower().split(), None])
    for k, t in texts.items():
        own, r = [*(t or "").lower().split(), None], found[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(k, 7) == 2, len(own), sum(w in known for w in own), known.total())


def test_encodings_mix_vectors_and_pages(spark, folder, texts):
    assert set(rows_of(Q.document_encodings, spark, folder)) == set(rows_of(Q.document_pieces, spark, folder)) == set(texts)
    mixed = Counter(r.doc_id for r in Q.mixed_documents(spark, folder).collect())
    assert set(mixed) == set(texts) and max(mixed.values()) <= 2
    near = Q.nearest_vectors(spark, folder).collect()
    assert Counter(r.query_id for r in near) == {0: 5, 50: 5, 100: 5}
    pages = rows_of(Q.page_archives, spark, folder)
    assert [(pages[k].record_type, pages[k].refers_to) for k in (1, 2, 3)] == [("revisit", 2), ("response", None), ("response", None)]
    assert [rows_of(Q.page_main_texts, spark, folder)[k].text for k in (1, 3)] == ["Same text.", ""]
