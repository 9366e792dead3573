"""The SentencePiece encoder against the library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from railboard.llm.piece_bpe import joins_only_before, load_pieces, piece_digests, piece_ids
from railboard.llm.tables import tokenizer_file

PARTS = [*"ab \n\t.,;}12t", "  ", "the", "ing", "é", "▁", "\r", "日", "\U0001f600", "²", "er", "\x01", "<s>", "<0x0A>"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_and_decoded_text_equal_the_library(path, library):
    rng, own = random.Random(1), load_pieces(path)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(5000)]
    texts += [" " * k + x for k in range(40) for x in ("", "a", "\n", " the")] + ["a" * 20_000, "ab" * 9_000 + "."]
    ids, bounds = own.encode(pa.array(texts))
    for k, theirs in enumerate(library.encode(texts)):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == theirs
        assert own.decode(ids[bounds[k] : bounds[k + 1]]) == library.decode(theirs)


def test_any_ids_decode_as_in_the_library(path, library):
    rng, own = random.Random(2), load_pieces(path)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(rng.randrange(9))]
        assert own.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_vocabularies_whose_pieces_reach_across_cuts():
    assert joins_only_before(["▁a", "²."])
    assert not any(joins_only_before([piece]) for piece in ("a▁b", "a\n", "1."))


def test_documents_with_nulls_repeats_and_none(spark, path, library):
    rows = [(1, "a b", 5), (1, "a b", 5), (2, None, 5), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS long")
    found = sorted(map(tuple, piece_ids(docs, path).collect()), key=str)
    assert found == sorted([(i, len(e), e) for (i, t, _) in rows for e in [library.encode(t or "")]], key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(len(e), digest(",".join(map(str, e))), digest(t or "")) for _, t, _ in rows for e in [library.encode(t or "")]}
    assert {tuple(r)[1:] for r in piece_digests(docs, path).collect()} == expected
    assert piece_digests(docs.limit(0), path).count() == 0
