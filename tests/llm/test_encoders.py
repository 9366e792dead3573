"""BPE and the token store against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from railboard.llm.byte_bpe import document_ids, encoding_digests, load_bpe
from railboard.llm.tables import tokenizer_file
from railboard.llm.token_store import TokenFile, pack_ids, token_store_index

os.environ["TOKENIZERS_PARALLELISM"] = "false"
ODD = ["", " ", "  a", " \n  b", "a\n\n b  ", "aaaaaaaaaaaaa aaa", " <|endoftext|> x<|endoftext|>", "it's don't WE'LL", "\x1c a\x1db \x85 c\xa0d",
       "é ́", "日本語 \U0001f600\U0001f600", "\t\ttab", "a" * 5000, "x y　 z", "12 345,6"]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab \n\t'sté1.<|\x1c\xa0 ") for _ in range(rng.randrange(40))) for _ in range(2000)]


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


def test_ids_and_decoded_text_equal_the_library():
    bpe, theirs = load_bpe(tokenizer_file("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    ids, bounds = bpe.encode(pa.array(texts()))
    for k, other in enumerate(theirs.encode_batch(texts(), add_special_tokens=False)):
        own = ids[bounds[k] : bounds[k + 1]]
        assert own.tolist() == other.ids
        assert bpe.decode(own) == theirs.decode(other.ids, skip_special_tokens=False)


def test_documents_with_nulls_repeats_and_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    found = document_ids(docs, path).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in found) == [(0, 1), (1, 2), (1, 2), (2, 0)]
    assert encoding_digests(docs, path).count() == 4 and encoding_digests(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("top", [200, 60_000, 1 << 30])
def test_any_place_of_a_token_file_can_be_read(top):
    ids = (np.random.default_rng(top).random(3000) ** 4 * top).astype(np.int64)
    file = TokenFile(b"".join(pack_ids(np.arange(3), np.array([10, 10, 3000]), ids)))
    assert [file[i] for i in range(3000)] == ids.tolist()
    assert file.document(1).tolist() == [] and file.document(2).tolist() == ids[10:].tolist()
    assert all(file.ids(a, a + 600).tolist() == ids[a : a + 600].tolist() for a in range(0, 2400, 41))


def test_store_lists_documents_in_order(spark):
    rows = [(i * 7 % 2011, t) for i, t in enumerate(texts()[:400])] + [(5000, None), (None, "left out")]
    found = token_store_index(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json")).collect()
    rows, start, expected = sorted(r for r in rows if r[0] is not None), 0, []
    for (i, _), e in zip(rows, library("word_bpe_49k.json").encode_batch([t or "" for _, t in rows], add_special_tokens=False)):
        ids = np.array([*e.ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in found) == expected
