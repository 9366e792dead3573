"""Corpus jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html) as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railboard.llm.byte_bpe import encoding_digests
from railboard.llm.language_crf import fit_languages, predict_languages
from railboard.llm.main_text import page_texts
from railboard.llm.maxent_lm import score_texts
from railboard.llm.piece_bpe import piece_digests
from railboard.llm.quality_rules import passes, quality_ledger
from railboard.llm.shingle_join import similar_documents
from railboard.llm.source_mixing import mix_sources
from railboard.llm.tables import read_table, tokenizer_file
from railboard.llm.text_columns import words
from railboard.llm.token_store import token_store_index
from railboard.llm.vector_search import nearest_neighbours
from railboard.llm.warc import archive_round_trip


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, so that it stays the same from run to run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, for judging an embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two folds of the labelled documents; the third is held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold(3) == 1)
    model = fit_languages(docs.filter("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measurements of every document, and whether it passes the base rules and the current policy."""
    return quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"),
        (passes("base") & passes()).alias("kept"), "failed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every document's token ids for direct access, and list the documents from the files."""
    return token_store_index(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a language model learned from six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training mix reads, and in which pass, with small sources read up to twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, F.size(words(F.col("text")))).drop("text")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, equal pages once, and list the records read back."""
    found = archive_round_trip(read_table(spark, data_dir, "pages"))
    return found.filter("record_type is not null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
