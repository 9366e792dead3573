"""Turn the documents table into token ids for training, stage by stage.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame``. All but the last
return the columns of ``docs``; ``run`` stores every stage's result, so a later
failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from railboard.llm.byte_bpe import document_ids
from railboard.llm.language_crf import fit_languages, keep_learned_languages
from railboard.llm.quality_rules import passes, quality_ledger
from railboard.llm.shingle_join import BROADCAST_ROWS, similar_documents
from railboard.llm.source_mixing import mix_sources
from railboard.llm.tables import read_table, stored, tokenizer_file
from railboard.llm.text_columns import words
from railboard.operators.joins import broadcast_if_bounded


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns beside all columns in one, ``row``, so that no operator touches columns it doesn't know."""
    return docs.select(*needed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in languages that no labelled document has.

    Without any labelled document there is nothing to learn from, and all stay.
    Null texts go. Repeated rows are judged alike.
    """
    model = fit_languages(docs)
    return docs if model is None else keep_learned_languages(docs, model)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, as null and empty texts do. Repeated rows are judged alike."""
    return quality_ledger(packed(docs, "text")).filter(passes()).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8).

    It is that with the smallest ``doc_id``. Groups go by text only: different
    texts stay if they share an id or have none. Repeated rows count as copies.
    """
    rows = stored(packed(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "row.text"), size=5, percent=80).withColumnRenamed("doc_id", "_row")
    # texts without a word are in no group; of them, those with the same id are copies
    blank = F.col("n_shingles") == 0
    keys = [F.when(~blank, F.col("component_id")).alias("group"), F.when(blank, F.struct("doc_id")).alias("blank")]
    first = rows.select("_row", "row.doc_id").join(groups, "_row").groupBy(*keys).agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    # copies are fewer than what stays, so mostly their numbers are sent to the texts, and no text moves
    copies = stored(rows.select("_row").join(first.select("_row"), "_row", "left_anti"), "near-copies")
    return rows.join(broadcast_if_bounded(copies, BROADCAST_ROWS), "_row", "left_anti").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Even out the sources: all documents stay, those of small sources appear up to twice.

    A null source counts as the empty one, null texts appear once, and repeated
    rows are mixed as separate documents.
    """
    return mix_sources(packed(docs, "doc_id", "source", "text"), F.size(words(F.col("text"))), max_repeats=2.0).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix; null texts have none, and repeated rows each get a row."""
    return document_ids(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
