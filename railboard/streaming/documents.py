"""The pricing stream into a document store: the board that a web page lists, and the price history.

Document stores can't replace some documents of a collection in one step, so the
stream keeps the whole board of every micro-batch with its checkpoint and
writes the store's board anew from there when a topic has news. A batch that
runs again after a failure starts from the board before it and so gives the same
documents. The kept boards also tell which batch replaced what.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railboard.operators import messages as M
from railboard.sinks.board import BOARD_SCHEMA, newer_than_stored, nothing_stored, write_batch_partition
from railboard.sinks.documents import DocumentStore, price_documents
from railboard.streaming.prices import board_candidates, history_rows, unseen_messages

BOARD, HISTORY = "stations", "history"
KEPT_SCHEMA = T.StructType([*BOARD_SCHEMA.fields, T.StructField("replaced_in", T.LongType()), T.StructField("batch_id", T.LongType())])


def kept_boards(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The board after every micro-batch, each row with the batch that put it there."""
    try:
        return spark.read.schema(KEPT_SCHEMA).parquet(f"{checkpoint_dir}/boards")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], KEPT_SCHEMA)


def board_replacements(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Every replacement of a line's board: its micro-batch, the message it shows and the number of stations."""
    new = kept_boards(spark, checkpoint_dir).where("batch_id = replaced_in")
    return new.groupBy("batch_id", "line", "topic", "timestamp", "partition", "offset").agg(F.count(F.lit(1)).alias("stations"))


def store_batch(batch: DataFrame, batch_id: int, store: DocumentStore, checkpoint_dir: str, tried_before: bool) -> None:
    """Price one micro-batch and store its documents; ``tried_before`` if an earlier run may have stored some of them."""
    spark = batch.sparkSession
    batch = batch.persist()
    priced = M.priced_from_decoded(M.decoded_messages(unseen_messages(batch, batch_id, f"{checkpoint_dir}/seen-messages"))).persist()
    try:
        history = price_documents(history_rows(priced))
        if tried_before:
            history = history.join(store.read(spark, HISTORY).select("_id"), "_id", "left_anti")
        store.append(history, HISTORY)
        before = kept_boards(spark, checkpoint_dir).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        new = newer_than_stored(board_candidates(priced), before).withColumn("replaced_in", F.lit(batch_id).cast("bigint"))
        board = before.join(new.select("topic").distinct(), "topic", "left_anti").unionByName(new)
        write_batch_partition(board, f"{checkpoint_dir}/boards", batch_id)
        after = kept_boards(spark, checkpoint_dir).where(F.col("batch_id") == batch_id)
        if not after.where("replaced_in = batch_id").isEmpty():
            store.replace(price_documents(after), BOARD)
    finally:
        priced.unpersist()
        batch.unpersist()


def start_document_stream(log_stream: DataFrame, store: DocumentStore, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start pricing a stream of log rows (Kafka source schema) into ``store``; restart with the same folder to resume."""
    done: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        # only the first batch after a start can be one that an earlier run left unfinished
        store_batch(batch, batch_id, store, checkpoint_dir, tried_before=not done)
        done[:] = [batch_id]

    return log_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()
