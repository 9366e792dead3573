"""Structured Streaming job that prices the message log as it arrives.

Each micro-batch is priced with the same array operators as the batch jobs
(no analytic window is needed, so nothing is rejected on a stream), then
written to three stores from one cached batch:

* the price history: every priced record, appended per batch;
* the quarantine: records that do not decode, appended per batch;
* the board: per line, the newest snapshot with a valid record.

Redelivered messages are dropped by their key, also when a copy arrives in a
later batch or after a restart: the keys of priced messages are stored with the
query's checkpoint in blocks of neighbouring offsets, and a batch is compared
only with the blocks that its own messages fall in. History and quarantine batches are
written idempotently (a re-run batch replaces its own partition), and the
board only ever moves forward, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railboard.functions.messages import parse_slot_key
from railboard.functions.prices import PRICE_DIGITS
from railboard.operators import messages as M
from railboard.sinks.board import (
    newer_than_stored,
    nothing_stored,
    read_batches,
    read_board,
    replace_board_topics,
    write_batch_partition,
)
from railboard.sources.messages import MESSAGE_KEY, line_of_topic

HISTORY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("slot_start", T.TimestampType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("station", T.StringType()),
    T.StructField("entries", T.DoubleType()),
    T.StructField("exits", T.DoubleType()),
    T.StructField("price1", T.DoubleType()),
    T.StructField("price2", T.DoubleType()),
])

REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Interval between micro-batches of the live pricing stream.
MICRO_BATCH_INTERVAL = "20 seconds"
# Longest a bounded pricing run lasts before it is stopped.
BOUNDED_RUN_SECONDS = 180
# Neighbouring offsets of a topic whose seen keys are stored together.
SEEN_BLOCK_OFFSETS = 1_000_000

SEEN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("block", T.StringType()),
])


@dataclass(frozen=True)
class PriceStores:
    """Where a pricing stream keeps its history, quarantine and board."""

    history_dir: str
    rejects_dir: str
    board_dir: str


def history_rows(priced: DataFrame) -> DataFrame:
    """Priced records of a batch of priced messages, with their message and slot start."""
    flat = priced.withColumn("slot_start", parse_slot_key("key"))
    return M.explode_records(flat, "priced", *MESSAGE_KEY, "timestamp", "slot_start") \
        .select(*[f.name for f in HISTORY_SCHEMA.fields])


def board_candidates(priced: DataFrame) -> DataFrame:
    """Per topic, the rows of the batch's newest message with a valid record."""
    has_valid = F.when(F.col("priced").isNull(), F.lit(0)).otherwise(F.size("priced")) > 0
    newest = (
        priced.groupBy("topic")
        .agg(F.max_by(F.struct("partition", "offset", "timestamp", "priced"),
                      F.struct(has_valid.alias("valid"), *M.NEWEST_FIRST_KEY)).alias("m"))
    )
    flat = newest.select(
        line_of_topic(F.col("topic")).alias("line"), "topic",
        F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("m.timestamp").alias("timestamp"), F.col("m.priced").alias("priced"),
    )
    return M.explode_records(flat, "priced", "line", "topic", "partition", "offset", "timestamp") \
        .select("line", "topic", "partition", "offset", "timestamp", *M.PRICE_COLUMNS)


def first_messages(batch: DataFrame) -> DataFrame:
    """Per topic, only the first message of the batch (least partition, then offset).

    The first message key per topic is a partial ``min`` aggregate, joined
    back, so a topic with many messages in the batch is not sorted in one task.
    """
    first = batch.groupBy("topic").agg(F.min(F.struct("partition", "offset")).alias("k")) \
        .select("topic", F.col("k.partition").alias("partition"), F.col("k.offset").alias("offset"))
    return batch.join(first, MESSAGE_KEY, "left_semi")


def unseen_messages(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The batch's messages, each once, without those that an earlier batch had; remembers their keys.

    A batch that runs again after a failure ignores the keys it stored itself.
    The batch is read several times, so it should be persisted.
    """
    spark = batch.sparkSession
    block = F.concat_ws("-", "topic", F.floor(F.col("offset") / SEEN_BLOCK_OFFSETS).cast("string"))
    keys = batch.select(*MESSAGE_KEY, F.lit(batch_id).cast("bigint").alias("batch_id"), block.alias("block")).distinct()
    blocks = [row["block"] for row in keys.select("block").distinct().collect()]
    messages = batch.dropDuplicates(MESSAGE_KEY)
    try:
        stored = spark.read.schema(SEEN_SCHEMA).parquet(seen_dir)
        earlier = stored.where(F.col("block").isin(blocks) & (F.col("batch_id") < batch_id)).select(*MESSAGE_KEY)
        messages = messages.join(earlier, MESSAGE_KEY, "left_anti")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
    keys.repartition("block").write.mode("append").partitionBy("block").parquet(seen_dir)
    return messages


class UndecodableRecords(ValueError):
    """Raised in strict mode when a micro-batch holds records that do not decode."""


def price_batch(batch: DataFrame, batch_id: int, stores: PriceStores, seen_dir: str, first_only: bool = False,
                strict: bool = False, scale: float = 1, digits: int | None = PRICE_DIGITS) -> None:
    """Price the new messages of one micro-batch into the history, quarantine and board.

    Each message is decoded once; the decoded batch is cached and feeds the
    priced records (history and board) and the rejected ones (quarantine).
    In ``strict`` mode a batch with an undecodable record fails before
    anything is written, instead of quarantining the record.
    The board write replaces only the partitions of lines that received a
    newer snapshot, so a batch without one (empty, or only invalid records)
    leaves the stored board as it was. The stored board is read within the
    same job; its files are only replaced when the job commits.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    messages = unseen_messages(batch, batch_id, seen_dir)
    if first_only:
        messages = first_messages(messages)
    decoded = M.decoded_messages(messages).persist()
    priced = M.priced_from_decoded(decoded, scale=scale, digits=digits).persist()
    try:
        if strict and not M.rejects_from_decoded(decoded).isEmpty():
            raise UndecodableRecords(f"micro-batch {batch_id} holds records that do not decode")
        write_batch_partition(history_rows(priced), stores.history_dir, batch_id)
        write_batch_partition(M.rejects_from_decoded(decoded), stores.rejects_dir, batch_id)
        stored = read_board(spark, stores.board_dir)
        replace_board_topics(newer_than_stored(board_candidates(priced), stored), stores.board_dir)
    finally:
        priced.unpersist()
        decoded.unpersist()
        batch.unpersist()


def start_price_stream(log_stream: DataFrame, stores: PriceStores, checkpoint_dir: str,
                       trigger: dict | None = None, first_only: bool = False,
                       query_name: str | None = None, strict: bool = False, scale: float = 1,
                       digits: int | None = PRICE_DIGITS) -> StreamingQuery:
    """Start pricing a stream of log rows (Kafka source schema) into ``stores``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop). The checkpoint folder keeps source offsets
    and the keys of seen messages; restart with the same folder to resume.

    A redelivery is dropped however late it comes. ``scale`` and ``digits``
    choose the price formula: 10 and None give the scaled, unrounded one.
    """
    seen_dir = f"{checkpoint_dir}/seen-messages"
    writer = (
        log_stream.writeStream
        .foreachBatch(lambda df, batch_id: price_batch(df, batch_id, stores, seen_dir, first_only, strict, scale, digits))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_bounded(query: StreamingQuery, timeout_seconds: float = BOUNDED_RUN_SECONDS) -> bool:
    """Wait for ``query`` to finish for at most ``timeout_seconds``, then stop it.

    Returns True when the query finished on its own (for example an
    ``availableNow`` trigger that drained its source).
    """
    finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
    return bool(finished)


def run_batches(query: StreamingQuery, batches: int = 1, poll_seconds: float = 0.1) -> None:
    """Stop ``query`` once it has completed ``batches`` micro-batches, however long they take.

    Each micro-batch of a file stream without a per-trigger file limit takes
    every file present when it starts, so one batch prices a finished log.
    Unlike ``processAllAvailable`` this does not wait for the next trigger
    to confirm that no new data came, which with a long processing-time
    interval takes most of the interval. Raises the query's error if it fails.
    """
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batches - 1 and not query.status["isTriggerActive"]:
            break
        query.awaitTermination(poll_seconds)
    if query.exception():
        raise query.exception()
    query.stop()


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The stored price history."""
    return read_batches(spark, history_dir, HISTORY_SCHEMA)


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """The stored quarantine of undecodable records."""
    return read_batches(spark, rejects_dir, REJECTS_SCHEMA)


def board_of(spark: SparkSession, board_dir: str) -> DataFrame:
    """The stored board in its published columns."""
    return read_board(spark, board_dir).drop("timestamp")
