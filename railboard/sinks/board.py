"""The price board and the append-only price tables.

The board holds, per line, the priced records of the line's newest snapshot.
It is stored partitioned by ``topic``, of which each line has one, and replaced
one topic at a time (dynamic partition overwrite), so a micro-batch that brings
news for one leaves every other topic's rows untouched. Each row carries the
``timestamp``, ``partition`` and ``offset`` of its message, which is how a
later write tells whether its snapshot is newer than the stored one.

History and quarantine tables are appended per micro-batch into a partition
named by the batch id; re-running a batch after a failure overwrites exactly
that partition, which makes the write idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOARD_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("station", T.StringType()),
    T.StructField("entries", T.DoubleType()),
    T.StructField("exits", T.DoubleType()),
    T.StructField("price1", T.DoubleType()),
    T.StructField("price2", T.DoubleType()),
    T.StructField("topic", T.StringType()),
])

BOARD_COLUMNS = ["line", "topic", "partition", "offset", "id", "station", "entries", "exits", "price1", "price2"]


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its folder isn't there yet, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_board(spark: SparkSession, board_dir: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Every stored board row, without filter; an empty board if nothing is stored yet.

    ``fmt`` and ``options`` select another store (for example a document
    database connector) holding the same columns.
    """
    try:
        return spark.read.schema(BOARD_SCHEMA).format(fmt).options(**options).load(board_dir).select(*BOARD_COLUMNS, "timestamp")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], BOARD_SCHEMA).select(*BOARD_COLUMNS, "timestamp")


def newer_than_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate board rows of topics whose snapshot is newer than the stored one (or not stored)."""
    order = F.struct("timestamp", "partition", "offset")
    stored_key = stored.groupBy("topic").agg(F.max(order).alias("_stored"))
    newer = candidates.withColumn("_cand", order).join(stored_key, "topic", "left") \
        .where(F.col("_stored").isNull() | (F.col("_cand") > F.col("_stored")))
    return newer.drop("_cand", "_stored")


def replace_board_topics(rows: DataFrame, board_dir: str, fmt: str = "parquet") -> None:
    """Overwrite the board partitions of the topics present in ``rows``; others stay.

    With no rows nothing is replaced. ``rows`` may be computed from the stored
    board itself: dynamic partition overwrite stages the new files and swaps
    the partitions only when the job commits, after every read has finished.
    """
    (
        rows.select(*[f.name for f in BOARD_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .format(fmt).save(board_dir)
    )


def write_batch_partition(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows as partition ``batch_id`` of ``table_dir``, replacing any earlier try."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_dir)
    )


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions of an append-only table (empty if none stored yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(table_dir).drop("batch_id")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], schema)
