"""Publishing slot messages to the message log.

Live, messages go to a Kafka topic per line and the broker assigns partitions
and offsets. Offline, the log is a folder of Parquet files in the Kafka source
schema; an append assigns each message a partition (from its key) and the next
offsets of that topic partition, ordered by key, after those already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from railboard.operators.ordering import positions_in_group
from railboard.sinks.board import nothing_stored
from railboard.sources.messages import LOG_COLUMNS, LOG_SCHEMA


def _existing_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def append_messages(messages: DataFrame, log_dir: str, partitions: int = 1, skip_published: bool = True, after: DataFrame | None = None) -> None:
    """Append ``topic, key, value`` messages to the Parquet log in ``log_dir``.

    Messages are numbered per topic partition in key order, ranked within
    each day of keys plus the count of earlier days, so no task orders a whole
    topic; offsets continue after the log's last. With ``skip_published`` a
    message whose topic and key are already in the log is not appended again,
    so re-running a publishing job after a failure adds nothing twice. ``after``
    is an earlier part of the log, kept elsewhere, whose offsets go on here.
    """
    spark = messages.sparkSession
    existing = _existing_log(spark, log_dir)
    if after is not None:
        existing = after.select(*LOG_COLUMNS) if existing is None else existing.unionByName(after.select(*LOG_COLUMNS))
    if existing is not None and skip_published:
        published = existing.where(F.col("key").isNotNull()).select("topic", "key").distinct()
        messages = messages.join(published, ["topic", "key"], "left_anti")
    keyed = messages.withColumn(
        "partition", F.pmod(F.hash(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int"))
    numbered = positions_in_group(
        keyed.withColumn("_day", F.coalesce(F.substring(F.col("key").cast("string"), 1, 10), F.lit(""))),
        ["topic", "partition"], ["_day"], ["key", "value"], name="_n",
    ).drop("_day")
    if existing is not None:
        last = existing.groupBy("topic", "partition").agg(F.max("offset").alias("_last"))
        numbered = numbered.join(last, ["topic", "partition"], "left")
    else:
        numbered = numbered.withColumn("_last", F.lit(None).cast("bigint"))
    out = numbered.select(
        "key", "value", "topic", "partition",
        (F.coalesce(F.col("_last"), F.lit(-1)) + F.col("_n")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*LOG_COLUMNS)
    out.write.mode("append").parquet(log_dir)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send ``topic, key, value`` messages to a live broker (needs the Spark Kafka connector)."""
    messages.select("topic", "key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).save()


def read_published(spark: SparkSession, log_dir: str) -> DataFrame:
    """The ``topic, key, value`` of every message in a Parquet log."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir).select("topic", "key", "value")
