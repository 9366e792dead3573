"""The message log of slot snapshots, in the schema of a Kafka source.

Offline the log is a Parquet table with the seven columns Spark's Kafka source
produces; live it is a Kafka topic per line. Both batch and streaming reads
use the same fixed schema, so the same operators price either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Columns that name one message; rows equal in them are redeliveries.
MESSAGE_KEY = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole message log as a batch DataFrame."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files landing in ``folder``.

    ``file_glob`` restricts the files taken (for a folder holding other
    tables); ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder).select(*LOG_COLUMNS)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to the line topics of a live broker.

    ``starting_offsets='earliest'`` replays the log from its start. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*LOG_COLUMNS)


def topic_of_line(line: F.Column) -> F.Column:
    """Topic name of a line: its code followed by ``Line``."""
    return F.concat(line, F.lit("Line"))


def line_of_topic(topic: F.Column) -> F.Column:
    """Line code of a topic: the name without its final ``Line`` (the whole name if it has none)."""
    return F.when(topic.endswith("Line"), F.regexp_extract(topic, r"^(.*)Line$", 1)).otherwise(topic)
