"""Writers and readers of the stored line slot tables.

The line slot table holds entries and exits per line, station, date and slot,
partitioned by line on disk so that a consumer of one line reads one folder.
Rows are dealt out by ranges of line, date and slot, so that a long line spans
several files whose dates and slots don't overlap, and each file is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SLOT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("entries", T.LongType()),
    T.StructField("exits", T.LongType()),
    T.StructField("line", T.StringType()),
])

ORDERED_LINE_SLOT_SCHEMA = T.StructType(
    LINE_SLOT_SCHEMA.fields[:-1] + [T.StructField("route_pos", T.IntegerType()), LINE_SLOT_SCHEMA.fields[-1]]
)


def write_line_slot_table(df: DataFrame, path: str, sort_by: tuple[str, ...] = ("date", "slot", "station"),
                          mode: str = "errorifexists") -> None:
    """Write line slot rows as Parquet partitioned by ``line``, each file sorted by ``sort_by``.

    A slot of a line is never split between files.
    """
    (
        df.repartitionByRange("line", "date", "slot")
        .sortWithinPartitions("line", *sort_by)
        .write.mode(mode)
        .partitionBy("line")
        .parquet(path)
    )


def read_line_slot_table(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Read a stored line slot table back; the ``line`` folder names stay text."""
    schema = ORDERED_LINE_SLOT_SCHEMA if ordered else LINE_SLOT_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    cols = ["line", "station", "date", "slot", "entries", "exits"] + (["route_pos"] if ordered else [])
    return df.select(*cols)
