"""Route files: one text file per line, one station name per text line.

A file named ``<line>-sorted.txt`` lists the line's stations in route order;
the 0-based number of a text line is the station's route position. Files are
read whole so that text line numbers survive the read, and the table form
(``file_name``, ``body``) is the same thing already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Suffix of a route file's name after the line code.
ROUTE_FILE_SUFFIX = "-sorted.txt"


def read_route_table(spark: SparkSession, path: str) -> DataFrame:
    """Route files stored as a table of ``file_name string, body string``."""
    return spark.read.parquet(path).select(
        F.col("file_name").cast("string").alias("file_name"),
        F.col("body").cast("string").alias("body"),
    )


def read_route_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Route text files from disk, each read whole, as ``file_name, body``."""
    return (
        spark.read.text(path_glob, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    )
