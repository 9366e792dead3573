"""Loading the input tables from a folder of Parquet tables.

A data folder holds ``turnstile_readings.parquet``, ``route_files.parquet``,
``slot_messages.parquet`` and, for jobs on station complexes,
``station_aliases.parquet``, and ``line_slots.parquet`` for publishing stored
line tables; every job takes the folder as its argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.sources.messages import read_log
from railboard.sources.readings import read_readings
from railboard.sources.routes import read_route_table

READINGS_TABLE = "turnstile_readings"
ROUTES_TABLE = "route_files"
LOG_TABLE = "slot_messages"
ALIASES_TABLE = "station_aliases"
LINE_SLOTS_TABLE = "line_slots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A pattern for a table that is a file or a folder of part files; streams read patterns, but no single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, READINGS_TABLE))


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_route_table(spark, table_path(data_dir, ROUTES_TABLE))


def station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ALIASES_TABLE))


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, LOG_TABLE))


def line_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, LINE_SLOTS_TABLE))
