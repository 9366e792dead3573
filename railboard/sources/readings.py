"""Raw turnstile readings.

Readings arrive either as the feed's CSV (header ``C/A, UNIT, SCP, STATION,
LINENAME, DIVISION, DATE, TIME, DESC, ENTRIES, EXITS``, names possibly padded
with spaces, columns in any order) or as a Parquet table with snake_case
names. Both are conformed by column name to one fixed schema; nothing is
inferred and nothing is read by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("control_area", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("scp", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("line_names", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("entries", T.LongType()),
    T.StructField("exits", T.LongType()),
])

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Header names of the readings feed's CSV and the column each becomes.
FEED_HEADER_NAMES = {
    "C/A": "control_area",
    "UNIT": "unit",
    "SCP": "scp",
    "STATION": "station",
    "LINENAME": "line_names",
    "DIVISION": "division",
    "DATE": "date",
    "TIME": "time",
    "DESC": "description",
    "ENTRIES": "entries",
    "EXITS": "exits",
}


def _canonical(name: str) -> str:
    stripped = name.strip()
    return FEED_HEADER_NAMES.get(stripped.upper(), stripped.lower())


def conform_readings(df: DataFrame) -> DataFrame:
    """Rename columns to the fixed schema by (trimmed) name and cast them.

    Counters are cast with ``try_cast`` so a malformed counter becomes NULL
    and is later quarantined instead of failing the job.
    """
    by_name = {}
    for name in df.columns:
        by_name.setdefault(_canonical(name), name)
    missing = [c for c in READING_COLUMNS if c not in by_name]
    if missing:
        raise ValueError(f"readings lack columns {missing}; found {df.columns}")
    cols = []
    for field in READINGS_SCHEMA.fields:
        src = F.col(f"`{by_name[field.name]}`")
        if isinstance(field.dataType, T.LongType):
            if isinstance(df.schema[by_name[field.name]].dataType, T.IntegralType):
                src = src.cast("bigint")
            else:
                text = src.cast("string")
                src = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
        else:
            src = src.cast("string")
        cols.append(src.alias(field.name))
    return df.select(*cols)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings stored as Parquet, conformed to :data:`READINGS_SCHEMA`."""
    return conform_readings(spark.read.parquet(path))


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings in the feed's CSV layout; every field is read as text first."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return conform_readings(raw)
