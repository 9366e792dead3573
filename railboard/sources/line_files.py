"""Line slot tables stored as CSV files, one per line.

Stored files are named ``<line>line.csv`` or ``<line>Line.csv`` (either case),
or sit in a ``line=<line>`` folder, and have the header
``STATION, DATE, TIME, ENTRIES, EXITS`` after one or more row-label columns
(an empty name or ``Unnamed: 0``). ``DATE`` is ``MM/dd/yyyy``, ``TIME`` is the
slot, and measures may be printed as doubles (``5.0``). Files differ in their
label columns and line endings, so columns are found by name in each file's
own header rather than by position.

The scan reads every file once as text, splits each line at the commas that
lie outside double quotes, takes each file's header line to locate the named
columns, and joins it back to the file's data lines. The header table has one
row per file, so it is broadcast when the file listing shows few enough files;
a file holding much of the data then never lands in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Named columns of a stored line slot file and the column each becomes.
FILE_COLUMNS = {"STATION": "station", "DATE": "date", "TIME": "slot", "ENTRIES": "entries", "EXITS": "exits"}
# Most files whose header table (one row per file) a scan broadcasts.
MAX_BROADCAST_FILES = 100_000
_FILE_LINE = r"^(.+)[lL]ine\.csv$"
_FOLDER_LINE = r"/line=([^/]+)/[^/]*$"
# A comma that is outside double quotes: an even number of quotes follows it.
_CSV_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(field, r'^"(.*)"$', "$1"), '""', '"')


def _is_header(value: F.Column) -> F.Column:
    named = [value.rlike(f"(^|,){name}(,|$)") for name in ("STATION", "ENTRIES", "EXITS")]
    return named[0] & named[1] & named[2]


def scan_line_slot_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read stored line slot CSV files into ``line, station, date, slot, entries, exits``."""
    text = spark.read.text(path_glob).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
    )
    headers = text.where(_is_header(F.col("value"))).groupBy("file").agg(
        *[F.min(F.array_position(F.split("value", ","), name)).cast("int").alias(f"_p_{name}")
          for name in FILE_COLUMNS],
    )
    if len(text.inputFiles()) <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    data = (
        text.where(~_is_header(F.col("value")) & (F.length("value") > 0))
        .select("file", "file_name", F.split("value", _CSV_COMMA).alias("f"))
        .join(headers, "file")
    )
    from_name = F.regexp_extract("file_name", _FILE_LINE, 1)
    from_folder = F.regexp_extract("file", _FOLDER_LINE, 1)

    def field(name: str) -> F.Column:
        return _unquote(F.get("f", F.col(f"_p_{name}") - 1))

    def measure(name: str) -> F.Column:
        text_value = field(name)
        return F.coalesce(text_value.try_cast("bigint"), text_value.try_cast("double").try_cast("bigint"))

    date_text = field("DATE")
    return data.select(
        F.when(from_name != "", from_name).otherwise(from_folder).alias("line"),
        field("STATION").alias("station"),
        F.coalesce(F.try_to_date(date_text, "MM/dd/yyyy"), F.try_to_date(date_text, "yyyy-MM-dd")).alias("date"),
        F.coalesce(field("TIME").try_cast("int"), field("TIME").try_cast("double").try_cast("int")).alias("slot"),
        measure("ENTRIES").alias("entries"),
        measure("EXITS").alias("exits"),
    )


def write_line_slot_csv(df: DataFrame, path: str) -> None:
    """Write line slot rows as CSV partitioned by line, in the stored files' column names.

    Each ``line=<line>`` folder holds files with a ``row_label`` column (the
    0-based rank by station, date and slot, see the row label job) and the
    named columns; dates as ``MM/dd/yyyy`` and measures printed as doubles.
    """
    (
        df.select(
            "line",
            F.col("row_label").alias("row_label"),
            F.col("station").alias("STATION"),
            F.date_format("date", "MM/dd/yyyy").alias("DATE"),
            F.col("slot").alias("TIME"),
            F.concat(F.col("entries").cast("string"), F.lit(".0")).alias("ENTRIES"),
            F.concat(F.col("exits").cast("string"), F.lit(".0")).alias("EXITS"),
        )
        .write.option("header", True).partitionBy("line").csv(path)
    )
