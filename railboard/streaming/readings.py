"""Structured Streaming jobs over readings as they arrive.

``slot_totals`` keeps the summed counters per line, station, date and slot in
the query's state and emits every changed total per micro-batch (update
mode). Late and repeated readings are counted like any other, with no
lateness cut-off: the state is bounded by the station-by-slot grid, not by the
number of readings. Each batch's updates are stored idempotently under its
batch id, and the current table is the newest update of every key.

``slot_snapshots`` groups readings into 4-hour event-time slots and emits one
station snapshot per line and slot once the watermark passes the slot's end,
that is, once readings of a later slot have arrived.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railboard.functions.readings import SLOT_HOURS, slot_start
from railboard.operators import cleaning as C
from railboard.sinks.board import nothing_stored, write_batch_partition
from railboard.sources.readings import READINGS_SCHEMA, conform_readings

TOTALS_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("total_entries", T.LongType()),
    T.StructField("total_exits", T.LongType()),
    T.StructField("readings", T.LongType()),
])


def read_readings_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings Parquet files landing in ``folder`` as a stream, conformed to the fixed schema."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_readings(reader.parquet(folder))


def start_slot_totals(readings_stream: DataFrame, totals_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain slot totals from a readings stream, storing each batch's changed totals."""
    totals = C.slot_totals(C.reading_line_rows(C.typed_readings(readings_stream)))
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch_partition(df, totals_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_slot_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The newest stored total of every (line, station, date, slot)."""
    full = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    try:
        updates = spark.read.schema(full).parquet(totals_dir)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], TOTALS_SCHEMA)
    newest = updates.groupBy(*C.SLOT_KEY).agg(
        F.max_by(F.struct("total_entries", "total_exits", "readings"), "batch_id").alias("t"))
    return newest.select(*C.SLOT_KEY, "t.total_entries", "t.total_exits", "t.readings")


def slot_snapshots(totals: DataFrame, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Per line and closed slot, its stations' summed counters, from the current slot totals.

    A slot is closed once its own line has a later one. A reading that arrives
    late is in the totals, and so corrects the snapshot of its slot.
    """
    last = totals.groupBy("line").agg(F.max(F.struct("date", "slot")).alias("last"))
    closed = totals.join(F.broadcast(last), "line").where(F.struct("date", "slot") < F.col("last"))
    return (
        closed.groupBy("line", slot_start("date", "slot", slot_hours).alias("slot_start"))
        .agg(F.array_sort(F.collect_list(F.struct("station", "total_entries", "total_exits"))).alias("stations"))
    )
