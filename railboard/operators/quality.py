"""Data-quality reports over raw readings: copies, counter faults and cheap distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.readings import parse_date, rejection_reason, seconds_of_day
from railboard.sources.readings import READING_COLUMNS

DEVICE_KEY = ["control_area", "unit", "scp"]
# A rise of the cumulative entries counter by at least this much between two
# readings of one device is implausible for a 4-hour slot.
JUMP_THRESHOLD = 40000
# Size of the distinct-count sketches (a power of two): small counts are exact,
# and large ones have a standard error below 1%.
SKETCH_SIZE = 14
# Readings that one task compares for copies; they take about 700 MB.
READINGS_PER_TASK = 1_300_000


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice (NULLs equal to NULLs), with their copies.

    Nearly all rows differ, so a task holds about as many groups as it reads
    rows. The rows are counted first and dealt over as many tasks as they need,
    at least the session's number of shuffle partitions.
    """
    tasks = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + readings.count() // READINGS_PER_TASK)
    return (
        readings.repartition(tasks, *READING_COLUMNS)
        .groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def device_counter_faults(readings: DataFrame, jump: int = JUMP_THRESHOLD) -> DataFrame:
    """Per device: counted readings, and steps where its entries counter falls or jumps.

    Steps are between the device's distinct reading times (date plus time of
    day); where one time has several readings the greatest entries counts.
    Reading times are grouped first, so repeated copies collapse. Steps within
    a day come from a window over (device, date), summarised per day on the
    same partitioning together with the day's first and last reading; a
    window over the small per-day rows then adds the step from each day's
    last reading to the next day's first. No task orders a device's whole history.
    """
    counted = readings.where(rejection_reason().isNull()).select(
        *DEVICE_KEY, parse_date("date").alias("date"), seconds_of_day("time").alias("secs"), "entries",
    )
    per_time = counted.groupBy(*DEVICE_KEY, "date", "secs").agg(
        F.max("entries").alias("entries"), F.count(F.lit(1)).alias("n"),
    )
    in_day = Window.partitionBy(*DEVICE_KEY, "date").orderBy("secs")
    steps = per_time.withColumn("step", F.col("entries") - F.lag("entries").over(in_day))
    days = steps.groupBy(*DEVICE_KEY, "date").agg(
        F.sum("n").alias("n"),
        F.count_if(F.col("step") < 0).alias("back"),
        F.count_if(F.col("step") >= jump).alias("jump"),
        F.min_by("entries", "secs").alias("first_entries"),
        F.max_by("entries", "secs").alias("last_entries"),
    )
    across = Window.partitionBy(*DEVICE_KEY).orderBy("date")
    day_step = F.col("first_entries") - F.lag("last_entries").over(across)
    return (
        days.withColumn("day_step", day_step)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("readings"),
            (F.sum("back") + F.count_if(F.col("day_step") < 0)).cast("bigint").alias("backwards"),
            (F.sum("jump") + F.count_if(F.col("day_step") >= jump)).cast("bigint").alias("jumps"),
        )
    )


def _distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), F.lit(SKETCH_SIZE)))


def approx_stations_per_line(line_rows: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the distinct stations per line."""
    return line_rows.groupBy("line").agg(_distinct("station").alias("stations"))


def approx_devices_per_station(typed: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the distinct devices (control area, unit, scp) per station."""
    return typed.groupBy("station").agg(_distinct(*DEVICE_KEY).alias("devices"))
