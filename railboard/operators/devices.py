"""Traffic differenced per turnstile before it is summed.

Summing a station's counters first makes a jump of a whole counter value
whenever a device is missing from a slot or new in it. Differencing each device
against its own previous slot does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.readings import (
    FOLD_MODULUS,
    SLOT_HOURS,
    fold_delta,
    line_codes,
    parse_date,
    parse_hour,
    rejection_reason,
    slot_of_hour,
)
from railboard.operators.joins import broadcast_if_bounded

DEVICE = ["control_area", "unit", "scp"]
MAX_BROADCAST_ALIASES = 100_000


def device_deltas(readings: DataFrame, slot_hours: int = SLOT_HOURS, modulus: int | None = FOLD_MODULUS) -> DataFrame:
    """Each device's last counted reading per date and slot, with its folded change since the device's previous one.

    Of readings at the same time the greatest counters, then the greatest
    names win, so repeated readings change nothing.
    """
    hour = parse_hour("time")
    after_hour = F.expr("substring(time, length(substring_index(time, ':', 1)) + 2)")
    last = (
        readings.where(rejection_reason().isNull())
        .select(
            *DEVICE, parse_date("date").alias("date"), slot_of_hour(hour, slot_hours).alias("slot"),
            F.struct(hour.alias("hour"), after_hour.alias("after_hour"), "entries", "exits", "station", "line_names").alias("reading"),
        )
        .groupBy(*DEVICE, "date", "slot")
        .agg(F.max("reading").alias("reading"))
        .select(*DEVICE, "date", "slot", "reading.*")
    )
    # one row per device and slot is left, so a device's window is short however often it reported
    w = Window.partitionBy(*DEVICE).orderBy("date", "slot")
    change = {c: F.coalesce(fold_delta(F.col(c) - F.lag(c).over(w), modulus), F.lit(0)).cast("bigint") for c in ("entries", "exits")}
    return last.select(*DEVICE, "station", "line_names", "date", "slot", *(x.alias(c) for c, x in change.items()))


def device_slot_deltas(deltas: DataFrame) -> DataFrame:
    """Entries, exits and devices per line, station, date and slot; a device counts in full on each of its lines."""
    return (
        deltas.withColumn("line", F.explode(line_codes("line_names")))
        .groupBy("line", "station", "date", "slot")
        .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.count(F.lit(1)).alias("devices"))
    )


def complex_daily_ridership(deltas: DataFrame, aliases: DataFrame) -> DataFrame:
    """Entries, exits and distinct devices per station complex and day, each device counted once.

    ``aliases(alias, complex)`` names the complex of a station's spelling; a
    station without one is a complex of its own.
    """
    known = aliases.where(F.col("complex").isNotNull()).select(F.col("alias").alias("station"), "complex")
    named = deltas.join(broadcast_if_bounded(known, MAX_BROADCAST_ALIASES), "station", "left")
    # by device first, which spreads a complex with a large share of the readings
    per_device = (
        named.groupBy(F.coalesce("complex", "station").alias("complex"), "date", *DEVICE)
        .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
    )
    return per_device.groupBy("complex", "date").agg(
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.count(F.lit(1)).alias("devices"))
