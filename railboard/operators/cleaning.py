"""From raw cumulative readings to entries and exits per line, station and slot.

The chain is: validate and type the readings, give each counted reading to
every line it serves (full counters to each), sum all devices of a station per
line, date and slot, then difference each station's totals against its
previous present slot and fold the result into ``[0, modulus)``.

Aggregation comes first so that everything after it works on the small
station-by-slot grid, whose size depends on stations and days, not on the
number of devices or readings. Partial (map-side) aggregation keeps a station
that carries a large share of the readings from skewing the shuffle.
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
from railboard.operators.ordering import positions_in_group
from railboard.sources.readings import READING_COLUMNS

SLOT_KEY = ["line", "station", "date", "slot"]
MAX_BROADCAST_LINES = 100_000


def with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Readings plus ``reason``, the first reason each cannot be counted (NULL if it counts)."""
    return readings.withColumn("reason", rejection_reason())


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """Readings that cannot be counted, unchanged, each with its first failing reason."""
    return with_rejection_reason(readings).where(F.col("reason").isNotNull()) \
        .select(*READING_COLUMNS, "reason")


def typed_readings(readings: DataFrame, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Counted readings with a calendar ``date``, an ``hour`` and a ``slot`` of the day."""
    hour = parse_hour("time")
    return (
        readings.where(rejection_reason().isNull())
        .select(
            "control_area", "unit", "scp", "station", "line_names", "division", "description",
            parse_date("date").alias("date"),
            hour.alias("hour"),
            slot_of_hour(hour, slot_hours).alias("slot"),
            "entries", "exits",
        )
    )


def reading_line_rows(typed: DataFrame) -> DataFrame:
    """One row per counted reading and distinct line it serves, each with the full counters.

    Traffic is not shared between the lines of a station, so totals across
    lines count a multi-line station once per line.
    """
    return typed.select(
        "control_area", "unit", "scp", "station",
        F.explode(line_codes("line_names")).alias("line"),
        "date", "slot", "entries", "exits",
    )


def reading_line_counts(typed: DataFrame) -> DataFrame:
    """Per station and ``line_names`` as written: the number of lines and of readings."""
    return (
        typed.groupBy("station", "line_names")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("station", "line_names", F.char_length("line_names").cast("int").alias("n_lines"), "readings")
    )


def select_lines(line_rows: DataFrame, lines: list[str]) -> DataFrame:
    """Only the rows of the chosen lines."""
    return line_rows.where(F.col("line").isin(list(lines)))


def distinct_lines(line_rows: DataFrame) -> DataFrame:
    """Every line code present, all kept."""
    return line_rows.select("line").distinct()


def stations_per_line(line_rows: DataFrame) -> DataFrame:
    """Exact number of distinct station names per line."""
    return line_rows.groupBy("line").agg(F.count_distinct("station").alias("stations"))


def slot_totals(line_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of the cumulative counters of all readings per line, station, date and slot.

    ``extra_keys`` are columns that depend on (line, station) only, such as a
    route position, carried through the grouping.
    """
    return line_rows.groupBy(*SLOT_KEY, *extra_keys).agg(
        F.sum("entries").alias("total_entries"),
        F.sum("exits").alias("total_exits"),
        F.count(F.lit(1)).alias("readings"),
    )


def signed_deltas(totals: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Change of each station's totals since its previous present slot on the line; NULL first."""
    w = Window.partitionBy("line", "station").orderBy("date", "slot")
    return totals.select(
        *SLOT_KEY, *extra_keys,
        (F.col("total_entries") - F.lag("total_entries").over(w)).alias("entries"),
        (F.col("total_exits") - F.lag("total_exits").over(w)).alias("exits"),
    )


def station_deltas(totals: DataFrame, modulus: int | None = FOLD_MODULUS,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Folded slot deltas per line and station: ``abs(delta) % modulus``, 0 at the first slot.

    With ``modulus=None`` the deltas stay signed and the first slot is 0.
    """
    deltas = signed_deltas(totals, extra_keys)
    return deltas.select(
        *SLOT_KEY, *extra_keys,
        F.coalesce(fold_delta("entries", modulus), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(fold_delta("exits", modulus), F.lit(0)).cast("bigint").alias("exits"),
    )


def positional_deltas(totals: DataFrame, modulus: int | None = FOLD_MODULUS) -> DataFrame:
    """Deltas against the row N places earlier in the line's (date, slot, station) order.

    N is the line's number of distinct stations. On a complete station-by-slot
    grid this equals :func:`station_deltas`; after a missing cell the earlier
    row belongs to another station, as in the stored line files. Rows with no
    earlier row get 0. The earlier row is found with an equi-join on the row's
    position minus N, so no task sorts a whole line.
    """
    seq = positions_in_group(totals, ["line"], ["date", "slot"], ["station"], name="seq")
    n = totals.groupBy("line").agg(F.count_distinct("station").alias("_n"))
    here = seq.join(broadcast_if_bounded(n, MAX_BROADCAST_LINES), "line").withColumn("_target", F.col("seq") - F.col("_n"))
    earlier = seq.select(
        "line",
        F.col("seq").alias("_target"),
        F.col("total_entries").alias("_prev_entries"),
        F.col("total_exits").alias("_prev_exits"),
    )
    joined = here.join(earlier, ["line", "_target"], "left")
    return joined.select(
        *SLOT_KEY,
        F.coalesce(fold_delta(F.col("total_entries") - F.col("_prev_entries"), modulus), F.lit(0))
        .cast("bigint").alias("entries"),
        F.coalesce(fold_delta(F.col("total_exits") - F.col("_prev_exits"), modulus), F.lit(0))
        .cast("bigint").alias("exits"),
    )


def clean_line_slots(readings: DataFrame, modulus: int | None = FOLD_MODULUS,
                     slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Raw readings to folded entries and exits per line, station, date and slot."""
    totals = slot_totals(reading_line_rows(typed_readings(readings, slot_hours)))
    return station_deltas(totals, modulus)


def line_slot_gaps(totals: DataFrame) -> DataFrame:
    """Cells of each line's station-by-slot grid that have no row.

    The grid is every station of the line times every (date, slot) of the line.
    Rather than build the grid, slots are numbered per line and each station's
    runs of missing numbers are expanded, so the work is proportional to the
    rows plus the missing cells.
    """
    line_slots = totals.select("line", "date", "slot").distinct()
    numbered = positions_in_group(line_slots, ["line"], ["date"], ["slot"], name="k")
    slot_count = numbered.groupBy("line").agg(F.max("k").alias("_slots"))
    present = totals.select("line", "station", "date", "slot").join(numbered, ["line", "date", "slot"])
    w = Window.partitionBy("line", "station").orderBy("k")
    runs = (
        present.join(broadcast_if_bounded(slot_count, MAX_BROADCAST_LINES), "line")
        .withColumn("_next", F.coalesce(F.lead("k").over(w), F.col("_slots") + 1))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    after = F.when(F.col("_next") > F.col("k") + 1,
                   F.sequence(F.col("k") + 1, F.col("_next") - 1))
    before = F.when(F.col("_first") & (F.col("k") > 1), F.sequence(F.lit(1).cast("bigint"), F.col("k") - 1))
    missing = runs.select(
        "line", "station",
        F.explode(F.concat(F.coalesce(before, F.array().cast("array<bigint>")),
                           F.coalesce(after, F.array().cast("array<bigint>")))).alias("k"),
    )
    return missing.join(numbered, ["line", "k"]).select("line", "station", "date", "slot")


def row_labels(line_slots: DataFrame) -> DataFrame:
    """0-based label of each slot row in its line, by station, date and slot."""
    return positions_in_group(line_slots, ["line"], ["station"], ["date", "slot"],
                              name="row_label", base=0) \
        .select(*SLOT_KEY, "row_label")


def time_order_positions(line_slots: DataFrame) -> DataFrame:
    """1-based position of each slot row in its line, by date, slot, then station."""
    return positions_in_group(line_slots, ["line"], ["date", "slot"], ["station"], name="seq") \
        .select(*SLOT_KEY, "seq", "entries", "exits")


def station_daily_traffic(line_slots: DataFrame) -> DataFrame:
    """Entries and exits per line, station and calendar day, with the slots counted."""
    return line_slots.groupBy("line", "station", "date").agg(
        F.sum("entries").alias("entries"),
        F.sum("exits").alias("exits"),
        F.count(F.lit(1)).alias("slots"),
    )


def line_daily_traffic(line_slots: DataFrame) -> DataFrame:
    """Entries and exits per line and calendar day, with its distinct stations."""
    return line_slots.groupBy("line", "date").agg(
        F.sum("entries").alias("entries"),
        F.sum("exits").alias("exits"),
        F.count_distinct("station").alias("stations"),
    )


def busiest_stations(line_slots: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` stations by entries per line, date and slot; ties by station name."""
    w = Window.partitionBy("line", "date", "slot").orderBy(F.desc("entries"), F.asc("station"))
    return (
        line_slots.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("line", "date", "slot", F.col("rank").cast("int").alias("rank"), "station", "entries")
    )


def slot_of_day_profile(line_slots: DataFrame) -> DataFrame:
    """Average entries and exits per station row for each line and slot of the day."""
    return line_slots.groupBy("line", "slot").agg(
        F.count_distinct("date").alias("days"),
        F.avg("entries").alias("avg_entries"),
        F.avg("exits").alias("avg_exits"),
    )
