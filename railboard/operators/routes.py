"""Route files: station order along each line.

A route file's ``k``-th text line (from 0) names the station at route position
``k``; a trailing carriage return is dropped and empty text lines name
nothing. A name listed twice keeps its last position. Stations are matched by
exact name.

Route tables are tiny next to the slot rows (one row per listed station), so
joins against them broadcast after a row-count check; above the bound they
fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.operators.joins import broadcast_if_bounded
from railboard.operators.ordering import positions_in_group
from railboard.sources.routes import ROUTE_FILE_SUFFIX

# Most route rows (lines times listed stations) a join will broadcast.
MAX_BROADCAST_ROUTE_ROWS = 100_000


def route_lines(route_files: DataFrame) -> DataFrame:
    """The line code of every route file: its name without ``-sorted.txt``."""
    pattern = "^(.*)" + ROUTE_FILE_SUFFIX.replace(".", r"\.") + "$"
    return route_files.select(F.regexp_extract("file_name", pattern, 1).alias("line"), "body") \
        .where(F.col("file_name").endswith(ROUTE_FILE_SUFFIX))


def route_entries(route_files: DataFrame) -> DataFrame:
    """One row per non-empty text line of each route file: line, route_pos, station."""
    lines = route_lines(route_files)
    entries = lines.select("line", F.posexplode(F.split("body", "\n")).alias("route_pos", "station"))
    return (
        entries.select("line", F.col("route_pos").cast("int").alias("route_pos"),
                       F.regexp_replace("station", r"\r\z", "").alias("station"))
        .where(F.col("station") != "")
    )


def route_positions(entries: DataFrame) -> DataFrame:
    """One position per (line, station): the last one where a name repeats."""
    return entries.groupBy("line", "station").agg(F.max("route_pos").alias("route_pos"))


def route_repeated_names(entries: DataFrame) -> DataFrame:
    """Names listed at least twice in a route file, with all their positions ascending."""
    return (
        entries.groupBy("line", "station")
        .agg(F.count(F.lit(1)).cast("int").alias("occurrences"),
             F.array_sort(F.collect_list("route_pos")).alias("positions"))
        .where(F.col("occurrences") >= 2)
    )


def routed_lines(route_files: DataFrame) -> DataFrame:
    """Lines that have a route file, whether or not it lists any station."""
    return route_lines(route_files).select("line").distinct()


def order_by_route(line_slots: DataFrame, positions: DataFrame, unrouted: str = "drop",
                   lines: DataFrame | None = None) -> DataFrame:
    """Slot rows of stations on their line's route, with the station's route position.

    Rows of stations missing from their line's route are dropped. Rows of
    lines without any route are dropped too, unless ``unrouted`` is
    ``"alphabetical"``: then such a line's stations get positions 0, 1, ... in
    station-name order, so they can still be published in a stable order.
    ``lines`` names the lines that have a route, by default those of
    ``positions``; it matters for routes that list no station.
    """
    if unrouted not in ("drop", "alphabetical"):
        raise ValueError(f"unrouted must be 'drop' or 'alphabetical', not {unrouted!r}")
    cols = ["line", "station", "date", "slot", "entries", "exits", "route_pos"]
    small = broadcast_if_bounded(positions.select("line", "station", "route_pos"), MAX_BROADCAST_ROUTE_ROWS)
    routed = line_slots.join(small, ["line", "station"], "inner").select(*cols)
    if unrouted == "drop":
        return routed
    lines = broadcast_if_bounded((positions if lines is None else lines).select("line").distinct(), MAX_BROADCAST_ROUTE_ROWS)
    others = line_slots.join(lines, "line", "left_anti")
    names = others.select("line", "station").distinct()
    ranked = names.withColumn(
        "route_pos", (F.dense_rank().over(Window.partitionBy("line").orderBy("station")) - 1).cast("int"))
    return routed.unionByName(others.join(ranked, ["line", "station"]).select(*cols))


def attach_route_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows (any with ``line`` and ``station``) of on-route stations, with their route position."""
    small = broadcast_if_bounded(positions.select("line", "station", "route_pos"), MAX_BROADCAST_ROUTE_ROWS)
    return rows.join(small, ["line", "station"], "inner")


def off_route_rows(line_slots: DataFrame, positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Slot rows of routed lines (``lines``) whose station is not on that line's route."""
    lines = broadcast_if_bounded(lines.select("line"), MAX_BROADCAST_ROUTE_ROWS)
    names = broadcast_if_bounded(positions.select("line", "station"), MAX_BROADCAST_ROUTE_ROWS)
    return (
        line_slots.join(lines, "line", "left_semi")
        .join(names, ["line", "station"], "left_anti")
        .select("line", "station", "date", "slot", "entries", "exits")
    )


def unrouted_lines(line_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with traffic but no route file (not in ``lines``): distinct stations and readings."""
    per_line = line_rows.groupBy("line").agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
    )
    lines = broadcast_if_bounded(lines.select("line"), MAX_BROADCAST_ROUTE_ROWS)
    return per_line.join(lines, "line", "left_anti")


def route_coverage(line_rows: DataFrame, entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per routed line: its distinct listed names, those with readings, and unlisted stations."""
    lines = broadcast_if_bounded(lines.select("line"), MAX_BROADCAST_ROUTE_ROWS)
    served = line_rows.select("line", "station").distinct().join(lines, "line", "left_semi") \
        .withColumn("_served", F.lit(True))
    listed = entries.select("line", "station").distinct().withColumn("_listed", F.lit(True))
    both = served.join(listed, ["line", "station"], "full_outer")
    counts = both.groupBy("line").agg(
        F.count_if(F.col("_listed").isNotNull()).alias("route_names"),
        F.count_if(F.col("_listed").isNotNull() & F.col("_served").isNotNull()).alias("matched"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted"),
    )
    return lines.join(counts, "line", "left").select(
        "line", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("route_names", "matched", "unlisted")]
    )


def route_order_positions(ordered: DataFrame) -> DataFrame:
    """1-based position of each routed slot row in its line, by date, slot, then route position."""
    return positions_in_group(ordered, ["line"], ["date", "slot"], ["route_pos"], name="seq") \
        .select("line", "station", "date", "slot", "route_pos", "seq")
