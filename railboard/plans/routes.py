"""Jobs over the route files and the route-ordered line slot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import cleaning as C
from railboard.operators import routes as R
from railboard.plans.cleaning import LINE_SLOTS_CTE, line_slots
from railboard.plans.tables import readings, route_files
from railboard.session import materialize, work_dir
from railboard.sinks.line_tables import read_line_slot_table, write_line_slot_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_entries(route_files(spark, data_dir))


def ordered_line_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot rows of routed lines' on-route stations with their route position (not stored).

    A station's deltas depend only on its own totals, so the route join runs
    on the raw line rows, before the first shuffle: readings of unrouted lines
    and off-route stations never leave their scan task.
    """
    rows = C.reading_line_rows(C.typed_readings(readings(spark, data_dir)))
    on_route = R.attach_route_positions(rows, R.route_positions(_entries(spark, data_dir)))
    deltas = C.station_deltas(C.slot_totals(on_route, extra_keys=("route_pos",)), extra_keys=("route_pos",))
    return deltas.select("line", "station", "date", "slot", "entries", "exits", "route_pos")


def route_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed station name and position of every route file."""
    return _entries(spark, data_dir)


def route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single (last) route position of every listed station."""
    return R.route_positions(_entries(spark, data_dir))


def route_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed more than once in a route file, with all their positions."""
    return R.route_repeated_names(_entries(spark, data_dir))


def order_line_slots_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the route-ordered line slot table per line, sorted by date, slot and route position."""
    out = work_dir(spark, "ordered_line_slots")
    write_line_slot_table(ordered_line_slots(spark, data_dir), out, sort_by=("date", "slot", "route_pos"))
    return read_line_slot_table(spark, out, ordered=True)


def off_route_line_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot rows of routed lines whose station is missing from the line's route."""
    files = route_files(spark, data_dir)
    return R.off_route_rows(line_slots(spark, data_dir), R.route_positions(R.route_entries(files)),
                            R.routed_lines(files))


def unrouted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carrying traffic that have no route file."""
    rows = C.reading_line_rows(C.typed_readings(readings(spark, data_dir)))
    return R.unrouted_lines(rows, R.routed_lines(route_files(spark, data_dir)))


def route_order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each routed slot row, by date, slot and route position."""
    return R.route_order_positions(materialize(ordered_line_slots(spark, data_dir)))


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed line: listed names, those with readings, and served stations not listed."""
    files = route_files(spark, data_dir)
    rows = C.reading_line_rows(C.typed_readings(readings(spark, data_dir)))
    return R.route_coverage(rows, R.route_entries(files), R.routed_lines(files))


# Reference SQL (DuckDB) over the tables as views named after them.

ROUTES_CTE = r"""route_lines AS (
  SELECT regexp_extract(file_name, '^(.*)-sorted\.txt$', 1) AS line, body
  FROM route_files WHERE suffix(file_name, '-sorted.txt')
),
route_split AS (
  SELECT line, unnest(string_split(body, chr(10))) AS name,
         unnest(generate_series(0, len(string_split(body, chr(10))) - 1)) AS pos
  FROM route_lines
),
entries AS (
  SELECT line, CAST(pos AS INTEGER) AS route_pos, regexp_replace(name, '\r$', '') AS station
  FROM route_split WHERE regexp_replace(name, '\r$', '') <> ''
),
positions AS (
  SELECT line, station, max(route_pos) AS route_pos FROM entries GROUP BY line, station
)"""

ORDERED_CTE = LINE_SLOTS_CTE + ",\n" + ROUTES_CTE + """,
ordered AS (
  SELECT c.line, c.station, c."date", c.slot, c.entries, c.exits, p.route_pos
  FROM clean c JOIN positions p ON c.line = p.line AND c.station = p.station
)"""

ROUTE_ENTRIES_SQL = "WITH " + ROUTES_CTE + """
SELECT line, route_pos, station FROM entries"""

ROUTE_POSITIONS_SQL = "WITH " + ROUTES_CTE + """
SELECT line, station, route_pos FROM positions"""

ROUTE_REPEATED_NAMES_SQL = "WITH " + ROUTES_CTE + """
SELECT line, station, CAST(count(*) AS INTEGER) AS occurrences, list_sort(list(route_pos)) AS positions
FROM entries GROUP BY line, station HAVING count(*) >= 2"""

ORDER_LINE_SLOTS_BY_ROUTE_SQL = "WITH " + ORDERED_CTE + """
SELECT line, station, "date", slot, entries, exits, route_pos FROM ordered"""

OFF_ROUTE_LINE_SLOTS_SQL = "WITH " + LINE_SLOTS_CTE + ",\n" + ROUTES_CTE + """
SELECT c.line, c.station, c."date", c.slot, c.entries, c.exits
FROM clean c
WHERE c.line IN (SELECT line FROM route_lines)
  AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.line = c.line AND p.station = c.station)"""

UNROUTED_LINES_SQL = "WITH " + LINE_SLOTS_CTE + ",\n" + ROUTES_CTE + """
SELECT line, count(DISTINCT station) AS stations, count(*) AS readings
FROM line_rows WHERE line NOT IN (SELECT line FROM route_lines)
GROUP BY line"""

ROUTE_ORDER_POSITIONS_SQL = "WITH " + ORDERED_CTE + """
SELECT line, station, "date", slot, route_pos,
       row_number() OVER (PARTITION BY line ORDER BY "date", slot, route_pos) AS seq
FROM ordered"""

ROUTE_COVERAGE_SQL = "WITH " + LINE_SLOTS_CTE + ",\n" + ROUTES_CTE + """,
served AS (SELECT DISTINCT line, station FROM line_rows),
names AS (SELECT DISTINCT line, station FROM entries)
SELECT l.line,
       (SELECT count(*) FROM names n WHERE n.line = l.line) AS route_names,
       (SELECT count(*) FROM names n JOIN served s USING (line, station) WHERE n.line = l.line) AS matched,
       (SELECT count(*) FROM served s WHERE s.line = l.line
          AND NOT EXISTS (SELECT 1 FROM names n WHERE n.line = s.line AND n.station = s.station)) AS unlisted
FROM (SELECT DISTINCT line FROM route_lines) l"""
