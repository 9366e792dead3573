"""Jobs that clean raw readings into line slot tables, and reports over them.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; the reference
SQL beside each states its result over the same tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import cleaning as C
from railboard.operators import quality as Q
from railboard.plans.tables import readings
from railboard.session import materialize, work_dir
from railboard.sinks.line_tables import read_line_slot_table, write_line_slot_table


def _line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reading_line_rows(C.typed_readings(readings(spark, data_dir)))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.slot_totals(_line_rows(spark, data_dir))


def line_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded slot deltas per line, station, date and slot (not stored)."""
    return C.station_deltas(_totals(spark, data_dir))


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted readings with their calendar date, hour and slot of the day."""
    return C.typed_readings(readings(spark, data_dir))


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that cannot be counted, with the first reason each fails."""
    return C.readings_quarantine(readings(spark, data_dir))


def reading_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted readings unpivoted to one row per line served, full counters to each."""
    return _line_rows(spark, data_dir)


def reading_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per station as its readings state them, and the readings behind each."""
    return C.reading_line_counts(C.typed_readings(readings(spark, data_dir)))


def slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed cumulative counters per line, station, date and slot."""
    return _totals(spark, data_dir)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line code present in the counted readings."""
    return C.distinct_lines(_line_rows(spark, data_dir))


def stations_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of distinct stations per line."""
    return C.stations_per_line(_line_rows(spark, data_dir))


def signed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, unfolded change of each station's totals since its previous slot."""
    return C.signed_deltas(_totals(spark, data_dir))


def positional_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deltas against the row one station-count earlier in each line's time order."""
    return C.positional_deltas(materialize(_totals(spark, data_dir)))


def clean_readings_to_line_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw readings into the line slot table, store it partitioned by line, and read it back."""
    out = work_dir(spark, "line_slots")
    write_line_slot_table(line_slots(spark, data_dir), out)
    return read_line_slot_table(spark, out)


def line_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of each line's station-by-slot grid."""
    return C.line_slot_gaps(materialize(_totals(spark, data_dir)))


def row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based row labels of each line's slot rows, by station, date and slot."""
    return C.row_labels(materialize(line_slots(spark, data_dir)))


def time_order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based time-order position of each line's slot rows."""
    return C.time_order_positions(materialize(line_slots(spark, data_dir)))


def line_station_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per line, station and day."""
    return C.station_daily_traffic(line_slots(spark, data_dir))


def line_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per line and day."""
    return C.line_daily_traffic(line_slots(spark, data_dir))


def busiest_stations_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three stations by entries per line, date and slot."""
    return C.busiest_stations(line_slots(spark, data_dir), top=3)


def slot_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average entries and exits per line and slot of the day."""
    return C.slot_of_day_profile(line_slots(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings delivered more than once, with their copies."""
    return Q.duplicate_readings(readings(spark, data_dir))


def device_counter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose cumulative counters run backwards or jump."""
    return Q.device_counter_faults(readings(spark, data_dir))


def approx_stations_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct stations per line."""
    return Q.approx_stations_per_line(_line_rows(spark, data_dir))


def approx_devices_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct devices per station."""
    return Q.approx_devices_per_station(C.typed_readings(readings(spark, data_dir)))


# Reference SQL (DuckDB) over the tables as views named after them.

_CHECKED = """checked AS (
  SELECT *,
    CASE
      WHEN station IS NULL OR line_names IS NULL OR "date" IS NULL OR "time" IS NULL
           OR entries IS NULL OR exits IS NULL THEN 'missing_field'
      WHEN line_names = '' THEN 'empty_line_names'
      WHEN NOT regexp_full_match("date", '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           OR try_strptime("date", '%m/%d/%Y') IS NULL THEN 'bad_date'
      WHEN NOT regexp_full_match(split_part("time", ':', 1), '[0-9]{1,2}')
           OR TRY_CAST(split_part("time", ':', 1) AS INTEGER) > 23 THEN 'bad_time'
    END AS reason
  FROM turnstile_readings
)"""

_COUNTED = _CHECKED + """,
counted AS (
  SELECT control_area, unit, scp, station, line_names, division, description,
         CAST(try_strptime("date", '%m/%d/%Y') AS DATE) AS "date",
         TRY_CAST(split_part("time", ':', 1) AS INTEGER) AS hour,
         TRY_CAST(split_part("time", ':', 1) AS INTEGER) // 4 AS slot,
         entries, exits, "time"
  FROM checked WHERE reason IS NULL
)"""

_LINE_ROWS = _COUNTED + """,
line_rows AS (
  SELECT control_area, unit, scp, station,
         unnest(list_distinct(string_split(line_names, ''))) AS line,
         "date", slot, entries, exits
  FROM counted
)"""

_TOTALS = _LINE_ROWS + """,
totals AS (
  SELECT line, station, "date", slot,
         CAST(sum(entries) AS BIGINT) AS total_entries,
         CAST(sum(exits) AS BIGINT) AS total_exits,
         count(*) AS readings
  FROM line_rows GROUP BY line, station, "date", slot
)"""

LINE_SLOTS_CTE = _TOTALS + """,
clean AS (
  SELECT line, station, "date", slot,
         CAST(coalesce(abs(total_entries - lag(total_entries) OVER w) % 40000, 0) AS BIGINT) AS entries,
         CAST(coalesce(abs(total_exits - lag(total_exits) OVER w) % 40000, 0) AS BIGINT) AS exits
  FROM totals
  WINDOW w AS (PARTITION BY line, station ORDER BY "date", slot)
)"""

TYPED_READINGS_SQL = "WITH " + _COUNTED + """
SELECT control_area, unit, scp, station, line_names, division, description, "date", hour, slot, entries, exits
FROM counted"""

READINGS_QUARANTINE_SQL = "WITH " + _CHECKED + """
SELECT control_area, unit, scp, station, line_names, division, "date", "time", description, entries, exits, reason
FROM checked WHERE reason IS NOT NULL"""

READING_LINE_ROWS_SQL = "WITH " + _LINE_ROWS + """
SELECT control_area, unit, scp, station, line, "date", slot, entries, exits FROM line_rows"""

READING_LINE_COUNTS_SQL = "WITH " + _COUNTED + """
SELECT station, line_names, CAST(length(line_names) AS INTEGER) AS n_lines, count(*) AS readings
FROM counted GROUP BY station, line_names"""

SLOT_TOTALS_SQL = "WITH " + _TOTALS + """
SELECT line, station, "date", slot, total_entries, total_exits, readings FROM totals"""

DISTINCT_LINES_SQL = "WITH " + _LINE_ROWS + """
SELECT DISTINCT line FROM line_rows"""

STATIONS_PER_LINE_SQL = "WITH " + _LINE_ROWS + """
SELECT line, count(DISTINCT station) AS stations FROM line_rows GROUP BY line"""

SIGNED_DELTAS_SQL = "WITH " + _TOTALS + """
SELECT line, station, "date", slot,
       total_entries - lag(total_entries) OVER w AS entries,
       total_exits - lag(total_exits) OVER w AS exits
FROM totals WINDOW w AS (PARTITION BY line, station ORDER BY "date", slot)"""

POSITIONAL_DELTAS_SQL = "WITH " + _TOTALS + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY "date", slot, station) AS rn,
         count(DISTINCT station) OVER (PARTITION BY line) AS n
  FROM totals
)
SELECT a.line, a.station, a."date", a.slot,
       CAST(coalesce(abs(a.total_entries - b.total_entries) % 40000, 0) AS BIGINT) AS entries,
       CAST(coalesce(abs(a.total_exits - b.total_exits) % 40000, 0) AS BIGINT) AS exits
FROM numbered a LEFT JOIN numbered b ON a.line = b.line AND b.rn = a.rn - a.n"""

CLEAN_READINGS_TO_LINE_SLOTS_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, station, "date", slot, entries, exits FROM clean"""

LINE_SLOT_GAPS_SQL = "WITH " + _TOTALS + """,
stations AS (SELECT DISTINCT line, station FROM totals),
slots AS (SELECT DISTINCT line, "date", slot FROM totals)
SELECT s.line, s.station, t."date", t.slot
FROM stations s JOIN slots t ON s.line = t.line
ANTI JOIN totals x ON x.line = s.line AND x.station = s.station AND x."date" = t."date" AND x.slot = t.slot"""

ROW_LABELS_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, station, "date", slot,
       row_number() OVER (PARTITION BY line ORDER BY station, "date", slot) - 1 AS row_label
FROM clean"""

TIME_ORDER_POSITIONS_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, station, "date", slot,
       row_number() OVER (PARTITION BY line ORDER BY "date", slot, station) AS seq, entries, exits
FROM clean"""

LINE_STATION_DAILY_TRAFFIC_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, station, "date", CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       count(*) AS slots
FROM clean GROUP BY line, station, "date\""""

LINE_DAILY_TRAFFIC_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, "date", CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       count(DISTINCT station) AS stations
FROM clean GROUP BY line, "date\""""

BUSIEST_STATIONS_PER_SLOT_SQL = "WITH " + LINE_SLOTS_CTE + """,
ranked AS (
  SELECT line, "date", slot, station, entries,
         row_number() OVER (PARTITION BY line, "date", slot ORDER BY entries DESC, station) AS rank
  FROM clean
)
SELECT line, "date", slot, CAST(rank AS INTEGER) AS rank, station, entries FROM ranked WHERE rank <= 3"""

SLOT_OF_DAY_PROFILE_SQL = "WITH " + LINE_SLOTS_CTE + """
SELECT line, slot, count(DISTINCT "date") AS days, avg(entries) AS avg_entries, avg(exits) AS avg_exits
FROM clean GROUP BY line, slot"""

DUPLICATE_READINGS_SQL = """
SELECT control_area, unit, scp, station, line_names, division, "date", "time", description, entries, exits,
       count(*) AS copies
FROM turnstile_readings
GROUP BY ALL HAVING count(*) >= 2"""

DEVICE_COUNTER_FAULTS_SQL = "WITH " + _COUNTED + """,
timed AS (
  SELECT control_area, unit, scp, "date",
         hour * 3600 + coalesce(TRY_CAST(split_part("time", ':', 2) AS INTEGER), 0) * 60
           + coalesce(TRY_CAST(split_part("time", ':', 3) AS INTEGER), 0) AS secs,
         max(entries) AS entries, count(*) AS n
  FROM counted GROUP BY ALL
),
steps AS (
  SELECT *, entries - lag(entries) OVER (PARTITION BY control_area, unit, scp ORDER BY "date", secs) AS step
  FROM timed
)
SELECT control_area, unit, scp, CAST(sum(n) AS BIGINT) AS readings,
       count(*) FILTER (WHERE step < 0) AS backwards,
       count(*) FILTER (WHERE step >= 40000) AS jumps
FROM steps GROUP BY control_area, unit, scp"""
