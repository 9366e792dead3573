"""Jobs on traffic differenced per turnstile, with DuckDB reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import devices as D
from railboard.operators import forecast
from railboard.plans.cleaning import LINE_SLOTS_CTE
from railboard.plans.tables import readings, station_aliases
from railboard.session import materialize


def device_slot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per line, station and slot that a missing or extra device does not distort."""
    return D.device_slot_deltas(D.device_deltas(readings(spark, data_dir)))


def complex_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per station complex and day, over all spellings and stations of the complex."""
    return D.complex_daily_ridership(D.device_deltas(readings(spark, data_dir)), station_aliases(spark, data_dir))


def station_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per station slot forecast for the coming week, and for the last known week to judge the forecast by."""
    return forecast.station_traffic_forecast(materialize(device_slot_deltas(spark, data_dir)))


# Reference SQL (DuckDB) over the tables as views named after them.

_DELTAS = LINE_SLOTS_CTE + """,
kept AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (
    PARTITION BY control_area, unit, scp, "date", slot
    ORDER BY hour DESC, CASE WHEN contains("time", ':') THEN substr("time", instr("time", ':') + 1) ELSE '' END DESC,
             entries DESC, exits DESC, station DESC, line_names DESC) = 1
),
deltas AS (
  SELECT control_area, unit, scp, station, line_names, "date", slot,
         coalesce(abs(entries - lag(entries) OVER w) % 40000, 0) AS entries,
         coalesce(abs(exits - lag(exits) OVER w) % 40000, 0) AS exits
  FROM kept WINDOW w AS (PARTITION BY control_area, unit, scp ORDER BY "date", slot)
)"""

DEVICE_SLOT_DELTAS_SQL = "WITH " + _DELTAS + """,
on_lines AS (SELECT unnest(list_distinct(string_split(line_names, ''))) AS line, * FROM deltas)
SELECT line, station, "date", slot, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       count(*) AS devices
FROM on_lines GROUP BY line, station, "date", slot"""

COMPLEX_DAILY_RIDERSHIP_SQL = "WITH " + _DELTAS + """
SELECT coalesce(a.complex, d.station) AS complex, d."date", CAST(sum(d.entries) AS BIGINT) AS entries,
       CAST(sum(d.exits) AS BIGINT) AS exits, count(DISTINCT (d.control_area, d.unit, d.scp)) AS devices
FROM deltas d LEFT JOIN station_aliases a ON a.alias = d.station
GROUP BY 1, 2"""


STATION_TRAFFIC_FORECAST_SQL = "WITH " + _DELTAS + """,
slots AS (
  SELECT line, station, "date", slot, CAST(sum(entries) AS BIGINT) AS entries
  FROM (SELECT unnest(list_distinct(string_split(line_names, ''))) AS line, * FROM deltas)
  GROUP BY line, station, "date", slot
),
last AS (SELECT max("date") AS day FROM slots),
history AS (
  SELECT 'ahead' AS run, * FROM slots
  UNION ALL SELECT 'test', slots.* FROM slots, last WHERE "date" < day - 6
),
levels AS (SELECT run, line, station, slot, median(entries) AS level FROM history GROUP BY ALL),
factors AS (
  SELECT run, line, dayofweek("date") AS weekday, median(floor(entries / level * 1000 + 0.5) / 1000) AS factor
  FROM history JOIN levels USING (run, line, station, slot) WHERE level > 0 GROUP BY ALL
),
wanted AS (
  SELECT line, station, slot, CAST(day + n AS DATE) AS "date", CASE WHEN n <= 0 THEN 'test' ELSE 'ahead' END AS run
  FROM (SELECT DISTINCT line, station, slot FROM slots), last, (SELECT CAST(unnest(range(-6, 8)) AS INTEGER) AS n)
)
SELECT w.line, station, w."date", slot, s.entries, coalesce(level * coalesce(factor, 1), 0) AS predicted
FROM wanted w LEFT JOIN slots s USING (line, station, slot, "date") LEFT JOIN levels USING (run, line, station, slot)
LEFT JOIN factors f ON f.run = w.run AND f.line = w.line AND f.weekday = dayofweek(w."date")"""
