"""Jobs that price adverts in batch from the route-ordered slot rows, and reports on the prices.

Also the publishing side: gathering each line's slot into one ordered
snapshot and encoding it as a message on the line's topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import cleaning as C
from railboard.operators import messages as M
from railboard.operators import pricing as P
from railboard.operators import routes as R
from railboard.plans.routes import ORDERED_CTE, ordered_line_slots
from railboard.plans.tables import line_slots, message_log, readings, route_files
from railboard.session import materialize, work_dir
from railboard.sinks.message_log import append_messages, read_published


def slot_prices_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-coach and billboard prices of every routed station in every line and slot."""
    return P.slot_prices(ordered_line_slots(spark, data_dir))


def batch_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routed line's prices in its most recent slot."""
    return P.latest_slot_prices(materialize(slot_prices_batch(spark, data_dir)))


def station_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and station, the spread of its batch prices over the whole period."""
    return P.station_price_summary(slot_prices_batch(spark, data_dir))


def price_change_between_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each station's in-coach price since its previous slot on the line."""
    return P.price_changes(slot_prices_batch(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each line's in-coach prices."""
    return P.price_quantiles(slot_prices_batch(spark, data_dir))


def top_priced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stations with the highest billboard price per line, date and slot."""
    return P.top_priced_stations(slot_prices_batch(spark, data_dir), top=3)


def line_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day, how many station-slots were priced and their mean prices."""
    return P.line_daily_prices(slot_prices_batch(spark, data_dir))


def slot_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One route-ordered station snapshot per line, date and slot."""
    return M.slot_message_groups(ordered_line_slots(spark, data_dir))


def slot_messages_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded messages (topic, key, value) of every routed line's slots (not stored)."""
    return M.encode_slot_messages(slot_message_groups(spark, data_dir))


def publish_slot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one message per routed line and slot to a message log, and read back what was sent.

    Snapshot rows that cannot be encoded (a NULL measure, or a comma or line
    break in the station name) are left out of their message and stored beside
    the log, in ``unpublished``.
    """
    base = work_dir(spark, "publish")
    groups = materialize(slot_message_groups(spark, data_dir))
    M.unpublishable_rows(groups).write.parquet(f"{base}/unpublished")
    append_messages(M.encode_slot_messages(groups), f"{base}/log")
    return read_published(spark, f"{base}/log")


def publish_chosen_lines(spark: SparkSession, data_dir: str,
                         lines: tuple[str, ...] = ("D", "F", "M", "Q", "R", "W")) -> DataFrame:
    """Publish the slots of some lines, in station-name order where a line has no route, and read back what was sent.

    Rows that cannot be encoded are stored beside the log, in ``unpublished``;
    a slot with no other rows has no message.
    """
    base = work_dir(spark, "publish-lines")
    files = route_files(spark, data_dir)
    rows = C.select_lines(C.reading_line_rows(C.typed_readings(readings(spark, data_dir))), list(lines))
    slots = materialize(C.station_deltas(C.slot_totals(rows)))
    ordered = R.order_by_route(slots, R.route_positions(R.route_entries(files)), "alphabetical", R.routed_lines(files))
    groups = materialize(M.slot_message_groups(ordered))
    M.unpublishable_rows(groups).write.parquet(f"{base}/unpublished")
    append_messages(M.encode_slot_messages(groups).where("octet_length(value) > 0"), f"{base}/log")
    return read_published(spark, f"{base}/log")


def republish_corrected_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish again only those slots that the message log lacks or holds with outdated numbers, and list them.

    They go to a new part of the log, which continues the offsets of the stored one.
    """
    log = message_log(spark, data_dir)
    outdated = materialize(M.outdated_messages(slot_messages_to_publish(spark, data_dir), log))
    append_messages(outdated.drop("reason"), f"{work_dir(spark, 'republish')}/log", skip_published=False, after=log)
    return outdated


def unpublished_slot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored line tables, and list the rows that no message can carry, stored beside the log."""
    base = work_dir(spark, "publish-tables")
    messages, aside = M.table_messages(line_slots(spark, data_dir))
    append_messages(materialize(messages), f"{base}/log", skip_published=False)
    aside.write.parquet(f"{base}/unpublished")
    return spark.read.schema(aside.schema).parquet(f"{base}/unpublished").select(
        "table_id", "row_no", "line", "station", "date", "slot", "entries", "exits", "reason")


# Reference SQL (DuckDB) over the tables as views named after them.
# Spark rounds the decimal text of a double half up; DuckDB matches it when the
# value is rounded as a decimal parsed from its text.

def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE)"


PRICES_CTE = ORDERED_CTE + """,
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY line, "date", slot ORDER BY route_pos) AS INTEGER) AS id
  FROM ordered
),
sums AS (
  SELECT line, "date", slot, id, station,
         CAST(entries AS DOUBLE) AS e, CAST(exits AS DOUBLE) AS x,
         sum(CAST(entries AS DOUBLE)) OVER w AS se, sum(CAST(exits AS DOUBLE)) OVER w AS sx
  FROM numbered
  WINDOW w AS (PARTITION BY line, "date", slot ORDER BY id RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
prices AS (
  SELECT line, "date", slot, id, station, e AS entries, x AS exits,
         """ + _round2("e * e / nullif(se, 0)") + """ AS price1,
         """ + _round2("e * e / nullif(se, 0) + (x * x / nullif(sx, 0)) / 2") + """ AS price2
  FROM sums
)"""

SLOT_PRICES_BATCH_SQL = "WITH " + PRICES_CTE + """
SELECT line, "date", slot, id, station, entries, exits, price1, price2 FROM prices"""

BATCH_LATEST_PRICES_SQL = "WITH " + PRICES_CTE + """,
newest AS (SELECT line, max("date" * 10 + slot) AS k FROM (
  SELECT line, (CAST("date" AS DATE) - DATE '1970-01-01') AS "date", slot FROM prices) GROUP BY line)
SELECT p.line, p."date", p.slot, p.id, p.station, p.entries, p.exits, p.price1, p.price2
FROM prices p JOIN newest n
  ON p.line = n.line AND (CAST(p."date" AS DATE) - DATE '1970-01-01') * 10 + p.slot = n.k"""

STATION_PRICE_SUMMARY_SQL = "WITH " + PRICES_CTE + """
SELECT line, station, count(*) AS slots, count(price1) AS priced, min(price1) AS min_price1,
       max(price1) AS max_price1, avg(price1) AS avg_price1, avg(price2) AS avg_price2
FROM prices GROUP BY line, station"""

PRICE_CHANGE_BETWEEN_SLOTS_SQL = "WITH " + PRICES_CTE + """
SELECT line, station, "date", slot, price1, lag(price1) OVER w AS prev_price1,
       price1 - lag(price1) OVER w AS change
FROM prices WINDOW w AS (PARTITION BY line, station ORDER BY "date", slot)"""

TOP_PRICED_STATIONS_SQL = "WITH " + PRICES_CTE + """,
ranked AS (
  SELECT line, "date", slot, station, price1, price2,
         row_number() OVER (PARTITION BY line, "date", slot ORDER BY price2 DESC, station) AS rank
  FROM prices WHERE price2 IS NOT NULL
)
SELECT line, "date", slot, CAST(rank AS INTEGER) AS rank, station, price1, price2 FROM ranked WHERE rank <= 3"""

LINE_DAILY_PRICES_SQL = "WITH " + PRICES_CTE + """
SELECT line, "date", count(*) AS station_slots, count(price1) AS priced, avg(price1) AS avg_price1,
       avg(price2) AS avg_price2, max(price2) AS max_price2
FROM prices GROUP BY line, "date"
"""

SLOT_MESSAGE_GROUPS_SQL = "WITH " + ORDERED_CTE + """
SELECT line, "date", slot,
       list({'route_pos': route_pos, 'station': station, 'entries': entries, 'exits': exits}
            ORDER BY route_pos) AS stations
FROM ordered GROUP BY line, "date", slot"""

PUBLISH_SLOT_MESSAGES_SQL = "WITH " + ORDERED_CTE + """
SELECT line || 'Line' AS topic,
       encode(strftime("date" + slot * 4 * INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S')) AS key,
       encode(string_agg(station || ',' || CAST(entries AS VARCHAR) || '.0,' || CAST(exits AS VARCHAR) || '.0'
                         || chr(10), '' ORDER BY route_pos)) AS value
FROM ordered GROUP BY line, "date", slot"""

PUBLISH_CHOSEN_LINES_SQL = "WITH " + ORDERED_CTE + """,
chosen AS (
  SELECT line, station, "date", slot, entries, exits, route_pos FROM ordered
  UNION ALL
  SELECT line, station, "date", slot, entries, exits, 0 FROM clean WHERE line NOT IN (SELECT line FROM route_lines)
)
SELECT line || 'Line' AS topic,
       encode(strftime("date" + slot * 4 * INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S')) AS key,
       encode(string_agg(station || ',' || CAST(entries AS VARCHAR) || '.0,' || CAST(exits AS VARCHAR) || '.0'
                         || chr(10), '' ORDER BY route_pos, station)) AS value
FROM chosen
WHERE line IN ('D', 'F', 'M', 'Q', 'R', 'W') AND NOT regexp_matches(station, '[,\\r\\n]')
GROUP BY line, "date", slot"""


REPUBLISH_CORRECTED_SLOTS_SQL = "WITH current AS (" + PUBLISH_SLOT_MESSAGES_SQL + """),
logged AS (
  SELECT topic, key, value, true AS found FROM slot_messages WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT c.topic, c.key, c.value, CASE WHEN l.found IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM current c LEFT JOIN logged l USING (topic, key)
WHERE l.found IS NULL OR l.value IS NULL OR l.value <> c.value"""

UNPUBLISHED_SLOT_ROWS_SQL = """
SELECT table_id, row_no, line, station, "date", slot, entries, exits,
       CASE WHEN station IS NULL OR entries IS NULL OR exits IS NULL THEN 'missing_value' ELSE 'bad_name' END AS reason
FROM line_slots
WHERE station IS NULL OR entries IS NULL OR exits IS NULL OR regexp_matches(station, '[,\\r\\n]')"""
