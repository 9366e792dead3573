"""Jobs over the message log: decoding, pricing, the board and log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import messages as M
from railboard.operators import pricing as P
from railboard.plans.tables import message_log


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_messages(message_log(spark, data_dir))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid station records of every distinct message, numbered, with double measures."""
    return M.decoded_record_rows(_messages(spark, data_dir))


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a comma that do not decode, with their text and reason."""
    return M.record_reject_rows(_messages(spark, data_dir))


def neighbourhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits of each record summed with its neighbours within two ids."""
    return M.neighbourhood_sum_rows(_messages(spark, data_dir))


def priced_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message with the array of its priced records."""
    return M.priced_messages(_messages(spark, data_dir))


def price_slot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-coach and billboard prices of every valid record of every distinct message."""
    return M.price_rows(priced_log(spark, data_dir))


def scaled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded prices with every term scaled by ten."""
    return M.scaled_price_rows(_messages(spark, data_dir))


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the prices of its newest message with a valid record."""
    return M.latest_board(priced_log(spark, data_dir))


def price_board_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board as a numbered list per line."""
    return M.board_listing(latest_price_board(spark, data_dir))


def station_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and station, the streamed in-coach prices and the latest one."""
    priced = priced_log(spark, data_dir)
    rows = M.explode_records(priced, "priced", "topic", "partition", "offset", "timestamp")
    return P.station_price_trend(rows)


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: deliveries, messages, redeliveries, keyless, empty, valid and rejected records."""
    return M.topic_message_counts(message_log(spark, data_dir))


def message_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how long after its slot closed each keyed message was published.

    Only the key and publish time are needed, so redeliveries are removed on
    those columns and payloads never enter the shuffle.
    """
    log = message_log(spark, data_dir).select("topic", "partition", "offset", "key", "timestamp")
    return M.publish_lag(log.distinct())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return M.offset_gaps(message_log(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages held more than once by the log."""
    return M.redelivered_messages(message_log(spark, data_dir))


# Reference SQL (DuckDB) over the tables as views named after them.

def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE)"


RECORDS_CTE = r"""msgs AS (
  SELECT * FROM slot_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
split AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         unnest(string_split(decode(value), chr(10))) AS record,
         unnest(generate_series(1, len(string_split(decode(value), chr(10))))) AS id
  FROM msgs WHERE value IS NOT NULL
),
fields AS (
  SELECT *, string_split(record, ',') AS f FROM split WHERE contains(record, ',')
),
records AS (
  SELECT topic, "partition", "offset", "timestamp", key, CAST(id AS INTEGER) AS id, record,
         f[1] AS station, TRY_CAST(f[2] AS DOUBLE) AS entries, TRY_CAST(f[3] AS DOUBLE) AS exits,
         len(f) AS nf
  FROM fields
),
valid AS (
  SELECT * FROM records WHERE nf >= 3 AND entries IS NOT NULL AND exits IS NOT NULL
),
sums AS (
  SELECT *, sum(entries) OVER w AS se, sum(exits) OVER w AS sx
  FROM valid
  WINDOW w AS (PARTITION BY topic, "partition", "offset" ORDER BY id RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
priced AS (
  SELECT *, """ + _round2("entries * entries / nullif(se, 0)") + r""" AS price1,
         """ + _round2("entries * entries / nullif(se, 0) + (exits * exits / nullif(sx, 0)) / 2") + r""" AS price2
  FROM sums
)"""

DECODED_RECORDS_SQL = "WITH " + RECORDS_CTE + r"""
SELECT topic, "partition", "offset", id, station, entries, exits,
       CASE WHEN regexp_full_match(decode(key), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(decode(key), '%Y-%m-%d %H:%M:%S') END AS slot_start
FROM valid"""

RECORD_REJECTS_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", id, record,
       CASE WHEN nf < 3 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM records WHERE NOT (nf >= 3 AND entries IS NOT NULL AND exits IS NOT NULL)"""

NEIGHBOURHOOD_SUMS_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", id, se AS sum_entries, sx AS sum_exits FROM sums"""

PRICE_SLOT_MESSAGES_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", id, station, entries, exits, price1, price2 FROM priced"""

SCALED_PRICES_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", id, station,
       ((10 * entries) * entries) / nullif(se, 0) AS price1,
       ((10 * entries) * entries) / nullif(se, 0) + (((10 * exits) * exits) / nullif(sx, 0)) / 2 AS price2
FROM sums"""

_BOARD_CTE = RECORDS_CTE + """,
newest AS (
  SELECT topic, "partition", "offset" FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM valid)
  QUALIFY row_number() OVER (PARTITION BY topic ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
board AS (
  SELECT CASE WHEN suffix(p.topic, 'Line') THEN regexp_extract(p.topic, '^(.*)Line$', 1) ELSE p.topic END AS line,
         p.topic, p."partition", p."offset", p.id, p.station,
         p.entries, p.exits, p.price1, p.price2
  FROM priced p JOIN newest n USING (topic, "partition", "offset")
)"""

LATEST_PRICE_BOARD_SQL = "WITH " + _BOARD_CTE + """
SELECT * FROM board"""

PRICE_BOARD_LISTING_SQL = "WITH " + _BOARD_CTE + """
SELECT line, CAST(row_number() OVER (PARTITION BY line ORDER BY id) AS INTEGER) AS n, station, price1, price2,
       entries, exits
FROM board"""

STATION_PRICE_TREND_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, station, count(*) AS records, count(price1) AS priced, avg(price1) AS avg_price1,
       max(price1) AS max_price1,
       arg_max_null(price1, ("timestamp", "partition", "offset", id)) AS last_price1
FROM priced GROUP BY topic, station"""

TOPIC_MESSAGE_COUNTS_SQL = "WITH " + RECORDS_CTE + """,
per_topic AS (
  SELECT topic, count(*) AS deliveries, count(DISTINCT ("partition", "offset")) AS messages
  FROM slot_messages GROUP BY topic
),
per_msg AS (
  SELECT topic, count(*) FILTER (WHERE key IS NULL) AS keyless,
         count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty
  FROM msgs GROUP BY topic
),
per_rec AS (
  SELECT topic, count(*) FILTER (WHERE nf >= 3 AND entries IS NOT NULL AND exits IS NOT NULL) AS valid_records,
         count(*) FILTER (WHERE NOT (nf >= 3 AND entries IS NOT NULL AND exits IS NOT NULL)) AS rejected_records
  FROM records GROUP BY topic
)
SELECT t.topic, t.deliveries, t.messages, t.deliveries - t.messages AS redelivered, m.keyless, m.empty,
       coalesce(r.valid_records, 0) AS valid_records, coalesce(r.rejected_records, 0) AS rejected_records
FROM per_topic t JOIN per_msg m USING (topic) LEFT JOIN per_rec r USING (topic)"""

MESSAGE_PUBLISH_LAG_SQL = r"""WITH msgs AS (
  SELECT * FROM slot_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
keyed AS (
  SELECT topic,
         (epoch_us("timestamp") - epoch_us(CAST(try_strptime(decode(key), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           + INTERVAL 4 HOUR)) / 1e6 AS lag
  FROM msgs
  WHERE key IS NOT NULL
    AND regexp_full_match(decode(key), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(decode(key), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT topic, count(*) AS keyed_messages, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
       count(*) FILTER (WHERE lag > 3600) AS late
FROM keyed GROUP BY topic"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM slot_messages GROUP BY topic, "partition\""""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM slot_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""
