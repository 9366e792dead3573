"""Operators over the message log of slot snapshots.

A message is named by (topic, partition, offset); the log may hold a message
more than once, as identical rows, and every operator counts it once. Each
message is one snapshot of one line: its valid records, numbered by their
place in the payload, are priced against their neighbours in the same message.

Pricing is done on the decoded record array of each message (see
:mod:`railboard.functions.prices`), so it needs no shuffle beyond removing
redeliveries, has no per-line or per-topic hot spot, and runs unchanged inside
a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.messages import (
    decode_records,
    encode_measure,
    parse_slot_key,
    rejected_records,
    valid_records,
)
from railboard.functions.prices import (
    NEIGHBOUR_RADIUS,
    PRICE_DIGITS,
    billboard_price,
    in_coach_price,
    neighbourhood_sums,
)
from railboard.functions.readings import SLOT_HOURS
from railboard.sources.messages import MESSAGE_KEY, line_of_topic, topic_of_line

# Ordering that makes one message of a topic newer than another.
NEWEST_FIRST_KEY = ["timestamp", "partition", "offset"]
# Seconds after its slot closed beyond which a message counts as late.
LATE_AFTER_SECONDS = 3600


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: redelivered copies, which are identical rows, are dropped.

    Copies are equal in every column, so a plain ``distinct`` names the same
    rows as de-duplicating on the message key, and runs as a hash aggregate
    with map-side combining.
    """
    return log.distinct()


def priced_records(valid: Column, radius: int = NEIGHBOUR_RADIUS, scale: float = 1,
                   digits: int | None = PRICE_DIGITS) -> Column:
    """``array<struct<id, station, entries, exits, sum_entries, sum_exits, price1, price2>>``."""
    return F.transform(
        neighbourhood_sums(valid, radius),
        lambda r: F.struct(
            r["id"].alias("id"),
            r["station"].alias("station"),
            r["entries"].alias("entries"),
            r["exits"].alias("exits"),
            r["sum_entries"].alias("sum_entries"),
            r["sum_exits"].alias("sum_exits"),
            in_coach_price(r["entries"], r["sum_entries"], scale, digits).alias("price1"),
            billboard_price(r["entries"], r["exits"], r["sum_entries"], r["sum_exits"], scale, digits)
            .alias("price2"),
        ),
    )


def decoded_messages(messages: DataFrame) -> DataFrame:
    """One row per message with ``records``, its decoded records (see ``decode_records``)."""
    return messages.select(*MESSAGE_KEY, "timestamp", "key", decode_records("value").alias("records"))


def priced_from_decoded(decoded: DataFrame, radius: int = NEIGHBOUR_RADIUS, scale: float = 1,
                        digits: int | None = PRICE_DIGITS) -> DataFrame:
    """Priced valid records of already decoded messages, in ``priced``."""
    valid = decoded.select(*MESSAGE_KEY, "timestamp", "key", valid_records("records").alias("_valid"))
    return valid.select(
        *MESSAGE_KEY, "timestamp", "key",
        priced_records(F.col("_valid"), radius, scale, digits).alias("priced"),
    )


def priced_messages(messages: DataFrame, radius: int = NEIGHBOUR_RADIUS, scale: float = 1,
                    digits: int | None = PRICE_DIGITS) -> DataFrame:
    """One row per message with ``priced``, the array of its priced valid records."""
    return priced_from_decoded(decoded_messages(messages), radius, scale, digits)


def explode_records(df: DataFrame, array_col: str | Column, *keep: str) -> DataFrame:
    """One row per element of a struct array column, its fields as columns, beside ``keep``.

    ``inline_outer`` plus a filter on ``id`` is used instead of ``inline``: for
    ``inline`` the optimizer infers a ``size(array) > 0`` filter and pushes it
    below the projection that builds the array, which would decode and price
    every message twice.
    """
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.inline_outer(c)).where(F.col("id").isNotNull())


def decoded_record_rows(messages: DataFrame) -> DataFrame:
    """One row per valid record: message, id, station, double measures, slot start of the key."""
    return (
        explode_records(
            messages.select(*MESSAGE_KEY, parse_slot_key("key").alias("slot_start"),
                            valid_records(decode_records("value")).alias("v")),
            "v", *MESSAGE_KEY, "slot_start")
        .select(*MESSAGE_KEY, "id", "station", "entries", "exits", "slot_start")
    )


def rejects_from_decoded(decoded: DataFrame) -> DataFrame:
    """Rejected records of already decoded messages, one row each."""
    return explode_records(decoded.select(*MESSAGE_KEY, rejected_records("records").alias("r")), "r", *MESSAGE_KEY)


def record_reject_rows(messages: DataFrame) -> DataFrame:
    """One row per record that has a comma but does not decode, with its text and reason."""
    return rejects_from_decoded(decoded_messages(messages))


def neighbourhood_sum_rows(messages: DataFrame, radius: int = NEIGHBOUR_RADIUS) -> DataFrame:
    """Per valid record, entries and exits summed over ids within ``radius`` in its message."""
    return (
        messages.select(*MESSAGE_KEY, valid_records(decode_records("value")).alias("_valid"))
        .select(*MESSAGE_KEY, neighbourhood_sums(F.col("_valid"), radius).alias("s"))
        .transform(lambda d: explode_records(d, "s", *MESSAGE_KEY))
        .select(*MESSAGE_KEY, "id", "sum_entries", "sum_exits")
    )


PRICE_COLUMNS = ["id", "station", "entries", "exits", "price1", "price2"]


def price_rows(priced: DataFrame) -> DataFrame:
    """Explode priced messages to one row per valid record and its two prices."""
    return explode_records(priced, "priced", *MESSAGE_KEY).select(*MESSAGE_KEY, *PRICE_COLUMNS)


def scaled_price_rows(messages: DataFrame) -> DataFrame:
    """Prices with each term scaled by ten and no rounding, per valid record."""
    return price_rows(priced_messages(messages, scale=10, digits=None)) \
        .select(*MESSAGE_KEY, "id", "station", "price1", "price2")


def latest_board(priced: DataFrame) -> DataFrame:
    """Per topic, the priced records of its newest message that has a valid record.

    Newest is greatest ``timestamp``, then ``partition``, then ``offset``. The
    choice is one ``max_by`` aggregate per topic, which aggregates partially on
    every partition first, so a topic that dominates the log does not land in
    one task.
    """
    has_valid = _count(F.col("priced")) > 0
    newest = (
        priced.groupBy("topic")
        .agg(F.max_by(F.struct("partition", "offset", "priced"),
                      F.struct(has_valid.alias("valid"), *NEWEST_FIRST_KEY)).alias("m"))
        .where(_count(F.col("m.priced")) > 0)
    )
    flat = newest.select(
        line_of_topic(F.col("topic")).alias("line"), "topic",
        F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("m.priced").alias("priced"),
    )
    return explode_records(flat, "priced", "line", "topic", "partition", "offset") \
        .select("line", "topic", "partition", "offset", *PRICE_COLUMNS)


def board_listing(board: DataFrame) -> DataFrame:
    """The board per line as a numbered list by id: station, both prices, entries, exits."""
    w = Window.partitionBy("line").orderBy("id")
    return board.select(
        "line", F.row_number().over(w).cast("int").alias("n"),
        "station", "price1", "price2", "entries", "exits",
    )


def _count(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def topic_message_counts(log: DataFrame) -> DataFrame:
    """Per topic: deliveries, distinct messages, redeliveries, keyless and empty messages,
    and valid and rejected records over distinct messages.

    Copies of a message are identical rows, so one hash aggregate over all
    columns yields each distinct message with its number of copies, from a
    single scan of the log.
    """
    per_message = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    decoded = per_message.select("topic", "copies", "key", "value", decode_records("value").alias("records"))
    stats = decoded.select(
        "topic", "copies",
        F.col("key").isNull().alias("keyless"),
        (F.col("value").isNull() | (F.length("value") == 0)).alias("empty"),
        _count(valid_records("records")).alias("valid"),
        _count(rejected_records("records")).alias("rejected"),
    )
    return stats.groupBy("topic").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if("keyless").alias("keyless"),
        F.count_if("empty").alias("empty"),
        F.sum("valid").cast("bigint").alias("valid_records"),
        F.sum("rejected").cast("bigint").alias("rejected_records"),
    )


def publish_lag(messages: DataFrame, slot_hours: int = SLOT_HOURS,
                late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic, seconds from slot close to publish time of its keyed messages."""
    start = parse_slot_key("key")
    close = F.timestamp_add("HOUR", F.lit(slot_hours), start)
    lag = (F.unix_micros("timestamp") - F.unix_micros(close)) / F.lit(1_000_000.0)
    keyed = messages.select("topic", lag.alias("lag")).where(F.col("lag").isNotNull())
    return keyed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("keyed_messages"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") > late_after).alias("late"),
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct offsets and missing ones between."""
    return (
        log.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("offset").alias("messages"),
        )
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
    )


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Messages the log holds more than once, with their number of copies."""
    return log.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def slot_message_groups(ordered: DataFrame) -> DataFrame:
    """One snapshot per (line, date, slot): its stations ascending by route position."""
    return ordered.groupBy("line", "date", "slot").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("route_pos").cast("int").alias("route_pos"),
            F.col("station").alias("station"),
            F.col("entries").cast("bigint").alias("entries"),
            F.col("exits").cast("bigint").alias("exits"),
        ))).alias("stations")
    )


def _publishable(r: Column) -> Column:
    return (r["entries"].isNotNull() & r["exits"].isNotNull() & r["station"].isNotNull()
            & ~r["station"].rlike("[,\r\n]"))


def unpublishable_rows(groups: DataFrame) -> DataFrame:
    """Snapshot rows that cannot be encoded: a NULL measure or a comma or line break in the name."""
    bad = groups.select("line", "date", "slot", F.filter("stations", lambda r: ~_publishable(r)).alias("bad"))
    return bad.select("line", "date", "slot", F.inline_outer("bad")).where(F.col("route_pos").isNotNull())


def encode_slot_messages(groups: DataFrame, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """One message per snapshot on the line's topic, keyed by the slot start.

    The value is ``station,entries,exits\\n`` per station in route order, with
    measures printed as doubles; rows that cannot be encoded are left out
    (see :func:`unpublishable_rows`).
    """
    body = F.array_join(
        F.transform(
            F.filter("stations", _publishable),
            lambda r: F.concat(r["station"], F.lit(","), encode_measure(r["entries"]), F.lit(","),
                               encode_measure(r["exits"]), F.lit("\n")),
        ),
        "",
    )
    key = F.format_string("%s %02d:00:00", F.date_format("date", "yyyy-MM-dd"), F.col("slot") * slot_hours)
    return groups.select(
        topic_of_line(F.col("line")).alias("topic"),
        F.encode(key, "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )


def outdated_messages(current: DataFrame, log: DataFrame) -> DataFrame:
    """The ``current(topic, key, value)`` messages that the log lacks or holds with another value, with the ``reason``.

    A slot's logged version is the message of its topic and key with the
    greatest timestamp, then partition, then offset. Only a hash of its value is
    aggregated and shuffled.
    """
    digest = F.coalesce(F.sha2("value", 256), F.lit("none"))
    newest = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.max(F.struct("timestamp", "partition", "offset", digest.alias("digest")))["digest"].alias("logged"))
    reason = F.when(F.col("logged").isNull(), "missing").when(F.col("logged") != F.sha2("value", 256), "changed")
    return current.join(newest, ["topic", "key"], "left").withColumn("reason", reason).where("reason is not null").select("topic", "key", "value", "reason")


def table_messages(rows: DataFrame, slot_hours: int = SLOT_HOURS) -> tuple[DataFrame, DataFrame]:
    """The messages of stored line tables, one per ``(table_id, date, slot)``, and the rows that none can carry.

    Records are in ``row_no`` order. A row set aside has a ``reason``:
    ``missing_value`` for a NULL station or measure, then ``bad_name`` for a comma
    or line break in the name.
    """
    missing = F.col("station").isNull() | F.col("entries").isNull() | F.col("exits").isNull()
    reason = F.when(missing, "missing_value").when(F.col("station").rlike("[,\r\n]"), "bad_name")
    marked = rows.withColumn("reason", reason)
    stations = F.array_sort(F.collect_list(F.struct("row_no", "station", "entries", "exits")))
    groups = marked.where("reason is null").groupBy("table_id", "line", "date", "slot").agg(stations.alias("stations"))
    return encode_slot_messages(groups, slot_hours), marked.where("reason is not null")
