"""Jobs that run the streaming side end to end over a folder of tables.

Each job works in a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``): its checkpoints, the price history, quarantine and
board it writes, and the message log it publishes. It returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.operators import messages as M
from railboard.plans.cleaning import SLOT_TOTALS_SQL
from railboard.plans.messages import LATEST_PRICE_BOARD_SQL, PRICE_SLOT_MESSAGES_SQL
from railboard.plans.prices import PRICES_CTE
from railboard.plans.routes import ordered_line_slots
from railboard.plans.tables import LOG_TABLE, READINGS_TABLE, stream_path
from railboard.session import materialize, work_dir
from railboard.sinks.documents import DocumentStore
from railboard.sinks.line_tables import read_line_slot_table, write_line_slot_table
from railboard.sinks.message_log import append_messages
from railboard.sources.messages import line_of_topic, read_log_stream
from railboard.streaming.documents import BOARD, HISTORY, start_document_stream
from railboard.streaming.prices import (
    BOUNDED_RUN_SECONDS,
    MICRO_BATCH_INTERVAL,
    PriceStores,
    board_of,
    read_history,
    run_bounded,
    run_batches,
    start_price_stream,
)
from railboard.streaming.readings import (
    current_slot_totals,
    read_readings_stream,
    slot_snapshots,
    start_slot_totals,
)

# Most of the log that one micro-batch of a replay takes; a replay of a longer log has several.
REPLAY_BATCH_BYTES = 16 << 30

HISTORY_COLUMNS = ["topic", "partition", "offset", "id", "station", "entries", "exits", "price1", "price2"]


def price_stores(base: str) -> PriceStores:
    return PriceStores(f"{base}/history", f"{base}/rejects", f"{base}/board")


def _log_stream(spark: SparkSession, data_dir: str, batch_bytes: int | None = REPLAY_BATCH_BYTES) -> DataFrame:
    return read_log_stream(spark, stream_path(data_dir, LOG_TABLE), max_bytes_per_trigger=batch_bytes)


def readings_to_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and routes to a stored ordered line table, a published log, and a streamed price history.

    The chain is the live system's: clean and order the readings, store the
    ordered table, append one message per line and slot to a message log,
    then price the log as a stream into the history. Rows that no message can
    carry are stored beside the log, in ``unpublished``.
    """
    base = work_dir(spark, "readings_to_price_history")
    ordered_dir = f"{base}/ordered_line_slots"
    write_line_slot_table(ordered_line_slots(spark, data_dir), ordered_dir, sort_by=("date", "slot", "route_pos"))
    ordered = read_line_slot_table(spark, ordered_dir, ordered=True)
    log_dir = f"{base}/log"
    groups = materialize(M.slot_message_groups(ordered))
    M.unpublishable_rows(groups).write.parquet(f"{base}/unpublished")
    stores = price_stores(base)
    # the later half of the slots is published while the stream is stopped, and priced once it resumes
    later = F.col("date") > F.lit(groups.agg(F.expr("percentile_approx(date, 0.5)")).first()[0])
    for part in (~later, later):
        append_messages(M.encode_slot_messages(groups.where(part)), log_dir)
        log = read_log_stream(spark, log_dir, max_bytes_per_trigger=REPLAY_BATCH_BYTES)
        start_price_stream(log, stores, f"{base}/checkpoint").awaitTermination()
    return read_history(spark, stores.history_dir).select(
        line_of_topic(F.col("topic")).alias("line"), "slot_start", "id", "station", "entries", "exits",
        "price1", "price2",
    )


def replay_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole message log from its earliest offsets with a fresh checkpoint.

    Rebuilds both the history (returned) and the board (stored beside it).
    """
    base = work_dir(spark, "replay_price_history")
    stores = price_stores(base)
    start_price_stream(_log_stream(spark, data_dir), stores, f"{base}/checkpoint").awaitTermination()
    return read_history(spark, stores.history_dir).select(*HISTORY_COLUMNS)


def _priced_stores(spark: SparkSession, data_dir: str, job: str, **options) -> PriceStores:
    """Price the log into new stores."""
    base = work_dir(spark, job)
    stores = price_stores(base)
    start_price_stream(_log_stream(spark, data_dir), stores, f"{base}/checkpoint", **options).awaitTermination()
    return stores


def price_slot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-coach and billboard prices of every valid record, from the history that the pricing stream stored."""
    return read_history(spark, _priced_stores(spark, data_dir, "price_slot_messages").history_dir).select(*HISTORY_COLUMNS)


def scaled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of unrounded prices with every term scaled by ten."""
    stores = _priced_stores(spark, data_dir, "scaled_prices", scale=10, digits=None)
    return read_history(spark, stores.history_dir).select("topic", "partition", "offset", "id", "station", "price1", "price2")


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored board: per topic, the prices of its newest message with a valid record."""
    return board_of(spark, _priced_stores(spark, data_dir, "latest_price_board").board_dir)


def price_board_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the stored board as a numbered list per line."""
    return M.board_listing(latest_price_board(spark, data_dir))


def price_document_store(spark: SparkSession, data_dir: str, fmt: str = "json", **options: str) -> DataFrame:
    """Price the log into documents, the board as ``stations`` and every price as ``history``, and read them back."""
    base = work_dir(spark, "price_document_store")
    store = DocumentStore(fmt, options, f"{base}/documents")
    start_document_stream(_log_stream(spark, data_dir), store, f"{base}/checkpoint").awaitTermination()
    both = [store.read(spark, name).drop("_id").select(F.lit(name).alias("collection"), "*") for name in (BOARD, HISTORY)]
    return both[0].unionByName(both[1])


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the log in processing-time micro-batches of 20 seconds.

    The first micro-batch takes the whole log present at start; the job stops
    once it has committed.
    """
    base = work_dir(spark, "stream_micro_batches")
    stores = price_stores(base)
    query = start_price_stream(_log_stream(spark, data_dir, batch_bytes=None), stores, f"{base}/checkpoint",
                               trigger={"processingTime": MICRO_BATCH_INTERVAL})
    run_batches(query, batches=1)
    return read_history(spark, stores.history_dir).select(*HISTORY_COLUMNS)


def stream_bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pricing stream for at most 180 seconds, then stop it; returns the board it left."""
    base = work_dir(spark, "stream_bounded_run")
    stores = price_stores(base)
    run_bounded(start_price_stream(_log_stream(spark, data_dir), stores, f"{base}/checkpoint"),
                BOUNDED_RUN_SECONDS)
    return board_of(spark, stores.board_dir)


def first_message_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price only the first message of each topic in every micro-batch; later ones are skipped."""
    base = work_dir(spark, "first_message_per_batch")
    stores = price_stores(base)
    start_price_stream(_log_stream(spark, data_dir), stores, f"{base}/checkpoint",
                       first_only=True).awaitTermination()
    return read_history(spark, stores.history_dir).select(*HISTORY_COLUMNS)


def stream_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain slot totals while the readings arrive as a stream; returns the current totals."""
    base = work_dir(spark, "stream_slot_totals")
    stream = read_readings_stream(spark, stream_path(data_dir, READINGS_TABLE))
    start_slot_totals(stream, f"{base}/totals", f"{base}/checkpoint").awaitTermination()
    return current_slot_totals(spark, f"{base}/totals")


def stream_slot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station snapshot of every line and closed 4-hour slot, kept up to date while readings arrive."""
    return slot_snapshots(stream_slot_totals(spark, data_dir))


# Reference SQL (DuckDB): streamed results equal the batch results over the same tables.

# The replayed history holds every priced record of every distinct message once.
REPLAY_PRICE_HISTORY_SQL = PRICE_SLOT_MESSAGES_SQL

# Streamed slot totals end equal to the batch totals, late and repeated rows included.
STREAM_SLOT_TOTALS_SQL = SLOT_TOTALS_SQL


READINGS_TO_PRICE_HISTORY_SQL = "WITH " + PRICES_CTE + """
SELECT line, CAST("date" AS TIMESTAMP) + slot * 4 * INTERVAL 1 HOUR AS slot_start, id, station, entries, exits,
       price1, price2
FROM prices"""

_DOCUMENT = 'topic, "partition", "offset", id AS "ID", station AS "Station_name", entries, exits, price1, price2'
PRICE_DOCUMENT_STORE_SQL = f"""
SELECT 'stations' AS collection, {_DOCUMENT} FROM ({LATEST_PRICE_BOARD_SQL})
UNION ALL SELECT 'history', {_DOCUMENT} FROM ({PRICE_SLOT_MESSAGES_SQL})"""
