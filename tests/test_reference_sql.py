"""Every job with a fixed result equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from railboard.plans import cleaning, devices, messages, prices, routes, streams
from tests.compare import assert_same_rows, duckdb_rows

JOBS = [
    (cleaning, [
        "typed_readings", "readings_quarantine", "reading_line_rows", "reading_line_counts", "slot_totals",
        "distinct_lines", "stations_per_line", "signed_deltas", "positional_deltas",
        "clean_readings_to_line_slots", "line_slot_gaps", "row_labels", "time_order_positions",
        "line_station_daily_traffic", "line_daily_traffic", "busiest_stations_per_slot", "slot_of_day_profile",
        "duplicate_readings", "device_counter_faults",
    ]),
    (routes, [
        "route_entries", "route_positions", "route_repeated_names", "order_line_slots_by_route",
        "off_route_line_slots", "unrouted_lines", "route_order_positions", "route_coverage",
    ]),
    (prices, [
        "slot_prices_batch", "batch_latest_prices", "station_price_summary", "price_change_between_slots",
        "slot_message_groups", "publish_slot_messages", "top_priced_stations", "line_daily_prices",
        "publish_chosen_lines", "republish_corrected_slots", "unpublished_slot_rows",
    ]),
    (messages, [
        "decoded_records", "record_rejects", "neighbourhood_sums", "price_slot_messages", "scaled_prices",
        "latest_price_board", "price_board_listing", "station_price_trend", "topic_message_counts",
        "message_publish_lag", "offset_gaps", "redelivered_messages",
    ]),
    (devices, ["device_slot_deltas", "complex_daily_ridership", "station_traffic_forecast"]),
    (streams, ["readings_to_price_history", "price_document_store"]),
]

CASES = [(mod, name) for mod, names in JOBS for name in names]
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, mod, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same_rows(getattr(mod, name)(spark, data_dir), duckdb_rows(data_dir, sql))


def test_replayed_history_equals_batch_prices(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(streams.replay_price_history(spark, data_dir),
                     duckdb_rows(data_dir, streams.REPLAY_PRICE_HISTORY_SQL))


def test_streamed_slot_totals_equal_batch_totals(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(streams.stream_slot_totals(spark, data_dir),
                     duckdb_rows(data_dir, streams.STREAM_SLOT_TOTALS_SQL))


def test_bounded_run_leaves_the_latest_board(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(streams.stream_bounded_run(spark, data_dir),
                     duckdb_rows(data_dir, messages.LATEST_PRICE_BOARD_SQL))


def test_micro_batch_stream_prices_every_message(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(streams.stream_micro_batches(spark, data_dir),
                     duckdb_rows(data_dir, messages.PRICE_SLOT_MESSAGES_SQL))
