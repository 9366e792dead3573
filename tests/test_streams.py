"""Streaming jobs: batching, restarts, redeliveries and empty batches."""

import os

from railboard.operators import messages as M
from railboard.sources.messages import read_log_stream
from railboard.streaming.prices import PriceStores, board_of, read_history, read_rejects, start_price_stream
from tests.helpers import log_df


def _stores(base):
    return PriceStores(f"{base}/history", f"{base}/rejects", f"{base}/board")


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, landing, base, **kw):
    stream = read_log_stream(spark, landing, max_files_per_trigger=1)
    start_price_stream(stream, _stores(base), f"{base}/checkpoint", **kw).awaitTermination()


def _history(spark, base):
    return sorted((r["topic"], r["offset"], r["id"], r["price1"]) for r in read_history(spark, f"{base}/history").collect())


def test_two_messages_in_a_batch_are_both_priced(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\n", None, 0), ("RLine", 0, 1, "B,2.0,2.0\n", None, 5)]), landing)
    _run(spark, landing, scratch)
    assert _history(spark, scratch) == [("RLine", 0, 1, 1.0), ("RLine", 1, 1, 2.0)]
    board = board_of(spark, f"{scratch}/board").collect()
    assert [(b["offset"], b["station"]) for b in board] == [(1, "B")]


def test_first_message_only_mode(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\n", None, 0), ("RLine", 0, 1, "B,2.0,2.0\n", None, 5)]), landing)
    _run(spark, landing, scratch, first_only=True)
    assert _history(spark, scratch) == [("RLine", 0, 1, 1.0)]


def test_restart_and_redelivery_store_each_record_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [("RLine", 0, 0, "A,1.0,1.0\nB,1.0,1.0\n", None, 0), ("DLine", 0, 0, "C,3.0,1.0\n", None, 1)]
    _land(log_df(spark, first), landing)
    _run(spark, landing, scratch)
    # The second arrival redelivers the first RLine message and adds a newer one.
    second = [first[0], ("RLine", 0, 1, "A,2.0,2.0\n", None, 10)]
    _land(log_df(spark, second), landing)
    _run(spark, landing, scratch)
    _run(spark, landing, scratch)
    assert _history(spark, scratch) == [
        ("DLine", 0, 1, 3.0), ("RLine", 0, 1, 0.5), ("RLine", 0, 2, 0.5), ("RLine", 1, 1, 2.0)]
    board = sorted((b["line"], b["offset"]) for b in board_of(spark, f"{scratch}/board").collect())
    assert board == [("D", 0), ("R", 1)]


def test_late_redeliveries_are_dropped_in_every_mode(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # The third arrival repeats messages of the first, one of them twice, and of a distant block of offsets.
    first = [("RLine", 0, 0, "A,1.0,1.0\n", None, 0), ("RLine", 0, 5_000_000, "B,2.0,2.0\n", None, 1)]
    for rows in (first, [("RLine", 0, 1, "C,3.0,3.0\n", None, 2)], [*first, first[0], ("RLine", 0, 2, "D,4.0,4.0\n", None, 3)]):
        _land(log_df(spark, rows), landing)
        _run(spark, landing, f"{scratch}/all")
        _run(spark, landing, f"{scratch}/first", first_only=True)
    assert [h[1] for h in _history(spark, f"{scratch}/all")] == [0, 1, 2, 5_000_000]
    assert [h[1] for h in _history(spark, f"{scratch}/first")] == [0, 1, 2]


def test_a_batch_that_runs_again_keeps_its_messages(spark, scratch):
    from railboard.streaming.prices import unseen_messages

    batch = log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\n", None, 0)])
    counts = [unseen_messages(batch, batch_id, f"{scratch}/seen").count() for batch_id in (0, 0, 1)]
    assert counts == [1, 1, 0]


def test_empty_and_invalid_batches_leave_the_board(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\n", None, 0), ("DLine", 0, 0, "C,3.0,1.0\n", None, 1)]), landing)
    _run(spark, landing, scratch)
    before = sorted(tuple(r) for r in board_of(spark, f"{scratch}/board").collect())
    _land(log_df(spark, []), landing)
    _run(spark, landing, scratch)
    # Newer messages without a valid record, made up for this test.
    _land(log_df(spark, [("RLine", 0, 1, None, None, 50), ("RLine", 0, 2, "", None, 51),
                         ("RLine", 0, 3, "A,1\n", None, 52)]), landing)
    _run(spark, landing, scratch)
    after = sorted(tuple(r) for r in board_of(spark, f"{scratch}/board").collect())
    assert before == after
    rejects = [(r["offset"], r["reason"]) for r in read_rejects(spark, f"{scratch}/rejects").collect()]
    assert rejects == [(3, "too_few_fields")]


def test_older_message_never_replaces_a_newer_board(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("RLine", 0, 5, "A,1.0,1.0\n", None, 100)]), landing)
    _run(spark, landing, scratch)
    _land(log_df(spark, [("RLine", 0, 4, "B,1.0,1.0\n", None, 50)]), landing)
    _run(spark, landing, scratch)
    board = board_of(spark, f"{scratch}/board").collect()
    assert [(b["offset"], b["station"]) for b in board] == [(5, "A")]


def test_stream_history_equals_batch_prices_however_batched(spark, scratch):
    msgs = [("RLine", 0, i, f"A,{i}.0,1.0\nB,{2 * i}.0,3.0\nC,5.0,{i}.0\n", None, i) for i in range(6)]
    landing = os.path.join(scratch, "landing")
    for i in range(3):
        _land(log_df(spark, msgs[2 * i:2 * i + 2]), landing)
    _run(spark, landing, scratch)
    batch = M.price_rows(M.priced_messages(log_df(spark, msgs)))
    expected = sorted((r["topic"], r["offset"], r["id"], r["price1"]) for r in batch.collect())
    assert _history(spark, scratch) == expected


def test_memory_and_console_sinks(spark, scratch):
    from railboard.streaming.inspect import start_console_prices, start_memory_table

    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\nB,3.0,1.0\n", "2026-01-01 00:00:00", 0)]), landing)
    start_memory_table(read_log_stream(spark, landing), "raw_log_view").awaitTermination()
    rows = spark.sql("SELECT topic, key, value FROM raw_log_view").collect()
    assert [(r["topic"], r["key"], r["value"]) for r in rows] == \
        [("RLine", "2026-01-01 00:00:00", "A,1.0,1.0\nB,3.0,1.0\n")]
    console = start_console_prices(read_log_stream(spark, landing))
    console.awaitTermination()
    assert sum(p["numInputRows"] for p in console.recentProgress) == 1


def test_slot_snapshots_match_slot_totals_for_closed_slots(spark, scratch):
    import datetime as dt

    from railboard.sources.readings import READINGS_SCHEMA
    from railboard.streaming.readings import current_slot_totals, read_readings_stream, slot_snapshots, start_slot_totals

    rows = []
    for day in (30, 31):
        for hour in (1, 5, 9, 13, 17, 21):
            for st, base in (("ALDER", 100), ("BIRCH", 7)):
                rows.append(("A", "U", "0", st, "RS", "D", f"12/{day}/2025", f"{hour:02d}:00:00", "REGULAR",
                             base * day + hour, hour))
    rows.append(rows[3])
    late = ("A", "U", "1", "ALDER", "R", "D", "12/30/2025", "2:30:00", "REGULAR", 5, 1)
    landing = os.path.join(scratch, "readings")
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(landing)
    spark.createDataFrame([late], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    totals = os.path.join(scratch, "totals")
    stream = read_readings_stream(spark, landing, max_files_per_trigger=1)
    start_slot_totals(stream, totals, os.path.join(scratch, "cp")).awaitTermination()
    got = {(r["line"], r["slot_start"]): [(s["station"], s["total_entries"], s["total_exits"]) for s in r["stations"]]
           for r in slot_snapshots(current_slot_totals(spark, totals)).collect()}
    expected = {}
    for _, _, _, st, lines, _, date, time, _, e, x in rows + [late]:
        m, d, y = (int(v) for v in date.split("/"))
        start = dt.datetime(y, m, d, int(time.split(":")[0]) // 4 * 4)
        for line in set(lines):
            cell = expected.setdefault((line, start), {}).setdefault(st, [0, 0])
            cell[0] += e
            cell[1] += x
    last = {line: max(s for ln, s in expected if ln == line) for line, _ in expected}
    closed = {k: sorted((st, v[0], v[1]) for st, v in cells.items())
              for k, cells in expected.items() if k[1] < last[k[0]]}
    assert got == closed


def test_streams_read_tables_stored_as_folders(spark, scratch, data_root):
    from railboard.plans import messages, streams

    for name in ("slot_messages", "turnstile_readings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job, batch in ((streams.price_slot_messages, messages.price_slot_messages), (streams.scaled_prices, messages.scaled_prices),
                       (streams.latest_price_board, messages.latest_price_board), (streams.price_board_listing, messages.price_board_listing),
                       (streams.stream_micro_batches, messages.price_slot_messages)):
        stored, expected = job(spark, scratch), batch(spark, scratch)
        rows = stored.select(expected.columns).collect()
        assert rows and sorted(map(repr, rows)) == sorted(map(repr, expected.collect())), job.__name__
    one_file = f"{data_root}/sf0.001"
    for job in (streams.stream_slot_totals, streams.stream_slot_snapshots, streams.first_message_per_batch):
        assert job(spark, scratch).count() == job(spark, one_file).count() > 0


def test_topics_of_one_line_keep_their_own_board_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(log_df(spark, [("R", 0, 0, "A,1.0,1.0\n", None, 0)]), landing)
    _run(spark, landing, scratch)
    _land(log_df(spark, [("RLine", 0, 0, "B,1.0,1.0\n", None, 9)]), landing)
    _run(spark, landing, scratch)
    assert sorted((b["topic"], b["station"]) for b in board_of(spark, f"{scratch}/board").collect()) == [("R", "A"), ("RLine", "B")]


def test_strict_mode_fails_on_undecodable_records(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    landing = os.path.join(scratch, "landing")
    # A record with too few fields, made up for this test.
    _land(log_df(spark, [("RLine", 0, 0, "A,1.0,1.0\nB,2\n", None, 0)]), landing)
    query = start_price_stream(read_log_stream(spark, landing), _stores(scratch), f"{scratch}/checkpoint", strict=True)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
