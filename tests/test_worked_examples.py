"""Hand-worked examples: readings to deltas, snapshots to prices, and edge cases."""

import datetime as dt

import pytest

from railboard.functions.readings import fold_delta, parse_hour, slot_of_hour
from railboard.operators import cleaning as C
from railboard.operators import messages as M
from railboard.operators import pricing as P
from railboard.operators import routes as R
from tests.helpers import collect_sorted, log_df, readings_df

# Two devices at one station, a two-line station, a missing slot (BIRCH), a
# counter reset (CEDAR) and a year boundary.
READINGS = [
    ("0", "ALDER", "RS", "12/31/2023", "19:00:00", 1000, 500),
    ("1", "ALDER", "RS", "12/31/2023", "19:00:00", 2000, 700),
    ("0", "BIRCH", "R", "12/31/2023", "16:00:00", 90000, 300),
    ("0", "CEDAR", "R", "12/31/2023", "17:00:00", 50, 10),
    ("0", "ALDER", "RS", "12/31/2023", "23:00:00", 1100, 520),
    ("1", "ALDER", "RS", "12/31/2023", "23:00:00", 2050, 730),
    ("0", "CEDAR", "R", "12/31/2023", "21:00:00", 80, 25),
    ("0", "ALDER", "RS", "01/01/2024", "03:00:00", 1130, 560),
    ("1", "ALDER", "RS", "01/01/2024", "03:00:00", 2060, 735),
    ("0", "BIRCH", "R", "01/01/2024", "00:00:00", 90400, 360),
    ("0", "CEDAR", "R", "01/01/2024", "01:00:00", 5, 2),
]

# date, slot, station, total_entries, total_exits, by-station deltas, positional deltas
EXPECTED_R = [
    ("2023-12-31", 4, "ALDER", 3000, 1200, 0, 0, 0, 0),
    ("2023-12-31", 4, "BIRCH", 90000, 300, 0, 0, 0, 0),
    ("2023-12-31", 4, "CEDAR", 50, 10, 0, 0, 0, 0),
    ("2023-12-31", 5, "ALDER", 3150, 1250, 150, 50, 150, 50),
    ("2023-12-31", 5, "CEDAR", 80, 25, 30, 15, 9920, 275),
    ("2024-01-01", 0, "ALDER", 3190, 1295, 40, 45, 3140, 1285),
    ("2024-01-01", 0, "BIRCH", 90400, 360, 400, 60, 7250, 890),
    ("2024-01-01", 0, "CEDAR", 5, 2, 75, 23, 75, 23),
]


@pytest.fixture()
def totals(spark):
    return C.slot_totals(C.reading_line_rows(C.typed_readings(readings_df(spark, READINGS))))


def _d(s):
    return dt.date.fromisoformat(s)


def test_slot_totals_sum_all_devices(totals):
    got = collect_sorted(totals.where("line = 'R'"), "date", "slot", "station")
    assert [(r["date"], r["slot"], r["station"], r["total_entries"], r["total_exits"]) for r in got] == \
        [(_d(d), s, st, te, tx) for d, s, st, te, tx, *_ in EXPECTED_R]


def test_deltas_by_station(totals):
    got = collect_sorted(C.station_deltas(totals).where("line = 'R'"), "date", "slot", "station")
    assert [(r["entries"], r["exits"]) for r in got] == [(e, x) for *_, e, x, _, _ in EXPECTED_R]


def test_positional_deltas(totals):
    got = collect_sorted(C.positional_deltas(totals).where("line = 'R'"), "date", "slot", "station")
    assert [(r["entries"], r["exits"]) for r in got] == [(e, x) for *_, e, x in EXPECTED_R]


def test_second_line_gets_full_counters(totals):
    by_station = collect_sorted(C.station_deltas(totals).where("line = 'S'"), "date", "slot")
    positional = collect_sorted(C.positional_deltas(totals).where("line = 'S'"), "date", "slot")
    expected = [(0, 0), (150, 50), (40, 45)]
    assert [(r["entries"], r["exits"]) for r in by_station] == expected
    assert [(r["entries"], r["exits"]) for r in positional] == expected


def test_gap_is_the_missing_birch_slot(totals):
    gaps = C.line_slot_gaps(totals).collect()
    assert [(g["line"], g["station"], g["date"], g["slot"]) for g in gaps] == [("R", "BIRCH", _d("2023-12-31"), 5)]


# id, station, entries, exits, sum_entries, sum_exits, price1, price2
SNAPSHOT = [
    (1, "ALDER", 100, 80, 120, 95, 83.33, 117.02),
    (2, "BIRCH", 20, 10, 160, 95, 2.50, 3.03),
    (3, "CEDAR", 0, 5, 410, 395, 0.00, 0.03),
    (4, "DOGWOOD", 40, 0, 370, 360, 4.32, 4.32),
    (5, "ELM", 250, 300, 350, 350, 178.57, 307.14),
    (6, "FIR", 60, 45, 350, 345, 10.29, 13.22),
]


def _payload(rows):
    return "".join(f"{st},{float(e)},{float(x)}\n" for _, st, e, x, *_ in rows)


def test_message_prices(spark):
    log = log_df(spark, [("RLine", 0, 0, _payload(SNAPSHOT), "2026-01-01 04:00:00", 0)])
    priced = M.priced_messages(log)
    rows = collect_sorted(M.explode_records(priced, "priced", "offset"), "id")
    assert [(r["id"], r["station"], r["sum_entries"], r["sum_exits"], r["price1"], r["price2"]) for r in rows] == \
        [(i, st, float(se), float(sx), p1, p2) for i, st, _, _, se, sx, p1, p2 in SNAPSHOT]


def test_batch_prices_use_the_same_formulas(spark):
    ordered = spark.createDataFrame(
        [("R", _d("2024-01-01"), 0, st, e, x, 10 * i) for i, st, e, x, *_ in SNAPSHOT],
        "line string, date date, slot int, station string, entries bigint, exits bigint, route_pos int")
    rows = collect_sorted(P.slot_prices(ordered), "id")
    assert [(r["id"], r["price1"], r["price2"]) for r in rows] == [(i, p1, p2) for i, *_, p1, p2 in SNAPSHOT]


def _prices(spark, payload, **kw):
    log = log_df(spark, [("RLine", 0, 0, payload, None, 0)])
    return collect_sorted(M.explode_records(M.priced_messages(log, **kw), "priced", "offset"), "id")


def test_single_station_prices(spark):
    assert [(r["price1"], r["price2"]) for r in _prices(spark, "A,10.0,4.0\n")] == [(10.0, 12.0)]
    assert [(r["price1"], r["price2"]) for r in _prices(spark, "A,10.0,4.0\n", scale=10, digits=None)] == \
        [(100.0, 120.0)]


def test_all_zero_and_no_exits_give_null_prices(spark):
    assert [(r["price1"], r["price2"]) for r in _prices(spark, "A,0.0,0.0\nB,0.0,0.0\n")] == [(None, None)] * 2
    assert [(r["price1"], r["price2"]) for r in _prices(spark, "A,10.0,0.0\n")] == [(10.0, None)]


def test_rounding_ties_go_away_from_zero(spark):
    assert _prices(spark, "A,201.0,1.0\nB,39999.0,1.0\n")[0]["price1"] == 1.01


def test_id_gap_narrows_the_neighbourhood(spark):
    rows = _prices(spark, "A,10,10\n\n\nB,30,30\n")
    assert [(r["id"], r["price1"]) for r in rows] == [(1, 10.0), (4, 30.0)]


def test_bad_and_extra_fields(spark):
    # Deliberately malformed records, made up for this test.
    log = log_df(spark, [("RLine", 0, 0, "A,1\nA,,\nA,1,2,3\nA,n/a,3.0\n", None, 0)])
    rejects = collect_sorted(M.record_reject_rows(log), "id")
    assert [(r["id"], r["record"], r["reason"]) for r in rejects] == [
        (1, "A,1", "too_few_fields"), (2, "A,,", "bad_number"), (4, "A,n/a,3.0", "bad_number")]
    valid = M.decoded_record_rows(log).collect()
    assert [(r["id"], r["station"], r["entries"], r["exits"]) for r in valid] == [(3, "A", 1.0, 2.0)]


def test_null_and_empty_payloads_give_no_records(spark):
    # Empty and missing payloads, made up for this test.
    log = log_df(spark, [("RLine", 0, 0, None, None, 0), ("RLine", 0, 1, "", None, 1)])
    assert M.decoded_record_rows(log).count() == 0
    counts = M.topic_message_counts(log).collect()[0]
    assert (counts["empty"], counts["keyless"], counts["valid_records"]) == (2, 2, 0)


def test_board_takes_the_newest_message_with_a_valid_record(spark):
    log = log_df(spark, [
        ("RLine", 0, 0, "A,1.0,1.0\n", None, 0),
        ("RLine", 0, 1, "B,2.0,2.0\n", None, 10),
        ("RLine", 0, 2, "A,1\n", None, 20),
        ("RLine", 0, 1, "B,2.0,2.0\n", None, 10),
    ])
    board = M.latest_board(M.priced_messages(M.distinct_messages(log))).collect()
    assert [(b["line"], b["offset"], b["station"]) for b in board] == [("R", 1, "B")]


def test_slot_edges_and_fold(spark):
    df = spark.createDataFrame([("03:59:59",), ("04:00:00",), ("23:59:59",), ("7:00:00",), ("24:00:00",)], "t string")
    got = [r[0] for r in df.select(slot_of_hour(parse_hour("t"))).collect()]
    assert got == [0, 1, 5, 1, None]
    d = spark.createDataFrame([(-5,), (39999,), (40000,), (42672,)], "d bigint")
    assert [r[0] for r in d.select(fold_delta("d")).collect()] == [5, 39999, 0, 2672]


def test_repeated_route_name_keeps_its_last_position(spark):
    files = spark.createDataFrame([("X-sorted.txt", "A\r\nB\r\nA\r\nC\r\n\r\n")], "file_name string, body string")
    positions = {r["station"]: r["route_pos"] for r in R.route_positions(R.route_entries(files)).collect()}
    assert positions == {"B": 1, "A": 2, "C": 3}


def test_off_route_station_is_dropped(spark):
    files = spark.createDataFrame([("X-sorted.txt", "A\nB\n")], "file_name string, body string")
    slots = spark.createDataFrame(
        [("X", st, _d("2024-01-01"), 0, 1, 1) for st in ("A", "B", "Z")] + [("Y", "Z", _d("2024-01-01"), 0, 1, 1)],
        "line string, station string, date date, slot int, entries bigint, exits bigint")
    positions = R.route_positions(R.route_entries(files))
    assert sorted(r["station"] for r in R.order_by_route(slots, positions).collect()) == ["A", "B"]
    off = R.off_route_rows(slots, positions, R.routed_lines(files)).collect()
    assert [(r["line"], r["station"]) for r in off] == [("X", "Z")]


def test_quarantine_and_counted_rows_partition_the_input(spark):
    # Broken readings made up for this test: no station, no lines, a bad date, a bad hour.
    rows = READINGS + [
        ("0", None, "R", "01/01/2024", "00:00:00", 1, 1),
        ("0", "ALDER", "", "01/01/2024", "00:00:00", 1, 1),
        ("0", "ALDER", "R", "2024-01-01", "00:00:00", 1, 1),
        ("0", "ALDER", "R", "01/01/2024", "25:00:00", 1, 1),
    ]
    raw = readings_df(spark, rows)
    reasons = [r["reason"] for r in C.readings_quarantine(raw).orderBy("reason").collect()]
    assert reasons == ["bad_date", "bad_time", "empty_line_names", "missing_field"]
    assert C.typed_readings(raw).count() == len(READINGS)


def test_select_lines_keeps_only_chosen_lines(totals):
    assert sorted({r["line"] for r in C.select_lines(totals, ["S"]).collect()}) == ["S"]


def test_unencodable_rows_are_set_aside(spark):
    ordered = spark.createDataFrame(
        [("R", _d("2024-01-01"), 1, "ALDER", 5, 1, 0), ("R", _d("2024-01-01"), 1, "BIRCH, EAST", 7, 2, 1),
         ("R", _d("2024-01-01"), 1, "CEDAR", None, 3, 2), ("R", _d("2024-01-01"), 1, "DOGWOOD", 9, 4, 3)],
        "line string, date date, slot int, station string, entries bigint, exits bigint, route_pos int")
    groups = M.slot_message_groups(ordered)
    msg = M.encode_slot_messages(groups).collect()[0]
    assert (msg["topic"], msg["key"].decode(), msg["value"].decode()) == \
        ("RLine", "2024-01-01 04:00:00", "ALDER,5.0,1.0\nDOGWOOD,9.0,4.0\n")
    assert sorted(r["station"] for r in M.unpublishable_rows(groups).collect()) == ["BIRCH, EAST", "CEDAR"]


def test_line_codes_are_whole_code_points(spark):
    from railboard.functions.readings import line_codes

    # Line names with a character outside the Basic Multilingual Plane, made up for this test.
    df = spark.createDataFrame([("ABCA",), ("",), ("\U0001F687Z",)], "s string")
    assert [r[0] for r in df.select(line_codes("s")).collect()] == [["A", "B", "C"], [], ["\U0001F687", "Z"]]


def test_unrouted_lines_can_keep_alphabetical_order(spark):
    files = spark.createDataFrame([("X-sorted.txt", "B\nA\n")], "file_name string, body string")
    slots = spark.createDataFrame(
        [("X", st, _d("2024-01-01"), 0, 1, 1) for st in ("A", "B")] + [("Y", st, _d("2024-01-01"), 0, 1, 1)
                                                                        for st in ("Q", "P")],
        "line string, station string, date date, slot int, entries bigint, exits bigint")
    positions = R.route_positions(R.route_entries(files))
    dropped = R.order_by_route(slots, positions).collect()
    assert sorted((r["line"], r["station"], r["route_pos"]) for r in dropped) == [("X", "A", 1), ("X", "B", 0)]
    kept = R.order_by_route(slots, positions, unrouted="alphabetical").collect()
    assert sorted((r["line"], r["station"], r["route_pos"]) for r in kept) == [
        ("X", "A", 1), ("X", "B", 0), ("Y", "P", 0), ("Y", "Q", 1)]
