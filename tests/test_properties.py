"""Properties checked against brute-force Python over generated snapshots."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railboard.operators import messages as M
from tests.helpers import log_df

names = st.text(alphabet=st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)),
                min_size=1, max_size=12)
station_rows = st.lists(st.tuples(names, st.integers(0, 50_000), st.integers(0, 50_000)), min_size=1, max_size=12)
snapshots = st.lists(station_rows, min_size=1, max_size=8)


def _brute_prices(records, radius=2):
    out = []
    for i, st_name, e, x in records:
        near = [(e2, x2) for j, _, e2, x2 in records if abs(j - i) <= radius]
        se = sum(v for v, _ in near)
        sx = sum(v for _, v in near)
        p1 = None if se == 0 else e * e / se
        out.append((i, st_name, se, sx, p1))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshots, st.lists(st.integers(0, 2), min_size=12, max_size=12))
def test_encode_then_decode_gives_back_the_snapshot_and_brute_force_sums(spark, snaps, gaps):
    rows = []
    for k, snap in enumerate(snaps):
        for pos, (name, e, x) in enumerate(snap):
            rows.append(("R", dt.date(2026, 1, 1), k % 6, name, e, x, pos * 3))
    ordered = spark.createDataFrame(
        rows, "line string, date date, slot int, station string, entries bigint, exits bigint, route_pos int")
    groups = M.slot_message_groups(ordered)
    encoded = M.encode_slot_messages(groups).collect()
    # Blank records inserted between stations leave gaps in the ids.
    messages = []
    for off, msg in enumerate(encoded):
        recs = msg["value"].decode().split("\n")
        padded = []
        for j, rec in enumerate(recs):
            padded.append(rec)
            if rec and gaps[j % len(gaps)]:
                padded.extend([""] * gaps[j % len(gaps)])
        messages.append(("RLine", 0, off, "\n".join(padded), msg["key"].decode(), off))
    log = log_df(spark, messages)
    decoded = M.decoded_record_rows(log).collect()
    sums = {(r["offset"], r["id"]): r for r in M.neighbourhood_sum_rows(log).collect()}
    priced = {(r["offset"], r["id"]): r for r in M.price_rows(M.priced_messages(log)).collect()}
    by_offset = {}
    for r in decoded:
        by_offset.setdefault(r["offset"], []).append((r["id"], r["station"], r["entries"], r["exits"]))
    assert sum(len(v) for v in by_offset.values()) == len(rows)
    for off, msg in enumerate(encoded):
        recs = sorted(by_offset[off])
        text = "".join(f"{s},{e},{x}\n" for _, s, e, x in recs)
        assert text.replace(".0,", ",").replace(".0\n", "\n") == \
            msg["value"].decode().replace(".0,", ",").replace(".0\n", "\n")
        for i, name, se, sx, p1 in _brute_prices(recs):
            got = sums[(off, i)]
            assert (got["sum_entries"], got["sum_exits"]) == (se, sx)
            assert priced[(off, i)]["station"] == name
            if p1 is None:
                assert priced[(off, i)]["price1"] is None
            else:
                assert abs(priced[(off, i)]["price1"] - p1) <= 0.005 + 1e-9
                assert priced[(off, i)]["price1"] <= priced[(off, i)]["entries"] + 0.005


grid_sizes = st.tuples(st.integers(1, 5), st.integers(2, 12))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(grid_sizes, st.lists(st.integers(0, 60_000), min_size=200, max_size=200), st.randoms(use_true_random=False))
def test_complete_grid_deltas_prices_and_partitioning(spark, sizes, counters, rnd):
    from pyspark.sql import functions as F

    from railboard.operators import cleaning as C
    from railboard.operators import pricing as P
    from tests.helpers import readings_df

    stations, slots = sizes
    rows, k = [], 0
    for s in range(stations):
        total = 0
        for t in range(slots):
            total += counters[k % len(counters)]
            k += 1
            day, slot = divmod(t, 6)
            rows.append(("0", f"S{s}", "AB", f"01/{day + 1:02d}/2026", f"{slot * 4 + 1}:00:00", total, total // 2))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    totals = C.slot_totals(C.reading_line_rows(C.typed_readings(readings_df(spark, rows))))
    by_station = {tuple(r[:4]): (r["entries"], r["exits"]) for r in C.station_deltas(totals).collect()}
    positional = {tuple(r[:4]): (r["entries"], r["exits"]) for r in C.positional_deltas(totals).collect()}
    assert by_station == positional
    assert all(0 <= v < 40000 for pair in by_station.values() for v in pair)

    spread = readings_df(spark, shuffled).repartition(7)
    again = C.station_deltas(C.slot_totals(C.reading_line_rows(C.typed_readings(spread))))
    assert {tuple(r[:4]): (r["entries"], r["exits"]) for r in again.collect()} == by_station

    ordered = C.station_deltas(totals).withColumn("route_pos", F.substring("station", 2, 3).cast("int"))
    for r in P.slot_prices(ordered).collect():
        if r["price1"] is not None and r["price2"] is not None:
            assert r["price1"] <= r["price2"]
        if r["price1"] is not None:
            assert r["price1"] <= r["entries"] + 0.005
