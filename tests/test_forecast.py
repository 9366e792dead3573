"""The traffic forecast, worked by hand and against repeating the week before."""

import datetime as dt
import os

from pyspark.sql import functions as F

from railboard.functions.readings import parse_hour
from railboard.operators.forecast import station_traffic_forecast
from railboard.plans.devices import device_slot_deltas
from railboard.session import materialize

SCHEMA = "line string, station string, date date, slot int, entries bigint"
FIRST = dt.date(2024, 1, 1)


def day(n):
    return FIRST + dt.timedelta(days=n)


def forecast(spark, rows):
    return {(r.line, r.station, r.slot, r.date): (r.entries, r.predicted) for r in station_traffic_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_median_of_the_slot_times_the_lines_weekday(spark):
    # three weeks with half the traffic on Sundays, and a counter fault on one day
    rows = [("R", s, day(n), 2, e // 2 if n % 7 == 6 else e) for s, e in (("ALDER", 100), ("BIRCH", 40)) for n in range(21)]
    rows[3] = (*rows[3][:4], 39_999)
    found = forecast(spark, rows)
    assert len(found) == 2 * 14 and {k[3] for k in found} == {day(n) for n in range(14, 28)}
    assert found["R", "ALDER", 2, day(15)] == (100, 100.0) and found["R", "ALDER", 2, day(20)] == (50, 50.0)
    assert found["R", "BIRCH", 2, day(22)] == (None, 40.0) and found["R", "BIRCH", 2, day(27)] == (None, 20.0)


def test_the_last_week_has_no_say_in_its_own_forecast(spark):
    rows = [("R", "ALDER", day(n), 0, 10 * n) for n in range(20)] + [("R", "NEW", day(19), 0, 70)]
    changed = [(*r[:4], 12_345) if r[2] > day(12) else r for r in rows]
    before, after = forecast(spark, rows), forecast(spark, changed)
    known = [k for k in before if k[3] <= day(19)]
    assert len(known) == 14 and all(before[k][1] == after[k][1] for k in known)
    assert before["R", "NEW", 0, day(19)] == (70, 0.0) and before["R", "NEW", 0, day(20)][1] > 0
    assert before["R", "ALDER", 0, day(20)] != after["R", "ALDER", 0, day(20)]
    assert forecast(spark, []) == {}


def test_it_beats_repeating_the_week_before(spark, data_root):
    slots = materialize(device_slot_deltas(spark, os.path.join(data_root, "sf0.01")))
    week_before = slots.select("line", "station", "slot", F.date_add("date", 7).alias("date"), F.col("entries").alias("naive"))
    known = station_traffic_forecast(slots).where("entries is not null").join(week_before, ["line", "station", "slot", "date"], "left")
    n, own, naive = known.agg(F.count("*"), F.sum(F.abs(F.col("predicted") - F.col("entries"))), F.sum(F.abs(F.coalesce("naive", F.lit(0)) - F.col("entries")))).first()
    assert n >= 1000 and own < naive


def test_an_hour_with_a_line_break_does_not_count(spark):
    # deliberately damaged times
    rows = spark.createDataFrame([("8:00:00",), ("08:00",), ("8\n:00:00",), ("24:00",), (" 8:00",)], "time string")
    assert [r[0] for r in rows.select(parse_hour("time")).collect()] == [8, 8, None, None, None]
