"""Traffic per turnstile, worked by hand."""

import datetime as dt

from railboard.operators.devices import complex_daily_ridership, device_deltas, device_slot_deltas
from tests.helpers import readings_df

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
READINGS = [
    ("0", "ALDER", "RS", "01/01/2024", "00:00:00", 100, 10),
    ("0", "ALDER", "RS", "01/01/2024", "03:10:00", 110, 12),
    ("0", "ALDER", "RS", "01/01/2024", "03:20:00", 120, 15),
    ("0", "ALDER", "RS", "01/01/2024", "03:20:00", 120, 15),
    ("0", "ALDER", "RS", "01/01/2024", "04:00:00", 150, 20),
    ("1", "ALDER ", "R", "01/01/2024", "04:00:00", 90_000, 500),
    ("1", "ALDER ", "R", "01/02/2024", "04:00:00", 90_007, 490),
    ("1", "ALDER ", "R", "01/02/2024", None, 1, 1),
]


def test_a_new_device_causes_no_jump(spark):
    found = device_slot_deltas(device_deltas(readings_df(spark, READINGS))).collect()
    assert sorted((r.line, r.station, r.date, r.slot, r.entries, r.exits, r.devices) for r in found) == [
        ("R", "ALDER", DAY, 0, 0, 0, 1), ("R", "ALDER", DAY, 1, 30, 5, 1),
        ("R", "ALDER ", DAY, 1, 0, 0, 1), ("R", "ALDER ", NEXT, 1, 7, 10, 1),
        ("S", "ALDER", DAY, 0, 0, 0, 1), ("S", "ALDER", DAY, 1, 30, 5, 1),
    ]


def test_spellings_of_a_complex_are_one(spark):
    deltas = device_deltas(readings_df(spark, READINGS))

    def ridership(aliases):
        found = complex_daily_ridership(deltas, spark.createDataFrame(aliases, "alias string, complex string"))
        return sorted((r.complex, r.date, r.entries, r.exits, r.devices) for r in found.collect())

    assert ridership([("ALDER ", "ALDER"), ("ALDER", None), ("UNUSED", "OTHER")]) == [("ALDER", DAY, 30, 5, 2), ("ALDER", NEXT, 7, 10, 1)]
    assert ridership([]) == [("ALDER", DAY, 30, 5, 1), ("ALDER ", DAY, 0, 0, 1), ("ALDER ", NEXT, 7, 10, 1)]
