"""Values that are easily misread: numbers, line ends, missing keys and small distinct counts."""

from pyspark.sql import functions as F

from railboard.functions.messages import parse_number
from railboard.operators import quality
from railboard.operators.quality import approx_devices_per_station
from railboard.operators.routes import route_entries
from railboard.sinks.message_log import append_messages, read_published
from railboard.sources.readings import READINGS_SCHEMA


def test_only_decimal_numbers_are_measures(spark):
    texts = ["5", "5.0", " -1.5 ", "1e3", ".5", "5d", "0x1p3", "NaN", "Infinity", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [5.0, 5.0, -1.5, 1000.0, 0.5, None, None, None, None, None, None]


def test_one_carriage_return_ends_a_route_line(spark):
    files = spark.createDataFrame([("A-sorted.txt", "X\r\nY\r\r\n\r\n")], "file_name string, body string")
    assert [(r.route_pos, r.station) for r in route_entries(files).collect()] == [(0, "X"), (1, "Y\r")]


def test_messages_without_a_key_are_stored(spark, scratch):
    messages = spark.createDataFrame([("RLine", None, b"a"), ("RLine", b"2026-01-01 00:00:00", b"b")], "topic string, key binary, value binary")
    append_messages(messages, f"{scratch}/log")
    assert sorted(bytes(r.value) for r in read_published(spark, f"{scratch}/log").collect()) == [b"a", b"b"]


def test_small_distinct_counts_are_exact(spark):
    readings = spark.range(30_000).select(F.concat(F.lit("S"), (F.col("id") % 2000).cast("string")).alias("station"),
                                          F.lit("A").alias("control_area"), F.lit("U").alias("unit"), F.col("id").cast("string").alias("scp"))
    assert approx_devices_per_station(readings).where("devices <> 15").count() == 0


def test_copies_are_searched_in_more_tasks_as_readings_grow(spark, monkeypatch):
    monkeypatch.setattr(quality, "READINGS_PER_TASK", 50)
    rows = [("A1", "R1", "00-00", None, "AC", "IND", "01/02/2024", "04:00:00", "REGULAR", k % 990, None) for k in range(1000)]
    found = quality.duplicate_readings(spark.createDataFrame(rows, READINGS_SCHEMA))
    assert found.rdd.getNumPartitions() == 21
    assert sorted((r.entries, r.copies) for r in found.collect()) == [(k, 2) for k in range(10)]
