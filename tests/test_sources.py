"""Readers and writers: padded CSV headers, route files on disk, line files and the message log."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railboard.operators import cleaning as C
from railboard.operators import messages as M
from railboard.operators import routes as R
from railboard.sinks.line_tables import read_line_slot_table, write_line_slot_table
from railboard.sinks.message_log import append_messages
from railboard.sources.line_files import scan_line_slot_files, write_line_slot_csv
from railboard.sources.messages import read_log
from railboard.sources.readings import read_readings_csv
from railboard.sources.routes import read_route_files
from tests.helpers import readings_df


def test_feed_csv_is_read_by_padded_header_names(spark, scratch):
    path = os.path.join(scratch, "readings.csv")
    with open(path, "w") as f:
        f.write("STATION ,  C/A,UNIT,SCP,LINENAME,DIVISION,DATE,TIME,DESC,ENTRIES,EXITS   \n")
        f.write("ALDER,A001,R001,00-00-00,RS,IRT,12/31/2023,7:00:00,REGULAR,1000,500\n")
        # A reading with a corrupted counter, made up for this test.
        f.write("BIRCH,A001,R001,00-00-01,R,IRT,12/31/2023,16:00:00,REGULAR,x,300\n")
    raw = read_readings_csv(spark, path)
    typed = C.typed_readings(raw).collect()
    assert [(r["station"], r["line_names"], r["hour"], r["slot"], r["entries"]) for r in typed] == \
        [("ALDER", "RS", 7, 1, 1000)]
    assert [r["reason"] for r in C.readings_quarantine(raw).collect()] == ["missing_field"]


def test_route_files_on_disk_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "sorted")
    os.makedirs(folder)
    with open(os.path.join(folder, "R-sorted.txt"), "wb") as f:
        f.write(b"ALDER\r\nBIRCH\r\n\r\nCEDAR\r\nALDER\r\n")
    with open(os.path.join(folder, "D-sorted.txt"), "wb") as f:
        f.write(b"ELM\nFIR\n")
    entries = R.route_entries(read_route_files(spark, os.path.join(folder, "*-sorted.txt")))
    got = sorted((r["line"], r["route_pos"], r["station"]) for r in entries.collect())
    assert got == [("D", 0, "ELM"), ("D", 1, "FIR"), ("R", 0, "ALDER"), ("R", 1, "BIRCH"),
                   ("R", 3, "CEDAR"), ("R", 4, "ALDER")]


def _slots(spark):
    rows = [
        ("0", "ALDER", "RS", "12/31/2023", "19:00:00", 1000, 500),
        ("0", "ALDER", "RS", "12/31/2023", "23:00:00", 1100, 520),
        ("0", "O'NEIL, ST", "R", "12/31/2023", "23:00:00", 50, 10),
        ("0", "O'NEIL, ST", "R", "01/01/2024", "01:00:00", 90, 30),
    ]
    return C.station_deltas(C.slot_totals(C.reading_line_rows(C.typed_readings(readings_df(spark, rows)))))


def _as_set(df):
    return sorted(tuple(r) for r in df.select("line", "station", "date", "slot", "entries", "exits").collect())


def test_line_table_round_trips_partitioned_by_line(spark, scratch):
    slots = _slots(spark)
    path = os.path.join(scratch, "line_slots")
    write_line_slot_table(slots, path)
    assert {"line=R", "line=S"} <= set(os.listdir(path))
    assert _as_set(read_line_slot_table(spark, path)) == _as_set(slots)


def test_files_of_a_long_line_are_sorted_and_do_not_overlap(spark, scratch):
    slots = spark.range(4000).selectExpr("'R' AS line", "concat('S', id % 40) AS station", "date_add(DATE'2024-01-01', cast(id % 50 AS int)) AS date",
                                         "cast(id % 6 AS int) AS slot", "id AS entries", "id AS exits")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_line_slot_table(slots.repartition(5), f"{scratch}/slots")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [os.path.join(scratch, "slots/line=R", name) for name in os.listdir(f"{scratch}/slots/line=R") if name.endswith(".parquet")]
    keys = [[(r["date"], r["slot"], r["station"]) for r in pq.ParquetFile(f).read(["date", "slot", "station"]).to_pylist()] for f in files]
    keys.sort()
    assert len(keys) > 1 and sum(map(len, keys)) == 4000
    assert all(k == sorted(k) for k in keys)
    assert all(a[-1][:2] < b[0][:2] for a, b in zip(keys, keys[1:]))


def test_line_csv_files_round_trip_with_quoted_names(spark, scratch):
    slots = C.row_labels(_slots(spark)).join(_slots(spark), C.SLOT_KEY)
    path = os.path.join(scratch, "line_csv")
    write_line_slot_csv(slots, path)
    back = scan_line_slot_files(spark, os.path.join(path, "*", "*.csv"))
    assert _as_set(back) == _as_set(slots)


def test_line_csv_files_with_extra_labels_and_crlf(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "Rline.csv"), "wb") as f:
        f.write(b",STATION,DATE,TIME,ENTRIES,EXITS\r\n0,ALDER,12/31/2023,4,0.0,0.0\r\n1,ALDER,12/31/2023,5,150.0,50.0\r\n")
    with open(os.path.join(folder, "SLine.csv"), "wb") as f:
        f.write(b",Unnamed: 0,STATION,DATE,TIME,ENTRIES,EXITS\n0,0,ALDER,01/01/2024,0,40.0,45.0\n")
    got = sorted(tuple(r) for r in scan_line_slot_files(spark, os.path.join(folder, "*.csv")).collect())
    assert [(g[0], g[1], g[3], g[4], g[5]) for g in got] == [
        ("R", "ALDER", 4, 0, 0), ("R", "ALDER", 5, 150, 50), ("S", "ALDER", 0, 40, 45)]


def test_log_appends_continue_offsets_and_skip_published_slots(spark, scratch):
    slots = _slots(spark).withColumn("route_pos", F.lit(0))
    messages = M.encode_slot_messages(M.slot_message_groups(slots))
    log_dir = os.path.join(scratch, "log")
    append_messages(messages.where(F.col("key") < F.encode(F.lit("2024"), "UTF-8")), log_dir)
    append_messages(messages, log_dir)
    append_messages(messages, log_dir)
    log = read_log(spark, log_dir).collect()
    assert len(log) == messages.count()
    per_topic = {}
    for r in sorted(log, key=lambda r: (r["topic"], r["offset"])):
        per_topic.setdefault(r["topic"], []).append((r["offset"], r["key"]))
    for rows in per_topic.values():
        assert [o for o, _ in rows] == list(range(len(rows)))
        assert [k for _, k in rows] == sorted(k for _, k in rows)
