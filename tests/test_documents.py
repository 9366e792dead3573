"""The pricing stream into a document store: formats, restarts, older and repeated messages."""

import pytest

from railboard.operators.messages import outdated_messages
from railboard.sinks.documents import DocumentStore
from railboard.sinks.message_log import append_messages
from railboard.sources.messages import read_log_stream
from railboard.streaming import documents as D
from tests.helpers import log_df

FIRST = ("RLine", 0, 5, "Ä 'x\" B,1.0,1.0\nb,0.0,0.0\n", None, 100)
OTHER = ("DLine", 0, 0, "C,0.0,0.0\n", None, 1)


def run(spark, base, store, *messages):
    log_df(spark, list(messages)).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    D.start_document_stream(read_log_stream(spark, f"{base}/landing", max_files_per_trigger=1), store, f"{base}/checkpoint").awaitTermination()


def stored(spark, store, collection):
    return sorted((r.topic, r.offset, r.ID, r.Station_name, r.price1) for r in store.read(spark, collection).collect())


@pytest.mark.parametrize("fmt,options", [("json", {}), ("csv", {"header": "true", "escape": '"'})])
def test_board_and_history_in_any_format(spark, scratch, fmt, options):
    store = DocumentStore(fmt, options, f"{scratch}/documents")
    run(spark, scratch, store, FIRST, OTHER)
    first = [("RLine", 5, 1, "Ä 'x\" B", 1.0), ("RLine", 5, 2, "b", 0.0)]
    other = ("DLine", 0, 1, "C", None)
    assert stored(spark, store, "stations") == stored(spark, store, "history") == [other, *first]
    # an older message, a redelivery and an empty value change nothing on the board
    run(spark, scratch, store, ("RLine", 0, 4, "OLD,2.0,2.0\n", None, 50), FIRST, ("RLine", 0, 6, "", None, 200))
    assert stored(spark, store, "stations") == [other, *first]
    assert stored(spark, store, "history") == [other, ("RLine", 4, 1, "OLD", 2.0), *first]
    # a newer one with fewer stations replaces its own topic only
    run(spark, scratch, store, ("RLine", 0, 7, "NEW,3.0,3.0\n", None, 300))
    assert stored(spark, store, "stations") == [other, ("RLine", 7, 1, "NEW", 3.0)]
    replaced = sorted((r.batch_id, r.line, r.offset, r.stations) for r in D.board_replacements(spark, f"{scratch}/checkpoint").collect())
    assert replaced == [(0, "D", 0, 1), (0, "R", 5, 2), (2, "R", 7, 1)]


def test_a_batch_that_runs_again_adds_no_document(spark, scratch):
    store = DocumentStore(root=f"{scratch}/documents")
    batch = log_df(spark, [FIRST, OTHER])
    for _ in range(2):
        D.store_batch(batch, 0, store, f"{scratch}/checkpoint", tried_before=True)
        assert len(stored(spark, store, "history")) == len(stored(spark, store, "stations")) == 3


def test_only_missing_and_changed_slots_are_published_again(spark, scratch):
    key = "2026-01-01 00:00:00"
    log = log_df(spark, [
        ("A", 0, 0, "old", key, 1), ("A", 0, 1, "new", key, 2), ("B", 0, 0, "new", key, 1), ("B", 1, 0, "old", key, 1),
        ("C", 0, 0, None, key, 1), ("D", 0, 0, "new", None, 1), ("E", 0, 0, "not current", key, 1)])
    current = spark.createDataFrame([(t, bytearray(key.encode()), bytearray(b"new")) for t in "ABCD"], "topic string, key binary, value binary")
    found = outdated_messages(current, log)
    assert {(r.topic, r.reason) for r in found.collect()} == {("B", "changed"), ("C", "changed"), ("D", "missing")}
    append_messages(found.drop("reason"), f"{scratch}/log", skip_published=False, after=log)
    added = spark.read.parquet(f"{scratch}/log")
    assert {(r.topic, r.offset) for r in added.collect()} == {("B", 1), ("C", 1), ("D", 1)}
    assert outdated_messages(current, log.unionByName(added)).count() == 0
