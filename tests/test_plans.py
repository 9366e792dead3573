"""Plan shape: no Python in the hot path, no single-task exchange, filters and columns pushed to the scan."""

import contextlib
import io
import os

import pytest

from railboard.plans import cleaning, messages, prices, routes


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    cleaning.typed_readings, cleaning.slot_totals, cleaning.positional_deltas, cleaning.line_slot_gaps,
    cleaning.row_labels, routes.route_coverage, prices.slot_prices_batch, prices.batch_latest_prices,
    messages.price_slot_messages, messages.latest_price_board, messages.topic_message_counts,
])
def test_no_python_and_no_single_partition(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "SinglePartition"):
        assert bad not in plan


def test_reading_scan_prunes_columns(spark, data_root):
    df = cleaning.reading_line_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "control_area" not in scan.split("ReadSchema")[1]


def test_route_join_runs_before_the_first_shuffle(spark, data_root):
    plan = _plan(prices.slot_prices_batch(spark, os.path.join(data_root, "sf0.001")))
    partial = [line for line in plan.splitlines() if "partial_sum" in line]
    assert partial and all("route_pos" in line for line in partial)
