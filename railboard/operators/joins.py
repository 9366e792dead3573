"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast only once its row count is proven to be at most ``max_rows``.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows). Above the bound the frame is returned unchanged and the planner
    picks a shuffle join, with adaptive execution free to re-plan at run time.
    Use it for sides that are cheap to compute twice, such as route tables.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
