"""Small tables built in tests."""

from __future__ import annotations

import datetime as dt

from railboard.sources.messages import LOG_SCHEMA
from railboard.sources.readings import READINGS_SCHEMA


def readings_df(spark, rows):
    """Readings from ``(scp, station, line_names, date, time, entries, exits)`` tuples."""
    full = [("A001", "R001", scp, st, ln, "IRT", d, t, "REGULAR", e, x) for scp, st, ln, d, t, e, x in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def log_df(spark, messages):
    """Log rows from ``(topic, partition, offset, value_text, key_text, seconds)`` tuples."""
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None if key is None else key.encode(), None if value is None else value.encode(), topic, part, off,
         base + dt.timedelta(seconds=secs), 0)
        for topic, part, off, value, key, secs in messages
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def collect_sorted(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]
