"""Sinks for looking at a stream while it runs.

The memory sink keeps every row on the driver, so it is for bounded
inspection only (a test run, a short debugging session); the console sink
prints each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railboard.operators import messages as M
from railboard.sources.messages import MESSAGE_KEY


def start_memory_table(log_stream: DataFrame, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Expose the raw log stream, values as text, as the in-memory table ``name``."""
    readable = log_stream.select(
        *MESSAGE_KEY, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "timestamp",
    )
    return (
        readable.writeStream.queryName(name).format("memory").outputMode("append")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def start_console_prices(log_stream: DataFrame, rows: int = 50, trigger: dict | None = None) -> StreamingQuery:
    """Print the priced records of every micro-batch to standard output."""
    priced = M.price_rows(M.priced_messages(log_stream))
    return (
        priced.writeStream.format("console").outputMode("append").option("numRows", str(rows))
        .option("truncate", "false").trigger(**(trigger or {"availableNow": True})).start()
    )
