"""Structured Streaming jobs: the pricing stream and its sinks, streamed slot totals and snapshots."""
