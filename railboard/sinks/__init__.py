"""Writers for line slot tables, the message log, the price board and per-batch tables."""
