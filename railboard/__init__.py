"""Transit ridership and advertising prices on Spark.

The library turns cumulative turnstile counter readings into entries and exits
per line, station, date and 4-hour slot, orders each line's stations along its
route, publishes one text snapshot per line and slot to a message log, and
prices in-coach and billboard adverts for every station from its traffic and
that of its neighbours, in batch and with Structured Streaming.

Layout:

* ``sources``   -- readers for the readings, route files, line slot files,
  the message log and the stored price board.
* ``functions`` -- column expressions (slot of a time, counter folding,
  message decoding, the price formulas).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- named jobs over a folder of tables, one per report.
* ``streaming`` -- Structured Streaming jobs and their micro-batch sinks.
* ``sinks``     -- writers for line tables, the message log and boards.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
