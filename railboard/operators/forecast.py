"""A seasonal forecast of slot traffic, with a test on the last known week.

A station's traffic in a slot of the day is forecast as the median of its past
values there, times a factor for the day of the week that all stations of a line
share. Medians keep counter faults and missed readings from distorting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["line", "station", "slot"]
TEST_DAYS = 7
DAYS_AHEAD = 7


def seasonal_levels(history: DataFrame) -> DataFrame:
    """The median of ``entries`` per ``run`` and station slot of ``history(run, line, station, date, slot, entries)``."""
    return history.groupBy("run", *CELL).agg(F.median("entries").alias("level"))


def weekday_factors(history: DataFrame, levels: DataFrame) -> DataFrame:
    """Per ``run``, line and day of the week, the median ratio of traffic to its station slot's level.

    Ratios are taken to the nearest thousandth, so that a line's median is of few distinct values.
    """
    ratio = F.floor(F.col("entries") / F.col("level") * 1000 + 0.5) / 1000
    rows = history.join(levels.where("level > 0"), ["run", *CELL])
    return rows.groupBy("run", "line", F.dayofweek("date").alias("weekday")).agg(F.median(ratio).alias("factor"))


def station_traffic_forecast(slots: DataFrame) -> DataFrame:
    """Forecast ``entries`` per station slot for the coming week, and for the last known week as a test.

    ``slots(line, station, date, slot, entries)`` is read several times, so it
    should be cheap to read. The forecast of the last week rests on earlier days
    only, that of the coming one on all days. A station slot without earlier
    rows is forecast as 0. The result has 14 days for every station slot;
    ``entries`` is NULL where none is known.
    """
    last = slots.agg(F.max("date")).first()[0]
    day = F.lit(last).cast("date")
    tested = F.date_sub(day, TEST_DAYS)
    runs = F.when(F.col("date") <= tested, F.array(F.lit("test"), F.lit("ahead"))).otherwise(F.array(F.lit("ahead")))
    history = slots.select(F.explode(runs).alias("run"), *CELL, "date", "entries")
    levels = seasonal_levels(history)
    days = F.sequence(F.date_add(tested, 1), F.date_add(day, DAYS_AHEAD))
    cells = slots.where(F.lit(last is not None)).select(*CELL).distinct().select(*CELL, F.explode(days).alias("date"))
    wanted = cells.withColumns({"run": F.when(F.col("date") <= day, "test").otherwise("ahead"), "weekday": F.dayofweek("date")})
    return (
        wanted.join(slots.select(*CELL, "date", "entries"), [*CELL, "date"], "left")
        .join(levels, ["run", *CELL], "left")
        .join(weekday_factors(history, levels), ["run", "line", "weekday"], "left")
        .select("line", "station", "date", "slot", "entries",
                F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("predicted"))
    )
