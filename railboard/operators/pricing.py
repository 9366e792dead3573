"""Advert prices computed in batch from the route-ordered slot rows, and reports on them.

A snapshot is one line's stations in one (date, slot). Its stations present
are numbered 1, 2, ... by route position, so an absent station leaves no gap,
and each is priced against the stations within two numbers of it. The
neighbourhood sums are a range window partitioned by the snapshot, so a shuffle
groups each snapshot (one line's stations, a bounded handful of rows) and no
task holds more than a slot of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railboard.functions.prices import (
    NEIGHBOUR_RADIUS,
    PRICE_DIGITS,
    billboard_price,
    in_coach_price,
)

SNAPSHOT_KEY = ["line", "date", "slot"]
PRICE_OUTPUT = ["line", "date", "slot", "id", "station", "entries", "exits", "price1", "price2"]

# Rank accuracy of approximate price quantiles: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 1000


def slot_prices(ordered: DataFrame, radius: int = NEIGHBOUR_RADIUS, scale: float = 1,
                digits: int | None = PRICE_DIGITS) -> DataFrame:
    """Both prices for every routed station in every snapshot."""
    numbered = ordered.withColumn(
        "id", F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy("route_pos")).cast("int"))
    near = Window.partitionBy(*SNAPSHOT_KEY).orderBy("id").rangeBetween(-radius, radius)
    e = F.col("entries").cast("double")
    x = F.col("exits").cast("double")
    sums = numbered.select(
        *SNAPSHOT_KEY, "id", "station", e.alias("entries"), x.alias("exits"),
        F.sum(e).over(near).alias("sum_entries"),
        F.sum(x).over(near).alias("sum_exits"),
    )
    return sums.select(
        *SNAPSHOT_KEY, "id", "station", "entries", "exits",
        in_coach_price("entries", "sum_entries", scale, digits).alias("price1"),
        billboard_price("entries", "exits", "sum_entries", "sum_exits", scale, digits).alias("price2"),
    )


def latest_slot_prices(prices: DataFrame) -> DataFrame:
    """Each line's prices in its most recent (date, slot).

    The newest slot per line comes from a one-row-per-line aggregate, joined
    back on the snapshot key.
    """
    newest = prices.groupBy("line").agg(F.max(F.struct("date", "slot")).alias("m")) \
        .select("line", F.col("m.date").alias("date"), F.col("m.slot").alias("slot"))
    return prices.join(newest, SNAPSHOT_KEY, "left_semi").select(*PRICE_OUTPUT)


def top_priced_stations(prices: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` stations by billboard price per line, date and slot; ties by station name.

    Stations without a billboard price are not ranked.
    """
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("price2"), F.asc("station"))
    return (
        prices.where(F.col("price2").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select(*SNAPSHOT_KEY, "rank", "station", "price1", "price2")
    )


def line_daily_prices(prices: DataFrame) -> DataFrame:
    """Per line and day: priced station-slots and the mean in-coach and billboard price."""
    return prices.groupBy("line", "date").agg(
        F.count(F.lit(1)).alias("station_slots"),
        F.count("price1").alias("priced"),
        F.avg("price1").alias("avg_price1"),
        F.avg("price2").alias("avg_price2"),
        F.max("price2").alias("max_price2"),
    )


def station_price_summary(prices: DataFrame) -> DataFrame:
    """Per line and station: slots, priced slots, and min, max and mean of the prices."""
    return prices.groupBy("line", "station").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count("price1").alias("priced"),
        F.min("price1").alias("min_price1"),
        F.max("price1").alias("max_price1"),
        F.avg("price1").alias("avg_price1"),
        F.avg("price2").alias("avg_price2"),
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Each station's in-coach price against its previous slot on the same line."""
    w = Window.partitionBy("line", "station").orderBy("date", "slot")
    prev = F.lag("price1").over(w)
    return prices.select(
        "line", "station", "date", "slot", "price1",
        prev.alias("prev_price1"),
    ).withColumn("change", F.col("price1") - F.col("prev_price1"))


def price_quantiles(prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per line: the number of priced rows and approximate median and 90th percentile."""
    priced = prices.where(F.col("price1").isNotNull())
    q = F.percentile_approx("price1", [0.5, 0.9], accuracy)
    return priced.groupBy("line").agg(F.count(F.lit(1)).alias("priced"), q.alias("q")) \
        .select("line", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def station_price_trend(rows: DataFrame) -> DataFrame:
    """Per topic and station: streamed records, priced ones, mean, max and latest in-coach price.

    The latest price is that of the station's row in the newest message
    (timestamp, partition, offset, then id), found with a partial ``max_by``.
    """
    order = F.struct("timestamp", "partition", "offset", "id")
    return rows.groupBy("topic", "station").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("price1").alias("priced"),
        F.avg("price1").alias("avg_price1"),
        F.max("price1").alias("max_price1"),
        F.max_by(F.struct("price1"), order)["price1"].alias("last_price1"),
    )
