"""Positions of rows in a large ordered group, computed without one big sort.

A line's slot rows ordered by (date, slot, station) would need a window over
the whole line, which puts its entire history in one task. Instead the
ordering is split into a *block* key (e.g. date and slot) and an in-block key
(e.g. station): rows are ranked inside their block, which is small, and each
block gets the number of rows in earlier blocks from a per-block count table,
which has one row per block. Both steps partition by more than the group, so
no task ever holds a whole line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_in_group(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    within: Sequence[str | Column],
    name: str = "seq",
    base: int = 1,
) -> DataFrame:
    """Add ``name``: the rank of each row within ``group`` ordered by ``block`` then ``within``.

    Ranks start at ``base`` and are dense row numbers (ties in ``within`` are
    broken arbitrarily, so callers pass keys that are unique in a block).
    ``df`` is read twice (rows and block counts); jobs pass an input that is
    cheap to read again, such as a materialized grid.
    """
    group, block = list(group), list(block)
    in_block = Window.partitionBy(*group, *block).orderBy(*within)
    ranked = df.withColumn("_rank_in_block", F.row_number().over(in_block))
    earlier = Window.partitionBy(*group).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        df.groupBy(*group, *block).agg(F.count(F.lit(1)).alias("_block_rows"))
        .withColumn("_before", F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0)))
        .drop("_block_rows")
    )
    return (
        ranked.join(blocks, on=[*group, *block], how="inner")
        .withColumn(name, (F.col("_before") + F.col("_rank_in_block") + F.lit(base - 1)).cast("bigint"))
        .drop("_before", "_rank_in_block")
    )
