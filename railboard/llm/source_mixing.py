"""Mix sources by temperature: weights are token shares raised to an exponent and normalised.

Exponent 1 keeps the natural shares, 0 makes all sources equal. The exponent
is found by bisection, so that the weights reach an entropy or no source is
repeated too often. Sources are then dealt out in passes. A whole pass takes
every document once; the last pass of a source takes its blocks in a random
order until its token budget is spent, and cuts the last block by document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from railboard.llm.tables import stored
from railboard.operators.joins import broadcast_if_bounded

PROBES = 15
ROUNDS = 6
BROADCAST_ROWS = 500_000


def _bisect(sizes: DataFrame, measure, enough) -> float:
    """The largest exponent in 0 to 1 that ``enough`` accepts, or 0.

    ``measure(exponent)`` is an aggregate over ``sizes``; each job evaluates
    ``PROBES`` exponents, which cuts the interval to a sixteenth.
    """
    low, high = 0.0, 1.0
    if enough(sizes.agg(measure(1.0)).first()[0]):
        return 1.0
    for _ in range(ROUNDS):
        at = [low + (high - low) * k / (PROBES + 1) for k in range(1, PROBES + 1)]
        found = [enough(x) for x in sizes.agg(*(measure(a).alias(f"at_{k}") for k, a in enumerate(at))).first()]
        good = found.index(False) if False in found else PROBES
        low, high = (at[good - 1] if good else low), (at[good] if good < PROBES else high)
    return low


def exponent_for_entropy(sizes: DataFrame, share: float) -> float:
    """Largest exponent whose weights have at least ``share`` of the highest possible entropy, over ``sizes(n_tokens)``."""
    n, largest = sizes.agg(F.count("*"), F.max("n_tokens")).first()
    part = F.col("n_tokens") / F.lit(float(largest or 1))

    def entropy(a):
        return F.log(F.sum(F.pow(part, F.lit(a)))) - a * F.sum(F.pow(part, F.lit(a)) * F.log(part)) / F.sum(F.pow(part, F.lit(a)))

    return _bisect(sizes, entropy, lambda x: x is None or x >= share * math.log(n) - 1e-12)


def exponent_for_repeats(sizes: DataFrame, most: float) -> float:
    """Smallest exponent with which no source is read more than ``most`` times while the largest is read once."""
    largest = sizes.agg(F.max("n_tokens")).first()[0] or 1
    repeats = lambda a: F.max(F.pow(F.lit(float(largest)) / F.col("n_tokens"), F.lit(a)))
    return 1 - _bisect(sizes, repeats, lambda x: x is None or x <= most + 1e-12)


def mix_sources(docs: DataFrame, n_tokens, max_repeats: float = 2.0, entropy: float | None = None, seed: int = 7) -> DataFrame:
    """Rows of ``docs(doc_id, source, ...)`` as often as the mix takes them, with ``n_tokens``, ``pass`` and ``block``.

    ``n_tokens`` is an expression for a document's tokens. The largest source
    is read exactly once and smaller ones as often as their weights ask, so no
    document is lost; a source is read at most ``max_repeats`` times, and
    ``entropy`` (a share of the highest possible) may ask for less evenness
    than that allows. A source's last pass stays within its budget by less
    than one document. A null source counts as the empty one. Documents without
    tokens, such as null texts, appear once. Repeated rows are mixed as
    separate documents. Input columns named like the three added are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_tokens", "pass", "block")
    n_blocks = max(1, math.isqrt(docs.count()))
    name = F.coalesce("source", F.lit(""))
    placed = docs.withColumns({"n_tokens": n_tokens.cast("long"), "block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_blocks))})
    # at most (number of sources) x sqrt(number of documents) rows
    blocks = stored(placed.groupBy(name.alias("name"), "block").agg(F.sum("n_tokens").alias("n_tokens")), "mixing-blocks")
    sizes = stored(blocks.groupBy("name").agg(F.sum("n_tokens").alias("n_tokens")).filter("n_tokens > 0"), "mixing-sources")
    exponent = exponent_for_repeats(sizes, max_repeats)
    if entropy is not None:
        exponent = max(exponent, exponent_for_entropy(sizes, entropy))
    largest = sizes.agg(F.max("n_tokens")).first()[0] or 1

    repeats = F.pow(F.lit(float(largest)) / F.col("n_tokens"), F.lit(1 - exponent))
    budgets = sizes.select("name", F.floor(repeats + 1e-9).alias("whole"), F.greatest(F.lit(0.0), (repeats - F.floor(repeats + 1e-9)) * F.col("n_tokens")).alias("budget"))
    shuffled = Window.partitionBy("name").orderBy(F.xxhash64("name", "block", F.lit(seed + 1)), "block")
    dealt = blocks.join(budgets, "name").withColumn("after", F.sum("n_tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)))
    left = F.col("budget") - (F.col("after") - F.col("n_tokens"))
    dealt = dealt.select("name", "block", (F.col("whole") + (F.col("after") <= F.col("budget")).cast("int")).alias("passes"),
                         F.when((left > 0) & (F.col("after") > F.col("budget")), left).alias("left"))
    dealt = stored(dealt, "mixing-budgets")
    rows = placed.withColumn("_name", name)
    # one block of a source, about the square root of its documents, is cut by document
    cut = rows.select("_name", "block", "doc_id", "n_tokens").join(
        broadcast_if_bounded(dealt.filter("left is not null").select(F.col("name").alias("_name"), "block", "left"), BROADCAST_ROWS), ["_name", "block"])
    inside = Window.partitionBy("_name", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id")
    cut = cut.withColumn("spent", F.sum("n_tokens").over(inside)).filter("spent <= left and n_tokens > 0").select("doc_id", F.lit(1).alias("extra")).distinct()
    cut = stored(cut, "mixing-cuts")
    passes = F.when(F.col("n_tokens") > 0, F.coalesce(F.col("passes"), F.lit(1)) + F.coalesce("extra", F.lit(0))).otherwise(1)
    return rows.join(broadcast_if_bounded(dealt.select(F.col("name").alias("_name"), "block", "passes"), BROADCAST_ROWS), ["_name", "block"], "left").join(
        broadcast_if_bounded(cut, BROADCAST_ROWS), "doc_id", "left").select(
        *docs.columns, "n_tokens", F.explode(F.sequence(F.lit(1), passes.cast("int"))).alias("pass"), "block")
