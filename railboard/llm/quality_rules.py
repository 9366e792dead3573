"""A ledger of text quality rules.

Every rule is evaluated once per document and leaves a bit, next to the
measurements it used. Policies are sets of bits, kept by version, so changing
which rules reject, or asking what each rule costs, needs the ledger only and
never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railboard.llm.text_columns import SPACES, count_without, let, words

SYMBOLS = "#*$%&|<>"

# a document fails a rule where its condition holds; a rule's place is its bit, so new rules go last
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
}
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols"),
    "v2": tuple(RULES),
}
CURRENT = "v2"


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_window_words(found: Column) -> Column:
    """Words that lie in a 3-word window found at least twice among the words ``found``."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        twice = let(placed, lambda all_: F.filter(all_, lambda x, k: same(F.get(all_, k - 1), x) | same(F.get(all_, k + 1), x)))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    # most texts repeat no window, which a set of the hashes shows at once
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def measurements(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: count_without(line, SPACES) > 0)
    return {
        "by_words": let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))),
        "by_lines": let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))),
        "word_chars": count_without(text, SPACES),
        "n_symbols": F.length(text) - count_without(text, SYMBOLS),
    }


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failed``, a bit for each of ``RULES`` that the text fails.

    Null and empty texts have no words and measure 0. Repeated rows each get a
    row. Columns of ``docs`` that have the name of a result column are replaced.
    """
    found = measurements(F.col("text"))
    names = {"n_words": "by_words.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_lines": "by_lines.n_lines",
             "n_dup_lines": "by_lines.n_dup_lines", "n_repeat_words": "by_words.n_repeat_words"}
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (*names, "failed", "_found")]
    measured = docs.select(*kept, F.struct(*(x.alias(n) for n, x in found.items())).alias("_found"))
    flat = measured.select(*kept, *(F.col(f"_found.{at}").cast("long").alias(n) for n, at in names.items()))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return flat.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row fails none of the rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only this rule of the policy rejects."""
    counts = ledger.groupBy("failed").count()
    rows = [(policy, rule, policy_mask(policy), 1 << list(RULES).index(rule)) for policy, rules in POLICIES.items() for rule in rules]
    layout = F.array(*(F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(m).alias("mask"), F.lit(b).alias("bit")) for p, r, m, b in rows))
    each = counts.select("failed", "count", F.inline(layout))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")
    return each.groupBy("policy", "rule").agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("fail"),
                                              F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("only_this"))
