"""Text measurements against a plain recount, and policies read from the ledger."""

import random
import re
from collections import Counter

from railboard.llm.quality_rules import POLICIES, RULES, ablation, passes, quality_ledger


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_a_recount(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a a a a", "a b c a b c", "x\x0by\x0cz\x85w\xa0v", "\U0001f600 é #*$%&|<>", "l\nl \nl\n\n\nl", "word " * 20_000]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "#", "\r", "\U0001f600"]) for _ in range(rng.randrange(120))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, failed string")
    found = {r.doc_id: r for r in quality_ledger(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(text), repr(text[:80] if text else text)
    assert quality_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_agree_with_the_bits(spark):
    good = " ".join(f"word{k}" for k in range(60))
    texts = [good, good + " #" * 20, "few words", "a b c " * 30, None, good]
    ledger = quality_ledger(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    kept = {policy: {r.doc_id for r in ledger.filter(passes(policy)).collect()} for policy in POLICIES}
    assert kept == {"base": {0, 1, 5}, "v1": {0, 5}, "v2": {0, 5}}
    rows = [r.failed for r in ledger.collect()]
    for r in ablation(ledger).collect():
        bit, mask = 1 << list(RULES).index(r.rule), sum(1 << list(RULES).index(x) for x in POLICIES[r.policy])
        assert (r.fail, r.only_this) == (sum(bool(f & bit) for f in rows), sum(f & mask == bit for f in rows))
