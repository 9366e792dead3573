"""The language model's counts against a recount, and both text models on texts they have not seen."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railboard.llm.gram_counts import text_blocks, with_counts
from railboard.llm.language_crf import SAMPLE_CHARS, LanguageCrf, fit_languages, predict_languages
from railboard.llm.maxent_lm import FAN, Learner, Lexicon, buckets, contexts, score_texts, tokens_of, tree_scores

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}


def made_up_text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 5))) for _ in range(words))


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_language_model_counts_and_scores(spark):
    rng = random.Random(1)
    texts = [None, "", "A a É é", "never seen", *("the cat sat on the mat " * rng.randrange(5, 9) for _ in range(60))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    held_out = {k for k in range(len(texts)) if k % 5 == 3}
    known = Counter(t for k, text in enumerate(texts) if k not in held_out for t in tokens(text))
    total, distinct = sum(known.values()), len(known)
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 3).collect()}
    assert set(found) == set(range(len(texts)))
    for k, text in enumerate(texts):
        own, r = tokens(text), found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in known for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((known[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0
    assert all(found[k].score > found[k].base_score for k in held_out if k > 3)


def test_words_of_one_ending_depend_on_the_words_before(spark):
    rng = random.Random(3)
    # made-up words that share an ending, so that only the word itself tells them apart
    names = ["".join(rng.choices("bcdfgklmnprstvz", k=6)) + "ing" for _ in range(3000)]
    follows = dict(zip(names, names[1:] + names[:1]))
    texts = [" ".join(f"{a} {follows[a]}" for a in rng.choices(names, k=60)) for _ in range(600)]
    shuffled = [" ".join(rng.sample(t.split(), 120)) for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id").between(40, 599)).collect()}
    assert all(found[k] > found[600 + k] + 20 for k in range(40))


def plain_chance(lexicon, weights, words, ids):
    """The last token's probability, by one softmax after another in plain Python."""
    features = [int(x) for x in contexts(np.array(ids, np.uint64), np.array([0, len(ids)]))[:, -1]]
    rank, chance, steps = words.index(ids[-1]) if ids[-1] in words else -1, 1.0, []
    if rank < 0:
        steps = [(0, FAN)]
    else:
        node, child = divmod(rank, FAN)
        steps = [(node, child)]
        while node:
            steps.append((node // FAN, FAN + node % FAN))
            node //= FAN
    for node, child in steps:
        rows = [int(buckets(np.array([f], np.uint64), np.array([node]), lexicon.bits)[0]) for f in features]
        scores = [math.exp(lexicon.shares[node, k] + sum(float(weights[r, k]) for r in rows)) for k in range(2 * FAN)]
        chance *= scores[child] / sum(scores)
    return chance


def test_scores_are_softmaxes_of_trained_weights_and_add_up_to_one():
    rng = np.random.default_rng(5)
    words = list(range(1, 101))
    lexicon = Lexicon.of(np.array(words, np.uint64), np.arange(200, 100, -1), 20_000, 110)
    learner = Learner(lexicon)
    for _ in range(30):
        learner.learn(rng.integers(1, 111, 500).astype(np.uint64), np.array([0, 200, 200, 500]))
    assert np.abs(learner.weights).max() > 0.01
    for start in ([], [5], [5, 6], [99, 7, 108]):
        total = 0
        for word in [*words, 500]:
            ids = [*start, word]
            logs, inside = tree_scores(lexicon, learner.weights, np.array(ids, np.uint64), np.array([0, len(ids)]))
            assert math.exp(logs[-1]) == pytest.approx(plain_chance(lexicon, learner.weights, words, ids), rel=1e-4)
            assert inside[-1] == (word != 500)
            total += math.exp(logs[-1])
        assert total == pytest.approx(1, abs=1e-4)


def test_languages_of_texts_and_of_words_in_mixed_text(spark):
    rng = random.Random(2)
    langs = ["aa", "bb"] * 60
    model = LanguageCrf.fit([made_up_text(rng, x) for x in langs], langs)
    rows = [(k, made_up_text(rng, x), x) for k, x in enumerate(langs)] + [(900, None, "und"), (901, "12 !", "und"), (901, "12 !", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = predict_languages(docs, model).join(docs.select("doc_id", F.col("score").alias("true")).distinct(), "doc_id").collect()
    assert len(found) == len(rows) and all(r.lang_pred == r.true and 0 <= r.score <= 1 for r in found)
    _, chances = model.label_words(pa.array([made_up_text(rng, "aa", 20) + " " + made_up_text(rng, "bb", 20)]))
    assert (chances.argmax(1) == [0] * 20 + [1] * 20).mean() >= 0.9
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_told_apart():
    rng = random.Random(4)
    # made-up languages: each has its own few hundred words, of which some are common
    syllables = {"aa": "ka to mi", "bb": "sch ung er", "cc": "ka ung lo", "dd": "mi er vu"}
    lexicon = {x: ["".join(rng.choices(s.split(), k=rng.randrange(3, 7))) for _ in range(300)] for x, s in syllables.items()}
    text = lambda x: " ".join(rng.choices(lexicon[x], [1 / (k + 1) for k in range(300)], k=60))
    for learned in (["aa"], ["aa", "bb"]):
        model = LanguageCrf.fit([text(x) for x in learned * 60], learned * 60)
        assert all(model.is_learned(pa.array([text(x) for x in learned * 20])))
        assert not any(model.is_learned(pa.array([None, "12 !", *(text(x) for x in ["cc", "dd"] * 20)])))


def test_languages_of_many_texts_take_little_memory():
    rng = random.Random(8)
    known = [made_up_text(rng, x) for x in ["aa", "bb"] * 20]
    model = LanguageCrf.fit(known, ["aa", "bb"] * 20)
    texts = pa.array([" ".join(rng.choices(known[::2], k=8)) for _ in range(4_000_000 // len(" ".join(known[:16:2])))])
    next(model.is_learned(texts[:1]))  # tables that are made once
    tracemalloc.start()
    try:
        assert len(list(model.is_learned(texts))) == len(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 25 * texts.nbytes


def test_a_language_with_long_texts_only_is_learned(spark):
    rng = random.Random(5)
    rows = [(k, made_up_text(rng, "aa"), "aa") for k in range(30)] + [(k, made_up_text(rng, "bb", 9000), "bb") for k in range(30, 33)]
    assert all(len(text) > SAMPLE_CHARS for k, text, _ in rows if k >= 30)
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [x for x, _ in model.predict(pa.array([made_up_text(rng, "aa"), made_up_text(rng, "bb")]))] == ["aa", "bb"]


def test_texts_are_split_into_words_once_for_counts_and_once_for_scores(spark, scratch):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (3, "b c")], "doc_id long, text string")

    def keys_of(texts):
        with open(f"{scratch}/calls", "a") as f:
            f.write("x")
        return tokens_of(texts)

    def result(texts, keys, bounds, counts):
        assert (keys == tokens_of(texts.column("text").combine_chunks())[0]).all()
        return pa.table({"doc_id": texts.column("doc_id"), "counts": pa.array(np.split(counts.astype(np.int64), bounds[1:-1]), pa.list_(pa.int64()))})

    blocks = text_blocks(docs.coalesce(1), F.col("doc_id") < 3)
    found = {r.doc_id: r.counts for r in with_counts(blocks, keys_of, result, "doc_id long, counts array<long>", 4).collect()}
    assert found == {1: [2, 1, 2, 2], 2: [2], 3: [1, 0, 2]}
    with open(f"{scratch}/calls") as f:
        assert len(f.read()) == 2
