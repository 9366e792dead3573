"""Label the words of texts by language with a linear-chain conditional random field.

A word's features are its first and last letters, its letter trigrams and the
word itself as a lexicon entry, all hashed into one weight table. Learned
transition weights say how languages follow each other, so words that several
languages share take the language of their surroundings. Forward-backward over
each line gives every word's probabilities, and their mean names the text's
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from railboard.llm.text_units import ragged
from railboard.llm.words import LOWER, SMALL_SLICE_BYTES, Words, mix, text_slices, words_of
from railboard.llm.worker_memory import releasing

UNKNOWN = "und"
TABLE = 1 << 17
SAMPLE_DOCS = 400
SAMPLE_PARTS = 64
SAMPLE_CHARS = 50_000
STRETCH = 12
SEQUENCE = 96
EPOCHS = 4
RATE = 0.3
LEAST_KNOWN = 2 / 3


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features: three for each word, and trigrams with the number of them in each word."""
    size = words.ends - words.starts
    data = LOWER[np.append(words.data, np.zeros(3, np.uint8))].astype(np.uint64)
    trigram = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    short = np.where(size < 3, (np.uint64(1) << (np.uint64(8) * size.clip(0, 3).astype(np.uint64))) - np.uint64(1), np.uint64(0xFFFFFF))
    first = trigram[words.starts] & short
    last = trigram[np.maximum(words.ends - 3, words.starts)] & short
    fixed = np.stack([mix(first + np.uint64(1 << 24)), mix(last + np.uint64(2 << 24)), words.hashes], 1)
    count = np.maximum(size - 2, 0)
    spread = (trigram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)
    return (fixed % np.uint64(TABLE)).astype(np.int64), spread[ragged(words.starts, count)].astype(np.int64), count


def emissions(table: np.ndarray, fixed: np.ndarray, inner: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Each word's score for each label; trigrams count by their mean."""
    out = table[fixed[:, 0]] + table[fixed[:, 1]] + table[fixed[:, 2]]
    some = np.flatnonzero(count)
    if len(some):
        begin = np.cumsum(count) - count
        out[some] += np.add.reduceat(table[inner], begin[some], axis=0) / count[some, None].astype(np.float32)
    return out


def marginals(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word by forward-backward, and the expected transitions.

    All sequences advance together, the longest first, so a step touches only
    those that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    going = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    now = None
    for t, n in enumerate(going):
        at = starts[:n] + t
        now = emit[at] if now is None else (now[:n] @ step) * emit[at]
        now /= now.sum(1, keepdims=True)
        forward[at] = now
    pairs = np.zeros_like(step)
    for t in range(len(going) - 2, -1, -1):
        at = starts[: going[t + 1]] + t
        ahead = emit[at + 1] * backward[at + 1]
        now = ahead @ step.T
        total = (forward[at] * now).sum(1, keepdims=True)
        pairs += (forward[at] / total).T @ ahead * step
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), pairs


def _usual_words(words: Words, label: np.ndarray, k: int) -> list[tuple[np.ndarray, float]]:
    """For each label the words that several of its texts have, and the share of a new text's words that they usually make up."""
    text = np.repeat(np.arange(len(label)), np.diff(words.bounds))
    out = []
    for j in range(k):
        own = label[text] == j
        hashes, place = np.unique(words.hashes[own], return_inverse=True)
        pairs = np.unique(np.stack([place, text[own]]), axis=1)
        texts = np.bincount(pairs[0], minlength=len(hashes))
        # for one of these texts, a word counts if it would without that text
        out.append((hashes[texts > 1], float((texts[place] > 2).mean()) if len(place) else 0.0))
    return out


class LanguageCrf:
    def __init__(self, labels: list[str], table: np.ndarray, transitions: np.ndarray, usual: list[tuple[np.ndarray, float]]):
        self.labels, self.table, self.transitions, self.usual = labels, table, transitions, usual

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], seed: int = 0) -> LanguageCrf:
        """Learn from whole texts of one language each.

        Stretches of about a dozen words from different texts are strung
        together, so that the transitions are learned from switches as well.
        """
        labels, rng = sorted(set(langs)), np.random.default_rng(seed)
        k = len(labels)
        words = words_of(pa.array(texts, pa.large_string()))
        fixed, inner, count = word_features(words)
        begin = np.cumsum(count) - count
        gold = np.repeat(np.searchsorted(labels, langs), np.diff(words.bounds))
        table, transitions = np.zeros((TABLE, k), np.float32), np.zeros((k, k), np.float32)
        table_sum, transition_sum = np.full_like(table, 1e-3), np.full_like(transitions, 1e-3)
        cuts = np.unique(np.concatenate([words.bounds, np.flatnonzero(rng.random(len(gold)) < 1 / STRETCH)]))
        starts, sizes = cuts[:-1], np.diff(cuts)
        for _ in range(EPOCHS):
            mixed = rng.permutation(len(starts))
            flat = ragged(starts[mixed], sizes[mixed])
            for a in range(0, len(flat), 256 * SEQUENCE):
                at = flat[a : a + 256 * SEQUENCE]
                first = np.arange(0, len(at), SEQUENCE)
                length = np.diff(np.append(first, len(at)))
                own = inner[ragged(begin[at], count[at])]
                found, pairs = marginals(emissions(table, fixed[at], own, count[at]), transitions, first, length)
                error = -found
                error[np.arange(len(at)), gold[at]] += 1
                inside = np.setdiff1d(np.arange(len(at) - 1), first[1:] - 1)
                seen = np.bincount(gold[at[inside]] * k + gold[at[inside + 1]], minlength=k * k).reshape(k, k)
                change = (seen - pairs) / len(first)
                transition_sum += change**2
                transitions += RATE * change / np.sqrt(transition_sum)
                features = np.concatenate([fixed[at].T.ravel(), own])
                part = np.concatenate([np.tile(error, (3, 1)), np.repeat(error / np.maximum(count[at], 1)[:, None], count[at], 0)])
                change = np.stack([np.bincount(features, part[:, j], TABLE) for j in range(k)], 1).astype(np.float32)
                table_sum += change**2
                table += RATE * change / np.sqrt(table_sum)
        return cls(labels, table, transitions, _usual_words(words, np.searchsorted(labels, langs), k))

    def label_words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of some texts and each one's probability of every label."""
        words = words_of(texts)
        if not len(words.starts):
            return words, np.zeros((0, len(self.labels)), np.float32)
        line = np.cumsum(words.data == 10)[words.starts]
        new = np.concatenate([[True], line[1:] != line[:-1]])
        new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        starts = np.flatnonzero(new)
        scores = emissions(self.table, *word_features(words))
        return words, marginals(scores, self.transitions, starts, np.diff(np.append(starts, len(new))))[0]

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """Each text's language and the mean probability that its words are of it."""
        for a, b in text_slices(texts, SMALL_SLICE_BYTES):
            part = texts[a:b]
            words, found = self.label_words(part)
            sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(found, 0, np.float64)])
            means = (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)[:, None]
            for text, mean in zip(part, means):
                if not any(map(str.isalpha, text.as_py() or "")):
                    yield UNKNOWN, 0.0
                else:
                    yield self.labels[int(mean.argmax())], float(min(1.0, max(0.0, mean.max())))


    def is_learned(self, texts: pa.Array) -> Iterator[bool]:
        """Whether each text is in one of the learned languages, however many there are.

        It is not if it has no letter, or if clearly less than two thirds as many of
        its words as usual are known in the language predicted for it.
        """
        found = self.predict(texts)
        for a, b in text_slices(texts, SMALL_SLICE_BYTES):
            words = words_of(texts[a:b])
            n = np.diff(words.bounds)
            langs = np.array([-1 if x == UNKNOWN else self.labels.index(x) for x, _ in islice(found, b - a)])
            label, hits = np.repeat(langs, n), np.zeros(len(words.hashes), np.int64)
            for j in np.unique(langs[langs >= 0]):
                own = np.flatnonzero(label == j)
                hits[own] = np.isin(words.hashes[own], self.usual[j][0])
            total = np.concatenate([[0], np.cumsum(hits)])
            share = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(n, 1)
            usual = np.array([u for _, u in self.usual])[langs]
            yield from ((langs >= 0) & (share + 2 * np.sqrt(usual * (1 - usual) / np.maximum(n, 1)) >= LEAST_KNOWN * usual)).tolist()


def fit_languages(labelled: DataFrame) -> LanguageCrf | None:
    """Learn from at most ``SAMPLE_DOCS`` rows of each language of ``labelled(doc_id, text, lang)``.

    Rows are chosen by a hash of their id, texts of up to ``SAMPLE_CHARS``
    characters first. Of a longer text, so many from its middle are used. None
    if there are no labelled texts.
    """
    size = F.length("text")
    usable = labelled.filter(F.col("lang").isNotNull() & (size > 0))
    chosen = usable.select("doc_id", "lang", (size > SAMPLE_CHARS).alias("long"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SAMPLE_PARTS)).alias("part"))
    # first among a part of a language's rows, so that no task ranks all rows of a common language
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("long", F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_DOCS)
    middle = F.substring("text", F.greatest(F.lit(1), F.floor((size - SAMPLE_CHARS) / 2).cast("int")), F.lit(SAMPLE_CHARS))
    rows = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select(middle.alias("text"), "lang").orderBy("lang", "text").toArrow()
    if not len(rows):
        return None
    return LanguageCrf.fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def predict_languages(docs: DataFrame, model: LanguageCrf | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text only.

    Null texts and texts without a letter get ``und`` and 0, as does every text
    if there is no model. Repeated rows each get a row. Input columns named
    like the two added are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @releasing
    def run(batches):
        model = shared.value
        for batch in batches:
            found = list(model.predict(batch.column("text"))) if model else [(UNKNOWN, 0.0)] * len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = docs.schema
    return docs.mapInArrow(run, type(schema)(list(schema.fields)).add("lang_pred", "string").add("score", "double"))


def keep_learned_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @releasing
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(list(shared.value.is_learned(batch.column("text"))), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
