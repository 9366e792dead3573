"""Score texts with a hashed maximum-entropy language model, trained by distributed gradient steps.

A word is predicted through a tree of classes, by a softmax over the children of
each node on its way. The tree goes by frequency: of a node's 16 children 8 are
words and 8 are classes, so that common words are reached in few steps. Each
softmax adds up the logarithm of the children's shares in the training texts and
a weight per child from two context features: the word before (an n-gram) and
the word two before (a skip). Features are hashed, together with the node, into
a table.

Words beyond the tree are one child of the root. Within it they go by their
counts in all training texts, with one added, as do words never seen. Both the
tree and the weight table grow with the cube root of the training texts' words,
so that they fit into every task at any size.

Every task learns on its own texts, one pass over all their words; the tasks'
weights are then averaged, each by how often its feature occurred.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from railboard.llm.gram_counts import text_blocks, with_counts
from railboard.llm.tables import stored
from railboard.llm.words import mix, text_slices, words_of

FAN = 8
CHILDREN = 2 * FAN
RARE = FAN
STEPS = 1 << 14
SMALLEST_STEPS = 256
WEIGHT_BLOCKS = 64
RATE = 0.1
END_WORD = np.uint64(0x5BD1E995A5A5A540)
ODD = np.uint64(0x9E3779B97F4A7C15)
#: The share of a missing child, as a logarithm: lost in any sum, but not so small that its power takes long.
NONE = np.float32(-60)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of each text and one end token after it, and the bounds of the texts."""
    words = words_of(texts)
    return np.insert(words.hashes, words.bounds[1:], END_WORD), words.bounds + np.arange(len(words.bounds))


def contexts(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two context features for each token; there is nothing before a text's first."""
    before = np.concatenate([np.zeros(2, np.uint64), ids])
    one, two = before[1:-1].copy(), before[:-2].copy()
    starts = bounds[:-1]
    one[starts] = two[starts] = 0
    two[starts[np.diff(bounds) > 1] + 1] = 0
    return np.stack([mix(one + np.uint64(1)), mix(two * np.uint64(3) + np.uint64(2))])


class Lexicon(NamedTuple):
    """The words of the tree, by hash, with their ranks by frequency, and the shares of every node's children."""

    words: np.ndarray
    ranks: np.ndarray
    shares: np.ndarray
    tokens: int
    distinct: int
    rare: int
    bits: int

    @classmethod
    def of(cls, top: np.ndarray, counts: np.ndarray, tokens: int, distinct: int) -> Lexicon:
        """``top`` are the most frequent words, most frequent first, with their counts."""
        nodes = -(-max(1, len(top)) // FAN)
        mass = np.zeros((nodes, CHILDREN))
        mass.ravel()[np.arange(len(top)) // FAN * CHILDREN + np.arange(len(top)) % FAN] = counts
        rare = tokens - int(counts.sum()) + distinct - len(top) + 1
        mass[0, RARE] = rare
        # a node's children have larger numbers than the node
        for node in range(nodes - 1, 0, -1):
            mass[node // FAN, FAN + node % FAN] = mass[node].sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            shares = np.where(mass > 0, np.log(mass / mass.sum(1, keepdims=True)), NONE).astype(np.float32)
        order = np.argsort(top)
        return cls(top[order], order.astype(np.int64), shares, tokens, distinct, rare, table_bits(tokens))

    def ranks_of(self, ids: np.ndarray) -> np.ndarray:
        """Each token's rank, or -1 beyond the tree."""
        if not len(self.words):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        return np.where(self.words[at] == ids, self.ranks[at], -1)


def table_bits(tokens: int) -> int:
    """The table of weights has about 128 rows per cube root of the training tokens, and 32,768 at least."""
    return max(15, round(7 + np.log2(max(1, tokens)) / 3))


def path_steps(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead to each token: its place among the tokens, the node and the child."""
    known = ranks >= 0
    at, node = np.arange(len(ranks)), np.where(known, ranks // FAN, 0)
    steps = [(at, node, np.where(known, ranks % FAN, RARE))]
    while True:
        deep = node > 0
        at, node = at[deep], node[deep]
        if not len(at):
            return tuple(map(np.concatenate, zip(*steps)))
        steps.append((at, node // FAN, FAN + node % FAN))
        node = node // FAN


def buckets(features: np.ndarray, nodes: np.ndarray, bits: int) -> np.ndarray:
    """The rows of the weight table for the features of some steps."""
    return ((features + nodes.astype(np.uint64) * ODD) * ODD >> np.uint64(64 - bits)).astype(np.int64)


def odds(shares: np.ndarray, weights: np.ndarray, nodes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each step a number in proportion to each child's probability, and the sum of these numbers."""
    out = shares.take(nodes, 0, mode="clip")
    for row in rows:
        out += weights.take(row, 0, mode="clip")
    out -= out.max(1, keepdims=True)
    np.exp(out, out=out)
    return out, out.sum(1)


def tree_scores(lexicon: Lexicon, weights: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's log probability down to its leaf, and which tokens are in the tree."""
    features, ranks = contexts(ids, bounds), lexicon.ranks_of(ids)
    at, nodes, children = path_steps(ranks)
    out = np.zeros(len(at))
    for i in range(0, len(at), STEPS):
        part = slice(i, i + STEPS)
        found, total = odds(lexicon.shares, weights, nodes[part], buckets(features[:, at[part]], nodes[part], lexicon.bits))
        out[part] = found[np.arange(len(found)), children[part]] / total
    return np.bincount(at, np.log(np.maximum(out, 1e-30)), len(ids)), ranks >= 0


class Learner:
    """Weights learned by gradient steps, their size adapted to each feature's past gradients."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, size = lexicon, 1 << lexicon.bits
        self.weights, self.squares, self.seen = np.zeros((size, CHILDREN), np.float32), np.full(size, 1e-2, np.float32), np.zeros(size, np.int64)
        self.place = np.zeros(size, np.int64)

    def learn(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        features = contexts(ids, bounds)
        at, nodes, children = path_steps(self.lexicon.ranks_of(ids))
        # small texts are cut finer, so that they too give many gradient steps
        size = min(STEPS, max(SMALLEST_STEPS, len(at) // 64))
        for i in range(0, len(at), size):
            node, child = nodes[i : i + size], children[i : i + size]
            rows = buckets(features[:, at[i : i + size]], node, self.lexicon.bits)
            error, total = odds(self.lexicon.shares, self.weights, node, rows)
            error /= -total[:, None]
            error[np.arange(len(child)), child] += 1
            flat = rows.ravel()
            count = np.bincount(flat, minlength=len(self.seen))
            own = np.flatnonzero(count)
            self.place[own] = np.arange(len(own))
            at_row = self.place[flat]
            # one child after another, each in a row of its own
            change, each = np.empty((CHILDREN, len(own)), np.float32), np.empty((len(rows), len(child)))
            for k, e in enumerate(np.ascontiguousarray(error.T)):
                each[:] = e
                change[k] = np.bincount(at_row, each.ravel(), len(own))
            change = np.ascontiguousarray(change.T)
            self.squares[own] += np.einsum("ij,ij->i", change, change) / CHILDREN
            change *= (RATE / np.sqrt(self.squares[own]))[:, None]
            self.weights[own] += change
            self.seen += count


def count_words(texts: DataFrame) -> DataFrame:
    """``(token, n)`` of every distinct token of ``texts(text)``."""
    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                ids, n = np.unique(tokens_of(batch.column("text")[a:b])[0], return_counts=True)
                yield pa.record_batch([pa.array(ids.view(np.int64)), pa.array(n, pa.int64())], ["token", "n"])

    return texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def read_lexicon(counts: DataFrame) -> Lexicon:
    """The tree over the most frequent words of ``counts(token, n)``, about 16 per cube root of all tokens and 4,096 at least."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(max(4096, round(16 * tokens ** (1 / 3)))).toArrow()
    return Lexicon.of(np.asarray(top.column("token").combine_chunks()).view(np.uint64), np.asarray(top.column("n").combine_chunks()), tokens, distinct)


def train(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Weights after one pass over all of ``texts(text)``, averaged over its partitions."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    rows = (1 << lexicon.bits) // WEIGHT_BLOCKS
    schema = "block long, part long, seen binary, weights binary"

    def blocks(part: int, seen: np.ndarray, weights: np.ndarray):
        cuts = range(0, len(seen), rows)
        return [pa.array(np.arange(len(cuts))), pa.array(np.full(len(cuts), part)), pa.array([seen[k : k + rows].astype(np.float32).tobytes() for k in cuts], pa.binary()),
                pa.array([weights[k : k + rows].astype(np.float16).tobytes() for k in cuts], pa.binary())]

    def learn(batches):
        learner = Learner(shared.value)
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                learner.learn(*tokens_of(batch.column("text")[a:b]))
        if learner.seen.any():
            yield pa.record_batch(blocks(TaskContext.get().partitionId() % 64, learner.seen, learner.weights), ["block", "part", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        seen, total = np.zeros((rows, 1), np.float32), np.zeros((rows, CHILDREN), np.float32)
        for n, weights in zip(table.column("seen"), table.column("weights")):
            n = np.frombuffer(n.as_py(), np.float32)[:, None]
            seen += n
            total += n * np.frombuffer(weights.as_py(), np.float16).reshape(rows, CHILDREN)
        return pa.table({"block": table.column("block")[:1], "part": table.column("part")[:1], "seen": pa.array([seen.tobytes()], pa.binary()),
                         "weights": pa.array([(total / np.maximum(seen, 1)).astype(np.float16).tobytes()], pa.binary())})

    means = texts.select("text").mapInArrow(learn, schema).groupBy("block", "part").applyInArrow(average, schema)
    out = np.zeros((1 << lexicon.bits, CHILDREN), np.float32)
    for block, weights in means.groupBy("block").applyInArrow(average, schema).select("block", "weights").collect():
        out[block * rows : (block + 1) * rows] = np.frombuffer(weights, np.float16).reshape(rows, CHILDREN)
    return out


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every row of ``docs(doc_id, text)``, learning from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in
    the training texts), ``train_tokens``, ``base_score`` (unigrams with one
    added to each count) and ``score`` (the model's). Null and empty texts are
    an end token. Repeated rows each get a row. With no training text every
    word is unknown and both scores are as of a single, unseen word.
    """
    learned = docs.filter(training).select("text")
    lexicon = read_lexicon(stored(count_words(learned), "word-counts"))
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, train(learned, lexicon)))

    def score(texts: pa.Table, ids: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> pa.Table:
        lexicon, weights = shared.value
        logs, inside = tree_scores(lexicon, weights, ids, bounds)
        logs += np.where(inside, 0, np.log((counts + 1) / lexicon.rare))
        add = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": pa.array(np.diff(bounds)), "n_known": add((counts > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(texts), lexicon.tokens)), "base_score": add(np.log10((counts + 1) / (lexicon.tokens + lexicon.distinct + 1))),
            "score": add(logs / np.log(10))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_counts(text_blocks(docs, training), tokens_of, score,
                       f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double", lexicon.distinct)
