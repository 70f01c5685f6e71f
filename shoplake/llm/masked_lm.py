"""Masked pseudo-likelihood: how well each word of a text fits between its neighbours.

A small network predicts every word from the words on both of its sides. The sum
of the log-probabilities scores the text: fluent text scores higher per word
than word lists, boilerplate fragments or noise.

Words are predicted in two steps, so that the softmax stays small: first the
word's class from its neighbours, then the word within its class by its count in
the corpus. Frequent words are classes of their own; the others share classes of
similar frequency. Words are counted by a hash into ``SLOTS`` slots.

The counts cover every document, and every word of every document is a training
target once. Each task trains the network on its share of the words, and the
results are averaged, in several rounds.

NULL and empty texts have no words, a sum of zero and no mean. Every row is
scored, repeated or not; other columns are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columns import slices
from shoplake.llm.shingles import word_hashes

SLOTS = 1 << 18
WORD_CLASSES, SHARED_CLASSES = 96, 32
CLASSES = WORD_CLASSES + SHARED_CLASSES
NEIGHBOURS = (-2, -1, 1, 2)
HIDDEN = 32
ROUNDS = 3
BATCH = 256


class Vocabulary(NamedTuple):
    """For each slot, its class and the log-probability of its words within the class."""

    classes: np.ndarray
    within: np.ndarray


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, rows = word_hashes(column)[:2]
    return (words % np.uint64(SLOTS)).astype(np.int64), rows


def count_words(docs: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each slot."""
    def run(batches):
        counts = np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(_slots(batch.column("text"))[0], minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Classes by falling frequency; a slot that was never seen counts as seen once."""
    counts = np.maximum(counts, 1).astype(float)
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(SLOTS, np.int64)
    classes[order[:WORD_CLASSES]] = np.arange(WORD_CLASSES)
    mass = np.cumsum(counts[order[WORD_CLASSES:]])
    classes[order[WORD_CLASSES:]] = WORD_CLASSES + np.minimum(mass / mass[-1] * SHARED_CLASSES, SHARED_CLASSES - 1).astype(int)
    return Vocabulary(classes, np.log(counts / np.bincount(classes, counts, CLASSES)[classes]))


def _contexts(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The neighbours' classes of every word; ``CLASSES`` stands for a place outside the text."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    around = np.full((len(NEIGHBOURS), len(classes)), CLASSES)
    for side, shift in zip(around, NEIGHBOURS):
        here, there = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
        side[here] = np.where(row[here] == row[there], classes[there], CLASSES)
    return around


class Network:
    """Sum of neighbour vectors, a hidden layer, and a softmax over the classes."""

    shapes = ((len(NEIGHBOURS), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [math.prod(s) for s in self.shapes]
        if weights is None:
            weights = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.weights = np.array(weights, np.float32)
        ends = np.cumsum(sizes)
        self.near, self.near_bias, self.out, self.out_bias = (
            self.weights[end - size:end].reshape(shape) for end, size, shape in zip(ends, sizes, self.shapes))
        self.past = [np.full(shape, 1e-3, np.float32) for shape in self.shapes]

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(vectors[side] for vectors, side in zip(self.near, around)) + self.near_bias)

    def log_probability(self, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of each word's class, given its neighbours."""
        found = np.empty(len(classes), np.float32)
        for i in range(0, len(classes), 4096):
            scores = self._hidden(around[:, i:i + 4096]) @ self.out + self.out_bias
            right = scores[np.arange(len(scores)), classes[i:i + 4096]]
            found[i:i + 4096] = right - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found

    def train(self, around: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """One pass of stochastic gradient descent in batches, with steps scaled by past gradients."""
        for i in range(0, len(classes), BATCH):
            sides, right = around[:, i:i + BATCH], classes[i:i + BATCH]
            hidden = self._hidden(sides)
            error = np.exp(hidden @ self.out + self.out_bias)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(right)), right] -= 1
            error /= len(right)
            back = (error @ self.out.T) * (1 - hidden * hidden)
            chosen = np.arange(CLASSES + 1)[:, None] == sides[:, None, :]
            slopes = chosen.astype(np.float32) @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)
            for p, slope, seen in zip((self.near, self.near_bias, self.out, self.out_bias), slopes, self.past):
                seen += slope * slope
                p -= rate * slope / np.sqrt(seen)


def write_windows(docs: DataFrame, words: Vocabulary, path: str) -> DataFrame:
    """Store what all training windows are made of: the class of every word, a byte each, and where texts begin."""
    def run(batches):
        for batch in slices(batches):
            slot, rows = _slots(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([words.classes[slot].astype(np.uint8).tobytes()], pa.binary()),
                                              pa.array([rows.astype(np.int64).tobytes()], pa.binary())], ["classes", "rows"])

    docs.select("text").mapInArrow(run, "classes binary, rows binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def train(windows: DataFrame, rounds: int = ROUNDS) -> Network:
    """Average what all tasks learn from their windows, ``rounds`` times; each window belongs to one round."""
    network = Network()
    for number in range(rounds):
        start, rate = network.weights, 0.1 / (number + 1)

        def learn(batches):
            own, seen = Network(start), 0
            for batch in batches:
                for classes, rows in zip(batch.column("classes"), batch.column("rows")):
                    classes = np.frombuffer(classes.as_buffer(), np.uint8).astype(np.int64)
                    around = _contexts(classes, np.frombuffer(rows.as_buffer(), np.int64))
                    share = np.random.default_rng(len(classes)).permutation(len(classes))[number::rounds]
                    own.train(around[:, share], classes[share], rate)
                    seen += len(share)
            group = int(math.sqrt(TaskContext.get().partitionId()))
            yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([seen]), pa.array([(own.weights * seen).tobytes()], pa.binary())],
                                             ["part", "seen", "weights"])

        def add(rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(w, np.float32) for w in rows.column("weights").to_pylist())
            return pa.table({"seen": [sum(rows.column("seen").to_pylist())], "weights": pa.array([total.tobytes()], pa.binary())})

        # Sums of about the square root of the number of tasks reach the driver.
        sums = (windows.mapInArrow(learn, "part long, seen long, weights binary").groupBy("part")
                .applyInArrow(add, "seen long, weights binary").collect())
        seen = sum(s["seen"] for s in sums)
        if seen:
            network = Network(sum(np.frombuffer(s["weights"], np.float32) for s in sums) / seen)
    return network


def score(docs: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document."""
    def run(batches):
        for batch in slices(batches, max_bytes=1 << 20):
            slot, rows = _slots(batch.column("text"))
            classes = words.classes[slot]
            each = network.log_probability(_contexts(classes, rows), classes) + words.within[slot]
            sums = np.diff(np.concatenate(([0.0], np.cumsum(each, dtype=np.float64)))[rows])
            n = np.diff(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n), pa.array(sums),
                pa.array(sums / np.maximum(n, 1), mask=n == 0)], ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")


def score_corpus(docs: DataFrame, work: str) -> DataFrame:
    """Train on all of ``docs`` and score them; ``work`` is a new folder on shared storage for the windows."""
    words = vocabulary(count_words(docs))
    return score(docs, words, train(write_windows(docs, words, work)))
