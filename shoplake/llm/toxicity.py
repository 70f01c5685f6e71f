"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels name some toxic documents, but most of the corpus is unlabelled and
holds toxic texts too. The classifier is therefore trained by non-negative
positive-unlabelled learning: with the share ``prior`` of toxic texts, the loss
on clean texts is the loss on unlabelled texts less that of their toxic part,
and it is not allowed below zero, which keeps the model from fitting noise.

The model is a logistic regression in NumPy on the words of a text and on their
first letters, so that inflected forms count together. It sees nothing but the
text. NULL and empty texts get the score of a text without any known word.
Every row is scored, repeated or not; other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columns import slices
from shoplake.llm.shingles import word_hashes
from shoplake.session import checkpoint_root

# Bounds of the training sample and of the model.
TOXIC_DOCUMENTS = 3000
UNLABELLED_DOCUMENTS = 9000
FEATURES = 4096
# Least difference of a feature between toxic and other texts, in standard errors.
CLEAR = 4

STEMS = (4, 5)
IS_GAP = np.zeros(256, bool)
IS_GAP[[b for b in range(128) if not chr(b).isalpha()]] = True


class Model(NamedTuple):
    """Weights of the known features, sorted by their hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fifth of all documents, which training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All features of a column with the row of each."""
    words, rows, *stems = word_hashes(column, IS_GAP, STEMS)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    return np.concatenate([words, *stems]), np.tile(row, 1 + len(stems))


def training_sample(docs: DataFrame, labels: DataFrame, toxic: int, unlabelled: int) -> tuple[DataFrame, float]:
    """``is_toxic, features`` of a bounded sample, and the share of toxic texts.

    Both groups are the first of all documents in the order of a hash of their ids.
    """
    usable = labels.where("toxic IS NOT NULL").where(~held_out())
    known = usable.agg(F.avg("toxic").alias("share")).head()["share"]
    confirmed = usable.where("toxic = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id")
    others = docs.where(~held_out()).select("doc_id").join(confirmed, "doc_id", "left_anti")
    chosen = (confirmed.orderBy(order).limit(toxic).select("doc_id", F.lit(True).alias("is_toxic"))
              .union(others.orderBy(order).limit(unlabelled).select("doc_id", F.lit(False))))

    def run(batches):
        for batch in slices(batches):
            found, row = _features(batch.column("text"))
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(1, len(batch)))
            each = [np.unique(s).view(np.int64) for s in np.split(found[order], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(each, pa.list_(pa.int64()))],
                                             ["is_toxic", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("is_toxic", "text")
    return texts.mapInArrow(run, "is_toxic boolean, features array<long>"), known or 0.0


def telling_features(features: np.ndarray, toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int,
                     limit: int = FEATURES) -> np.ndarray:
    """Features that tell toxic texts from others, sorted, given in how many texts of each group they occur.

    Kept are differences of many standard errors, with one toxic text more or less
    counted as an error too.
    """
    both = (toxic + other) / (n_toxic + n_other)
    clear = (toxic / n_toxic - other / n_other) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_other) + 1 / n_toxic**2)
    order = np.lexsort((features, -clear))[:limit]
    return np.sort(features[order[clear[order] > CLEAR]])


def fit(is_toxic: np.ndarray, row: np.ndarray, column: np.ndarray, known: np.ndarray, prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Train on texts that hold the ``known`` features ``column`` in the texts ``row``; ``prior`` is the share of toxic texts overall."""
    n_toxic, n_other, texts = int(is_toxic.sum()), int((~is_toxic).sum()), len(is_toxic)
    share = np.where(is_toxic, 1 / n_toxic, 0), np.where(is_toxic, 0, 1 / n_other)
    w = np.zeros(len(known) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], texts) + w[-1], -30, 30)))
        # Sigmoid loss: p for a clean text and 1 - p for a toxic one, so no text counts without bound.
        clean = share[1] - prior * share[0]
        slope = (clean - prior * share[0] if clean @ p >= 0 else -clean) * p * (1 - p)
        g = np.append(np.bincount(column, slope[row], len(known)), slope.sum()) + decay * np.append(w[:-1], 0)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(known, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_DOCUMENTS,
          unlabelled: int = UNLABELLED_DOCUMENTS) -> Model:
    """Train on documents outside the held-out fold. Without a toxic label, nothing counts as toxic.

    Features are counted in Spark, and only those that tell the groups apart reach the driver.
    """
    checkpoint_root(docs.sparkSession)
    sample, prior = training_sample(docs, labels, toxic, unlabelled)
    sample = sample.checkpoint()
    n_toxic, n_other = sample.agg(F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))).head()
    if not n_toxic or not n_other:
        return Model(np.empty(0, np.uint64), np.empty(0), -10.0)
    counts = (sample.select("is_toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("other"))
              # A feature of fewer toxic texts can't be clear.
              .where(F.col("toxic") > CLEAR).toArrow())
    features, *found = (counts.column(c).to_numpy() for c in ("feature", "toxic", "other"))
    known = telling_features(features.view(np.uint64), *found, n_toxic, n_other)

    def run(batches):
        for batch in batches:
            kept = []
            for values in batch.column("features"):
                values = values.values.to_numpy().view(np.uint64)
                kept.append(np.flatnonzero(np.isin(known, values)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(kept, pa.list_(pa.int32()))], ["is_toxic", "columns"])

    rows = sample.mapInArrow(run, "is_toxic boolean, columns array<int>").toArrow()
    columns = rows.column("columns").combine_chunks()
    row = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
    return fit(rows.column("is_toxic").to_numpy(), row, columns.flatten().to_numpy(), known, prior)


def score(docs: DataFrame, model: Model, into: str = "toxicity") -> DataFrame:
    """``docs`` with their toxicity, between 0 and 1, in the column ``into``, in place of one that has this name."""
    def run(batches):
        for batch in slices(batches):
            found, row = _features(batch.column("text"))
            at = np.searchsorted(model.features, found)
            hit = at < len(model.features)
            hit[hit] = model.features[at[hit]] == found[hit]
            pairs = np.unique(row[hit] * len(model.features) + at[hit])
            total = model.bias + np.bincount(pairs // max(1, len(model.features)),
                                             model.weights[pairs % max(1, len(model.features))], len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                                             [*batch.schema.names, into])

    docs = docs.drop(into)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{columns}, `{into}` double")
