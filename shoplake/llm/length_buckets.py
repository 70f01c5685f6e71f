"""Packing: token-budget batches of sequences of similar length.

Sequences of a batch are padded to a common length. Every sequence belongs to
a length bucket and is padded to the bucket's boundary; the boundaries are
those that waste the fewest padding tokens overall, found by dynamic
programming over the histogram of all lengths. A batch takes as many sequences
of one bucket as fit into the token budget, so only the last batch of a bucket
can be partly filled.

A document longer than ``max_length`` is cut into consecutive sequences of at
most that length; nothing is dropped. A NULL or empty text has length zero and
no sequence. Repeated rows are packed each time; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LENGTH = 8192
BUCKETS = 16
TOKEN_BUDGET = 1 << 17
# Sequences of a bucket are numbered in groups of about this size.
GROUP_ROWS = 50_000


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[list[int], int]:
    """At most ``buckets`` boundaries with the least padding for distinct, rising ``lengths``; and that padding."""
    n = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    size = len(lengths)
    buckets = min(buckets, size)
    # cost[k, j]: least padding of the first j lengths in k buckets.
    cost = np.full((buckets + 1, size + 1), np.inf)
    cost[0, 0] = 0
    cut = np.zeros((buckets + 1, size + 1), np.int64)
    for j in range(1, size + 1):
        padding = lengths[j - 1] * (n[j] - n[:j]) - (tokens[j] - tokens[:j])
        total = cost[:-1, :j] + padding
        cut[1:, j] = total.argmin(axis=1)
        cost[1:, j] = total[np.arange(buckets), cut[1:, j]]
    k = int(cost[:, size].argmin())
    least, j, found = int(cost[k, size]), size, []
    while j:
        found.append(int(lengths[j - 1]))
        j, k = int(cut[k, j]), k - 1
    return found[::-1], least


def sequences(docs: DataFrame, length: Column, max_length: int = MAX_LENGTH) -> DataFrame:
    """``doc_id, start, length``: each document as consecutive sequences of at most ``max_length`` tokens."""
    return (docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("tokens")).where("tokens > 0")
            .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1,
                                                      F.lit(max_length).cast("long"))))
            .select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).alias("length")))


def pack(docs: DataFrame, length: Column, work: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign every sequence to a batch: ``doc_id, start, length, padded_length, batch, slot``.

    ``length`` gives a document's tokens. ``padded_length`` names the bucket,
    and batches count from 0 in each; ``slot`` is the place in the batch.
    ``work`` is a new folder on shared storage for the sequences.
    """
    if token_budget < max_length:
        raise ValueError("the token budget must hold a sequence of the greatest length")
    spark = docs.sparkSession
    sequences(docs, length, max_length).write.parquet(work)
    cut = spark.read.parquet(work)
    # At most max_length rows.
    histogram = cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy("length").collect()
    lengths, counts = (np.array([r[c] for r in histogram], np.int64) for c in ("length", "n"))
    boundaries, _ = optimal_boundaries(lengths, counts, buckets) if len(lengths) else ([1], 0)
    rows = np.add.reduceat(counts, np.searchsorted(lengths, [0, *boundaries[:-1]], side="right")) if len(lengths) else [0]

    def of_bucket(values) -> Column:
        """The value of the bucket that ``length`` falls into."""
        cases = F
        for boundary, value in zip(boundaries, values):
            cases = cases.when(F.col("length") <= boundary, F.lit(int(value)))
        return cases

    # Number the sequences of a bucket without bringing them into one task:
    # groups by hash, each group after all rows of the groups before it.
    groups = of_bucket([-(-int(n) // group_rows) or 1 for n in rows])
    grouped = (cut.withColumn("padded_length", of_bucket(boundaries))
               .withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "length"), groups)))
    earlier = Window.partitionBy("padded_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("padded_length", "_group").agg(F.count(F.lit(1)).alias("n"))
               .select("padded_length", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("padded_length", "_group").orderBy("doc_id", "start", "length")
    number = F.col("_before") + F.row_number().over(within) - 1
    capacity = F.floor(F.lit(token_budget) / F.col("padded_length"))
    return (grouped.join(offsets, ["padded_length", "_group"]).withColumn("_number", number)
            .select("doc_id", "start", "length", "padded_length",
                    F.floor(F.col("_number") / capacity).alias("batch"), (F.col("_number") % capacity).alias("slot")))
