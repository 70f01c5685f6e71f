"""Exact top-k search by inner product, with bounds from segment statistics.

The squared distance of two vectors is at least the sum, over segments, of the
segment length times the squared differences of their means and of their
deviations. Less the vectors' lengths, that bounds the inner product from above:
a segment adds at most its length times (mean * mean + deviation * deviation).
Bounds are taken from one long segment to many short ones, each time only for
the candidates that could still reach a query's best k, and the inner product
itself is computed for those that are left.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task's work, so neither side has to fit into one task.

Vectors that are NULL or hold NULL or non-finite components take no part, nor
do rows without an id. Rows count one by one, even if their ids repeat: only a
query's own row is no candidate of it. Vectors of different lengths are never
compared. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a candidate block and of a query block.
CANDIDATES, QUERIES = 8192, 1024
# Segments of the coarse, the middle and the fine level.
LEVELS = (1, 4, 16)


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    double = F.col("embedding").cast("array<double>")
    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(F.forall(double, finite))
            .select(F.col("vec_id").cast("long"), F.transform(double, lambda x: F.floor(x * scale).cast("double")).alias("vector")))


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, times the root of its length."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.array([f(p, axis=1) * math.sqrt(p.shape[1]) for p in parts]).T for f in (np.mean, np.std)])


def _scores(vectors: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers; none exceeds ``largest``. Those beyond a long become the nearest long."""
    scores = vectors @ query
    if largest < 2**53:
        return scores.astype(np.int64)
    limits = np.iinfo(np.int64)
    exact = vectors.astype(np.int64) @ query.astype(np.int64)
    return np.where(scores >= 2**63, limits.max, np.where(scores < -2**63, limits.min, exact))


def search_block(query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and inner products of its best ``k`` candidates of one block.

    ``query_rows`` and ``rows`` number the rows, so that a query doesn't find itself.
    """
    order = np.argsort(ids, kind="stable")
    rows, vectors = rows[order], vectors[order]
    levels = [(_statistics(queries, n), _statistics(vectors, n)) for n in LEVELS] if vectors.shape[1] else []
    norms = np.linalg.norm(vectors, axis=1)
    found = []
    for i, query in enumerate(queries):
        left = np.flatnonzero(rows != query_rows[i])
        largest = norms * np.linalg.norm(query)
        # More than the rounding error of a bound or of an inner product.
        slack = 1e-9 * largest
        for own, others in levels:
            if len(left) <= k:
                break
            bound = others[left] @ own[i] + slack[left]
            # The most promising candidates show what the k-th best must reach.
            promising = left[np.argpartition(-bound, k - 1)[:k]]
            reach = (vectors[promising] @ query - slack[promising]).min()
            left = left[bound >= reach]
        scores = _scores(vectors[left], query, largest[left].max(initial=0))
        # Not negated: the smallest long has no opposite.
        best = np.lexsort((-left, scores))[::-1][:k]
        found.append((order[left[best]], scores[best]))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int, candidate_block: int = CANDIDATES,
          query_block: int = QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` other rows for every row that ``is_query`` names.

    ``vectors`` come from :func:`usable_vectors`. Every row that ``is_query`` names is a query
    of its own, even if its id repeats. Scores are exact if they fit into a long.
    """
    vectors = vectors.withColumns({"length": F.size("vector"), "query": is_query, "row": F.monotonically_increasing_id()}).checkpoint()
    n, m = vectors.agg(F.count(F.lit(1)), F.count_if("query")).head()
    rows, columns = -(-m // query_block) or 1, -(-n // candidate_block) or 1
    # Block numbers have one type on both sides: equal numbers of two types would be shuffled to different tasks.
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = vectors.where("query").select("row", "vec_id", "vector", "length", deal(rows).alias("r"), every(columns).alias("c"))
    candidates = vectors.select("row", "vec_id", "vector", "length", every(rows).alias("r"), deal(columns).alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("row", "query_id", "vec_id", "score")})
        (own, query_ids, queries), (rows, ids, others) = ((
            t.column("row").to_numpy(), t.column("vec_id").to_numpy(),
            t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)) for t in (left, right))
        found = search_block(own, queries, rows, ids, others, k)
        times = [len(p) for p, _ in found]
        return pa.table({"row": np.repeat(own, times), "query_id": np.repeat(query_ids, times),
                         "vec_id": ids[np.concatenate([p for p, _ in found])], "score": np.concatenate([s for _, s in found])})

    key = ["length", "r", "c"]
    best = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
