"""Lookups on keys that may be NULL, without a NULL-key hot spot.

In a shuffled join every row whose key is NULL hashes to the same partition,
so if a third of the rows lack a customer, one task receives a third of the
data although none of those rows can match. The helpers here add a salt
column to the join key: rows with a NULL key get a salt from 1 to
``buckets`` taken from the partition they are read in, every other row (and the
lookup side) gets 0. No other column is read for it. Matching is unchanged, because a NULL key never equals
anything, but the NULL-key rows now spread over ``buckets`` join partitions.
When the lookup side is small enough to broadcast, the salt costs nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_null_key_salt"
BUCKETS = 1024


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
           buckets: int = BUCKETS) -> DataFrame:
    """Join ``left`` to ``right`` on the named ``keys`` (``how`` is ``left``,
    ``left_anti`` or ``left_semi``), spreading ``left`` rows with a NULL key.

    With ``buckets=0`` they are not spread, for keys that are never NULL or hold a
    column that spreads them anyway: rows already placed by the keys then stay there.

    Output columns: those of ``left`` in their order, then (for ``left``) the
    non-key columns of ``right``.
    """
    if how not in ("left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    added = [c for c in right.columns if c not in keys] if how == "left" else []
    if buckets == 0:
        return left.join(right, list(keys), how).select(*left.columns, *added)
    spread = F.when(_any_null(keys),
                    F.pmod(F.spark_partition_id().cast("long"), F.lit(buckets)) + 1
                    ).otherwise(F.lit(0))
    salted_left = left.withColumn(SALT, spread)
    # Always 0, but computed from the row: a literal 0 would be folded into a
    # join filter, leaving the key alone to decide the partition again.
    salted_right = right.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1)))
    joined = salted_left.join(salted_right, [*keys, SALT], how)
    return joined.select(*left.columns, *added)
