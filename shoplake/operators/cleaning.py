"""Cleaning landed rows: key repair, typed conversion and text filters.

Kept lines arrive as ``fields`` arrays (see :mod:`shoplake.operators.landing`)
with an arrival ``position`` per entity (see :mod:`shoplake.operators.sequence`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.convert import converter, to_bigint
from shoplake.functions.csv import field
from shoplake.schemas import Entity


def has_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """One row, ``has_duplicate``: some key value (NULL included) is on two or more rows."""
    repeats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeats.agg((F.count(F.lit(1)) > 0).alias("has_duplicate"))


def repeated_key_groups(df: DataFrame, partition_by: Sequence[str], key: str) -> DataFrame:
    """The partitions (e.g. entities) in which some key value repeats; NULLs repeat too.

    Partial aggregation collapses a hot key on each map task before the shuffle.
    """
    return (df.groupBy(*partition_by, key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*partition_by).distinct())


def repair_keys(df: DataFrame, partition_by: Sequence[str], key: str, position: str,
                out: str) -> DataFrame:
    """Add ``out``: the arrival ``position`` for every row of a partition whose
    ``key`` repeats, else the key itself. No row is removed.

    The table of repeating partitions has at most one row per partition value
    (an entity), so it is broadcast rather than shuffling rows by entity.
    """
    repeats = repeated_key_groups(df, partition_by, key).withColumn("_repeats", F.lit(True))
    return (df.join(F.broadcast(repeats), list(partition_by), "left")
            .withColumn(out, F.when(F.col("_repeats"), F.col(position)).otherwise(F.col(key)))
            .drop("_repeats"))


def first_field_key(fields: str = "fields") -> Column:
    """The first CSV field read as an integer key (NULL if empty or not an integer)."""
    return to_bigint(field(F.col(fields), 0))


def conform(df: DataFrame, spec: Entity, key_override: Column | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Bind ``fields`` to the entity's columns by position and convert each.

    Adds ``failed_fields`` (values present but not convertible) and
    ``failed_column`` (the first such column by position). ``key_override``
    replaces the first column (a repaired key); ``keep`` are carried along.
    """
    typed, failed = [], []
    for i, f in enumerate(spec.schema.fields):
        text = field(F.col("fields"), i)
        if i == 0 and key_override is not None:
            typed.append(key_override.cast(f.dataType).alias(f.name))
            continue
        value = converter(f.dataType)(text)
        typed.append(value.alias(f.name))
        failed.append((f.name, text.isNotNull() & value.isNull()))
    failed_count = sum((F.when(c, 1).otherwise(0) for _, c in failed), F.lit(0))
    first_failed = F.coalesce(*[F.when(c, F.lit(name)) for name, c in failed], F.lit(None).cast("string"))
    return df.select(*keep, *typed, failed_count.cast("int").alias("failed_fields"),
                     first_failed.alias("failed_column"))


ALLOWED_TEXT = r"^[A-Za-z0-9\s.,;:?!-]*$"


def filter_allowed_text(df: DataFrame, columns: Sequence[str], pattern: str = ALLOWED_TEXT) -> DataFrame:
    """Rows whose chosen columns hold only allowed characters (NULL passes).

    The default allows ASCII letters and digits, white space and ``. , ; : ? ! -``.
    """
    ok = [F.coalesce(F.col(c).cast("string").rlike(pattern), F.lit(True)) for c in columns]
    cond = ok[0]
    for c in ok[1:]:
        cond = cond & c
    return df.where(cond)


def replay_key_repair(kept: DataFrame, key: str = "key", batch: str = "batch_index",
                      position: str = "position", out: str = "key_after") -> DataFrame:
    """Keys after staging one accepted batch per run, in batch order.

    Each run takes the previous rows (already repaired) followed by the new
    batch's rows, and renumbers all of them by position when any key repeats
    (NULLs repeat), else keeps them. Positions are stable across runs, so a
    row's final key is its position if some run at or after its batch
    renumbered, else its own key.

    Which runs renumber is found from small per-batch facts rather than by
    running the batches one by one. Let ``r`` be the last run that
    renumbered (0 for none) and ``n_r`` the rows up to it: run ``j > r``
    renumbers when the raw keys of batches ``r+1..j`` hold a repeat, or one
    of them lies in ``1..n_r``. For every key, consecutive occurrences
    (sorted by batch) give pairs ``(a, b)``; the earliest ``j`` with a repeat
    after ``r`` is the least ``b`` over pairs with ``a > r``. The walk over
    runs then touches one row per batch on the Spark driver.

    Input columns: ``key`` (BIGINT or NULL), ``batch`` (1..J in run order),
    ``position`` (gapless arrival order over all batches).
    """
    per_key_batch = kept.groupBy(key, batch).agg(F.count(F.lit(1)).alias("_n"))
    nxt = F.lead(batch).over(Window.partitionBy(key).orderBy(batch))
    pairs = (per_key_batch
             .withColumn("_b", F.when(F.col("_n") > 1, F.col(batch)).otherwise(nxt))
             .where(F.col("_b").isNotNull())
             .groupBy(F.col(batch).alias("_a")).agg(F.min("_b").alias("_first_repeat")))
    per_batch = kept.groupBy(batch).agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min(F.when(F.col(key) >= 1, F.col(key))).alias("_min_key"))
    summary = (per_batch.join(pairs, per_batch[batch] == pairs["_a"], "left")
               .select(batch, "_rows", "_min_key", "_first_repeat")
               .orderBy(batch).collect())
    last = _last_renumbering_run([(r[batch], r["_rows"], r["_min_key"], r["_first_repeat"])
                                  for r in summary])
    return kept.withColumn(out, F.when(F.col(batch) <= F.lit(last), F.col(position))
                           .otherwise(F.col(key)))


def _last_renumbering_run(batches: list[tuple]) -> int:
    """Walk the runs; ``batches`` holds (index, rows, min key >= 1, first repeat end)."""
    index = [b[0] for b in batches]
    rows_upto, total = {0: 0}, 0
    for b in batches:
        total += b[1]
        rows_upto[b[0]] = total
    # suffix minimum of first-repeat ends: least b over pairs starting after r
    suffix_min, best = {}, None
    for b in reversed(batches):
        suffix_min[b[0]] = best
        if b[3] is not None:
            best = b[3] if best is None else min(best, b[3])
    first_after = {0: best}
    first_after.update(suffix_min)
    last, r = 0, 0
    while True:
        candidates = []
        if first_after.get(r) is not None:
            candidates.append(first_after[r])
        n_r = rows_upto[r]
        for j, _, min_key, _ in batches:
            if j > r and min_key is not None and min_key <= n_r:
                candidates.append(j)
                break
        if not candidates:
            return last
        r = last = min(candidates)
        if r == index[-1]:
            return last
