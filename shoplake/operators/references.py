"""References between staged tables whose keys change.

Batches of a source may use a key again for another row, and key repair then
renumbers the referred table. A reference means what its key named when the
referring row arrived; :func:`relink` finds that row's present key.

Replacing a table may also take keys away that other tables still use;
:func:`replacement_orphans` lists them before it happens.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup


def relink(referring: DataFrame, named: DataFrame, reference: str, out: str) -> DataFrame:
    """Add ``out``: the present key of the row that ``reference`` named at ``landed_at``.

    ``named`` holds the referred rows: ``key_before``, ``key_after``, ``landed_at``,
    ``line_no`` and ``line_id``. Of several rows with the key the last to arrive by then
    counts. ``out`` is NULL if there is none, or no reference.

    Every pair of a key and an arrival time is looked up once, so a hot key costs
    one row per delivery in the window, however many rows refer to it.
    """
    versions = (named.where("key_before IS NOT NULL").groupBy("key_before", "landed_at")
                .agg(F.max_by("key_after", F.struct("line_no", "line_id")).alias("key_after"))
                .select(F.col("key_before").alias(reference), "landed_at", "key_after"))
    asked = (referring.where(F.col(reference).isNotNull()).select(reference, "landed_at").distinct()
             .withColumn("key_after", F.lit(None).cast("long")))
    so_far = Window.partitionBy(reference).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meanings = (versions.union(asked).groupBy(reference, "landed_at").agg(F.max("key_after").alias("key_after"))
                .select(reference, "landed_at", F.last("key_after", ignorenulls=True).over(so_far).alias(out)))
    return lookup(referring, meanings, [reference, "landed_at"])


def replacement_orphans(old: DataFrame, new: DataFrame, key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Keys that a table would lose if ``new`` replaced ``old``, with the rows of each child table that use them.

    One row per ``table_name`` and lost key in use: the orphans that the replacement
    would add. Keys that neither version has are orphans already and don't appear.
    """
    kept = new.select(key).distinct()
    lost = old.select(key).where(F.col(key).isNotNull()).distinct().join(kept, key, "left_anti")
    # Counted before the join, so a hot key is one row.
    used = [child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), key, "row_count") for name, child in children.items()]
    return reduce(DataFrame.union, used).join(lost, key, "left_semi").select("table_name", key, "row_count")
