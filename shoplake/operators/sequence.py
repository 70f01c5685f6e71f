"""Gapless row numbering in a global order, without a single-task window.

``row_number()`` over a window with no partition (or partitioned only by a
low-cardinality column such as the entity) pulls every row into one task.
Instead rows are cut into buckets that are contiguous in the order and hold
a bounded number of rows; each bucket is numbered independently, and a
running sum over the small per-bucket count table gives each bucket its
offset. The result is the same for any input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1 << 20


def with_sequence(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                  buckets: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``partition_by`` by ``order_by``.

    ``buckets`` are expressions that are non-decreasing along ``order_by``
    and split each partition into groups of bounded size, for example the
    delivery time and ``floor(line_id / BUCKET_ROWS)`` when ``line_id`` is
    unique. ``order_by`` must be a total order within a partition.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])
    group = list(partition_by) + bucket_names
    offsets = (tagged.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.partitionBy(*partition_by).orderBy(*bucket_names)
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_rows"))
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by)))
    return (ranked.join(offsets, group)
            .withColumn(out, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_offset", "_rank", *bucket_names))


def arrival_buckets(landed_at: str = "landed_at", line_id: str = "line_id",
                    rows: int = BUCKET_ROWS) -> list[Column]:
    """Buckets for ordering landed lines by (delivery time, line id)."""
    return [F.col(landed_at), F.floor(F.col(line_id) / F.lit(rows))]
