"""Exact similarity join of documents on their word shingles, in the Jaccard metric.

Two documents link when they share at least ``percent`` percent of the shingles
that either has; the result names the connected component of each document.
Jaccard distance is a metric, so distances to a few pivots tell which documents
can be close. But texts that have nothing in common all lie at distance one
from every pivot and from each other, so pivots cannot tell them apart. Two
exact filters therefore come first:

1. :func:`shared_documents` drops documents that too few shared shingles rule
   out. Most documents end here.
2. :func:`candidate_regions` ties the others together by their rarest shared
   shingles. Documents of different regions cannot link.

Inside a region pivots do the work. A document within ``radius`` of a pivot
links to it. Of two documents that link, if one is within ``radius`` of a
pivot, the triangle inequality puts the other within twice that, so only
documents in that fringe need comparing with the rest. A region too large for
one task is cut into Voronoi cells by several pivots; documents near a border
are copied to each cell they may have a partner in, and the cells are joined
in the same way. Where documents lie so far apart that cells would not save half
of the comparisons, the region is dealt into blocks instead, and each pair of
blocks is one task's work.

NULL and empty texts have no shingles and link to nothing. Documents with equal
sets of shingles count as one until the end. A NULL ``doc_id`` is in no
component. Of rows that share an id, each text is compared on its own.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.columns import slices
from shoplake.llm.components import components
from shoplake.llm.shingles import shingle_sets

# Shingles that one task compares at a time in the first filter.
BUCKET_SHINGLES = 2_000_000
# Regions of more documents are cut into cells.
REGION_DOCUMENTS = 20_000
PIVOTS = 16

_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
# Stands for "several documents" where a shingle names its document in a block.
_SEVERAL = 0xFFFF


def shared_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, shared``: whether enough of the shingles occur in other documents.

    Each block of documents sends every shingle once, however many of its
    documents hold it, to the bucket of its hash; there, shingles from more than
    one block are found and counted for their documents. A shingle travels as 32
    bits of its hash beyond those of the bucket; equal bits of different shingles
    only let a document through.
    """
    # A shingle takes about six bytes of text.
    shingles = (docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0) / 6
    bits = math.ceil(math.log2(shingles / BUCKET_SHINGLES + 1))

    def blocks(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches)):
            ids, sets = batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)
            sizes = np.array([len(s) for s in sets])
            hashes = np.concatenate(sets)
            order = np.argsort(hashes)
            hashes = hashes[order] >> np.uint64(32 - bits)
            holder = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
            again = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
            several = again | np.append(again[1:], False)[:len(hashes)]
            counts = np.bincount(holder[several], minlength=len(sets))
            holder[several] = _SEVERAL
            hashes, holder = hashes[~again], holder[~again]
            n = 1 << bits
            ends = np.searchsorted(hashes >> np.uint64(32), np.arange(n), side="right")
            runs = list(zip([0, *ends[:-1]], ends))
            yield pa.RecordBatch.from_arrays([
                pa.array([*range(n), number % n], pa.int32()), pa.array([(part << 32) + number] * (n + 1), pa.int64()),
                pa.array([*(hashes[a:b].astype(np.uint32).tobytes() for a, b in runs), None], pa.binary()),
                pa.array([*(holder[a:b].tobytes() for a, b in runs), None], pa.binary()),
                pa.array([None] * n + [ids], _LONGS), pa.array([None] * n + [sizes], _INTS),
                pa.array([None] * n + [counts], _INTS),
            ], ["bucket", "block", "hashes", "holders", "ids", "sizes", "counts"])

    def compare(bucket: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(h or b"", np.uint32) for h in bucket.column("hashes").to_pylist()]
        every = np.sort(np.concatenate(blocks))
        common = every[1:][every[1:] == every[:-1]]
        counts = bucket.column("counts").to_pylist()
        for i, (hashes, holders) in enumerate(zip(blocks, bucket.column("holders").to_pylist())):
            if len(common) and len(hashes):
                holder = np.frombuffer(holders, np.uint16)
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                counts[i] = np.bincount(holder[(common[at] == hashes) & (holder != _SEVERAL)])
        return pa.table({"block": bucket.column("block"), "ids": bucket.column("ids"), "sizes": bucket.column("sizes"),
                         "counts": pa.array(counts, _INTS)})

    def decide(block: pa.Table) -> pa.Table:
        row = next(i for i, ids in enumerate(block.column("ids")) if ids.is_valid)
        ids, sizes = block.column("ids")[row].values, block.column("sizes")[row].values.to_numpy().astype(np.int64)
        total = np.zeros(len(ids), np.int64)
        for counts in block.column("counts"):
            if counts.is_valid:
                total[:len(counts)] += counts.values.to_numpy()
        return pa.table({"doc_id": ids, "n_shingles": sizes,
                         "shared": (sizes > 0) & (100 * total >= percent * sizes)})

    packed = docs.mapInArrow(blocks, "bucket int, block long, hashes binary, holders binary, "
                                     "ids array<long>, sizes array<int>, counts array<int>")
    counted = packed.groupBy("bucket").applyInArrow(
        compare, "block long, ids array<long>, sizes array<int>, counts array<int>")
    return counted.groupBy("block").applyInArrow(decide, "doc_id long, n_shingles long, shared boolean")


def document_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, set_id, shingles``: the shingles of all ``wanted`` documents and a digest of them.

    Texts are not shuffled to find them. Each task looks its ids up in a bitmap of
    hashed ids, of 16 MB at most; a few other documents may pass, which does no harm.
    """
    size = 1 << min(27, max(15, (16 * wanted.count()).bit_length()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    bitmap = np.zeros((size >> 15, 1 << 12), np.uint8)
    for number, bits in (wanted.groupBy(F.bitmap_bucket_number(slot))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()):
        bitmap[number - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    def run(batches):
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((bitmap[at >> 3] >> (at & 7) & 1).astype(bool)))
            for part in slices([batch]):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], _LONGS)], ["doc_id", "text_hash", "set_id", "shingles"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash"), slot.alias("slot")).mapInArrow(
        run, "doc_id long, text_hash long, set_id binary, shingles array<long>").where(F.size("shingles") > 0)


def candidate_regions(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, region`` of the documents that may link to another one.

    In an order common to all documents, rarest shingles first, two documents
    that link share one of the first ``n - ceil(percent * n) + 1`` of their ``n``.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    of_document = Window.partitionBy("doc_id")
    rank = F.row_number().over(of_document.orderBy("holders", "shingle"))
    alone = F.col("n") - F.count(F.lit(1)).over(of_document)
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    leading = each.join(known, "shingle").withColumns({"rank": rank, "alone": alone}).where(F.col("alone") + F.col("rank") <= first)
    leading = leading.select("doc_id", "shingle").checkpoint()
    anchor = leading.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    edges = leading.join(anchor, "shingle").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    return components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("region"))


def _linked(shared, size, other, percent: int):
    return 100 * shared >= percent * (size + other - shared)


def link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    label = np.arange(len(sets))
    radius = 1 - percent / 100
    compared, placed = np.zeros(len(sets), bool), np.zeros(len(sets), bool)

    def compare(i: int) -> tuple[np.ndarray, np.ndarray]:
        """Link set ``i`` to all that are near; return those, and the others in its fringe."""
        compared[i] = True
        a, b = (np.searchsorted(values, sets[i], side=s) for s in ("left", "right"))
        holders = owner[np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a) + np.arange((b - a).sum())]
        shared = np.bincount(holders, minlength=len(sets))
        near = _linked(shared, sizes[i], sizes, percent)
        joined = np.unique(label[near])
        label[np.isin(label, joined)] = joined[0]
        distance = 1 - shared / (sizes[i] + sizes - shared)
        return near, np.flatnonzero(~near & (distance <= 2 * radius + 1e-9))

    for pivot in range(len(sets)):
        if not placed[pivot] and not compared[pivot]:
            near, fringe = compare(pivot)
            # Only a pivot's fringe is followed up, so only a pivot places others.
            placed[near] = True
            for i in fringe:
                if not compared[i]:
                    compare(i)
    return label


def _join_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what is connected in each region of ``doc_id, region, shingles``."""
    def join(region: pa.Table) -> pa.Table:
        region = region.sort_by("doc_id")
        ids = region.column("doc_id").to_numpy()
        label = link_region([s.values.to_numpy() for s in region.column("shingles")], percent)
        return pa.table({"a": ids, "b": ids[label]})

    return rows.groupBy("region").applyInArrow(join, "a long, b long").where("a != b")


def _pair_blocks(rows: DataFrame, sizes: DataFrame, region_documents: int) -> DataFrame:
    """Deal the regions in ``sizes`` into blocks; each pair of blocks becomes a region of about ``region_documents``."""
    blocks = F.ceil(2 * F.col("n") / region_documents)
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    dealt = rows.join(sizes.select("region", blocks.alias("blocks")), "region").withColumn("block", block)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block != other")
    return dealt.select("doc_id", F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "shingles")


def _split_regions(rows: DataFrame, percent: int, pivots: int, region_documents: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cut regions into Voronoi cells; returns links to pivots, the cells' rows, and rows of pairs of blocks.

    A pivot is compared with its whole region, so it leaves. In a cell, only
    documents beyond the radius of its pivot are open, with those they may link to.
    Cells are used where they at least halve the pairs to compare, so cutting
    comes to an end; other regions become pairs of blocks, which need no more cuts.
    """
    radius = 1 - percent / 100
    number = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("doc_id")))
    # At most a few rows per region; the ranking keeps only those in each task.
    chosen = rows.select("region", "doc_id", "shingles").withColumn("number", number).where(F.col("number") <= pivots)
    chosen = chosen.select("region", F.col("doc_id").alias("pivot"), F.col("shingles").alias("center")).checkpoint()
    shared = F.size(F.array_intersect("shingles", "center"))
    size, other = F.size("shingles"), F.size("center")
    measured = rows.join(chosen, "region").select(
        "region", "doc_id", "pivot", (1 - shared / (size + other - shared)).alias("distance"),
        _linked(shared, size, other, percent).alias("near")).checkpoint()
    links = measured.where("near AND doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    rest = measured.join(chosen.select("region", F.col("pivot").alias("doc_id")), ["region", "doc_id"], "left_anti")
    closest = rest.groupBy("region", "doc_id").agg(F.min("distance").alias("closest"))
    cells = rest.join(closest, ["region", "doc_id"]).where(F.col("distance") <= F.col("closest") + 2 * radius + 1e-9)
    border = cells.where("NOT near").groupBy("region", "pivot").agg(F.min("distance").alias("border"))
    open_rows = cells.join(border, ["region", "pivot"]).where(F.col("distance") >= F.col("border") - radius - 1e-9)
    open_rows = open_rows.select("region", "doc_id", "pivot").checkpoint()

    in_cells = open_rows.groupBy("region", "pivot").count().groupBy("region").agg(F.sum(F.col("count") * F.col("count")).alias("pairs"))
    sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).join(in_cells, "region", "left")
    spread = sizes.where(2 * F.col("pairs") > F.col("n") * F.col("n")).select("region", "n").checkpoint()
    smaller = open_rows.join(spread, "region", "left_anti").join(rows, ["region", "doc_id"]).select(
        "doc_id", F.xxhash64("region", "pivot").alias("region"), "shingles")
    return links, smaller.checkpoint(), _pair_blocks(rows, spread, region_documents)


def _link_texts(docs: DataFrame, work: str, words: int, percent: int, region_documents: int, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id, n_shingles``, and of texts that may link ``doc_id, text_hash`` with the ``first`` text of their component."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = stored(shared_documents(docs, words, percent), "counts")
    # Rows get numbers of their own to be joined by, as an id may stand for several texts.
    sets = stored(document_sets(docs, counts.where("shared AND doc_id IS NOT NULL"), words)
                  .withColumn("number", F.monotonically_increasing_id()), "sets")
    # Which sets to take, and their regions, are small tables of known size, so that
    # Spark moves the shingles only where these are too large to broadcast.
    distinct = stored(sets.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash", "number")).alias("row")).select(
        "set_id", F.struct("row.doc_id", "row.text_hash").alias("first"), "row.number"), "distinct")
    numbered = stored(sets.join(distinct.select("number"), "number", "left_semi")
                      .select(F.col("number").alias("doc_id"), "shingles"), "shingles")
    rows = numbered.join(stored(candidate_regions(numbered, percent), "regions"), "doc_id")

    links, pairs = [], []
    while True:
        large = rows.groupBy("region").count().where(F.col("count") > region_documents).select("region")
        if large.isEmpty():
            break
        to_pivots, cells, blocks = _split_regions(rows.join(large, "region", "left_semi"), percent, pivots, region_documents)
        links.append(to_pivots)
        pairs.append(_join_regions(blocks, percent))
        rows = rows.join(large, "region", "left_anti").select("doc_id", "region", "shingles").union(cells)
    for more in [_join_regions(rows, percent), *pairs, *links]:
        more.write.mode("append").parquet(f"{work}/links")
    found = components(spark.read.parquet(f"{work}/links"))

    of_set = stored(distinct.select("set_id", "first", F.col("number").alias("node")).join(found, "node", "left").select(
        "set_id", "first", F.coalesce("component", "node").alias("component")), "components")
    firsts = of_set.groupBy("component").agg(F.min("first").alias("first"))
    of_set = of_set.select("set_id", "component").join(firsts, "component").select("set_id", "first")
    return counts.select("doc_id", "n_shingles"), stored(
        sets.select("doc_id", "text_hash", "set_id").join(of_set, "set_id").select("doc_id", "text_hash", "first"), "texts")


def link_documents(docs: DataFrame, work: str, words: int = 5, percent: int = 80,
                   region_documents: int = REGION_DOCUMENTS, pivots: int = PIVOTS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, from any text with this
    id. ``work`` is a new folder on shared storage for intermediate tables.
    """
    counts, texts = _link_texts(docs, work, words, percent, region_documents, pivots)
    of_document = texts.groupBy("doc_id").agg(F.min("first.doc_id").alias("component"))
    return counts.join(of_document, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def unique_documents(docs: DataFrame, work: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one text of each component: that of the smallest id.

    Rows are told apart by id and text, so a near copy takes no other text with the
    same id along. Rows without an id stay. ``work`` is as for :func:`link_documents`.
    """
    _, texts = _link_texts(docs, work, words, percent, REGION_DOCUMENTS, PIVOTS)
    copies = texts.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("text_hash") != F.col("first.text_hash")))
    same = (docs["doc_id"].cast("long") == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")
