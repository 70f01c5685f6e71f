"""A Merkle tree over a dataset, and a check of every row against its root.

The manifest names a dataset by one hash. Each document is a leaf; three neighbours are
hashed into their parent, first within each source (which gives a hash for each source),
then over the sources. A received copy of a document is checked without the others:
hashed together with its siblings on the way up, it must give the root.

The tree is built in stages of ``STAGE_LEVELS`` levels. A task takes blocks of up to 729
neighbouring nodes, so no group is unbounded, however large a source is. Every stage is
stored as node rows that link to their ancestor ``STAGE_LEVELS`` levels up, with the siblings
on the way there. A recursive query then climbs from all leaves at once, a stage at a
time, appending siblings and folding the received hash. 10^11 documents in a source need
four stages.

Hashes are SHA-256. Their inputs are joined as text, digests in lowercase hexadecimal.
Leaves are ordered by ``doc_id`` (NULL first) and then by their hash, so rows that repeat an
id have a defined order, and each gets its own proof. NULL sources form a source of their
own. Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.sources import storage

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
ARITY = 3
STAGE_LEVELS = 6
SPAN = ARITY**STAGE_LEVELS
# The row limit guards interactive sessions from endless recursion; the climb ends at the root.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_hash(text: str = "text") -> Column:
    """Hash of a document's columns, with its text taken from column ``text``."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(c) for c in [*COLUMNS[:-1], text]]), 256))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 in a total order, stored under ``path``."""
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
     .write.parquet(path))
    stored = rows.sparkSession.read.parquet(path)
    # One row for each partition.
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
              .select("part", F.coalesce(before, F.lit(0)).alias("start")))
    return stored.join(F.broadcast(starts), "part").withColumn("number", F.col("start") + F.col("place")).drop("part", "place", "start")


def _write_stage(nodes: DataFrame, last: bool, to_sources: bool, stage: int, path: str) -> DataFrame:
    """Store the node rows of one stage and return the nodes above them.

    ``nodes`` has ``tree, width, position, hash`` (``width`` nodes in a tree) and, for
    leaves, ``doc_id, received``. After the last stage within the sources, the top
    node of each tree becomes a node of the tree over all sources.
    """
    extra = [c for c in ("doc_id", "received") if c in nodes.columns]
    members = F.array_sort(F.collect_list(F.struct("position", "hash", *extra)))
    blocks = (nodes.groupBy("tree", "width", F.floor(F.col("position") / SPAN).alias("block")).agg(members.alias("members"))
              .withColumn("level0", F.transform("members", lambda m: F.lower(F.hex(m["hash"])))))

    def parents(level: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(level), F.lit(ARITY))
        return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(level, i, ARITY), "").cast("binary"), 256))

    # A level is hashed into the next one unless the tree is down to one node.
    for n in range(STAGE_LEVELS):
        level = F.col(f"level{n}")
        blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("width") > ARITY**n, parents(level)).otherwise(level))

    def steps(i: Column) -> Column:
        found = []
        for n in range(STAGE_LEVELS):
            level, at = F.col(f"level{n}"), F.floor(i / ARITY**n).cast("int")
            before = F.array_join(F.slice(level, at - at % ARITY + 1, at % ARITY), "")
            after = F.array_join(F.slice(level, at + 2, ARITY - 1 - at % ARITY), "")
            found.append(F.when(F.col("width") > ARITY**n, F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after"))))
        return F.array_compact(F.array(*found))

    if last:
        above = F.lit(None).cast("long"), F.lit(None).cast("long")
    elif to_sources:
        above = F.lit(0).cast("long"), F.col("tree")
    else:
        above = F.col("tree"), F.col("block")
    rows = F.transform("members", lambda m, i: F.struct(m.alias("m"), steps(i).alias("steps")))
    (blocks.select("tree", "width", "block", above[0].alias("parent_tree"), above[1].alias("parent"),
                   F.unhex(F.get(f"level{STAGE_LEVELS}", F.lit(0))).alias("parent_hash"), F.explode(rows).alias("r"))
     .select(F.lit(stage).alias("stage"), "tree", F.col("r.m.position").alias("node"), "width", "block", "parent_tree", "parent", "parent_hash", "r.m.hash", "r.steps",
             *[f"r.m.{c}" for c in extra])
     .write.parquet(path))
    return (nodes.sparkSession.read.parquet(path).where(F.col("node") % SPAN == 0)
            .select("tree", F.ceil(F.col("width") / SPAN).alias("width"), F.col("block").alias("position"), F.col("parent_hash").alias("hash")))


def _stages(width: int) -> int:
    """Stages until a tree of ``width`` leaves is down to one node."""
    n = 0
    while width > 1:
        width, n = -(-width // SPAN), n + 1
    return n


def write_manifest(docs: DataFrame, path: str, received: str = "text") -> dict:
    """Build the tree of ``docs``, store it under the new folder ``path`` and return its summary.

    ``received`` names the column with each text as it arrived, if that may differ from
    the one the manifest is made for. Its hash is kept with the leaf for :func:`verify`.
    The summary, also stored as ``manifest.json``, has the root hash and the counts.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "source", leaf_hash().alias("hash"), leaf_hash(received).alias("received")).write.parquet(f"{path}/hashes")
    leaves = _numbered(spark.read.parquet(f"{path}/hashes"), ["source", "doc_id", "hash", "received"], f"{path}/leaves")
    sources = leaves.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("width"))
    sources = _numbered(sources, ["first"], f"{path}/sources").select(F.col("source").alias("of"), "first", "width", F.col("number").alias("tree"))
    count, widest = sources.agg(F.count(F.lit(1)), F.max("width")).head()
    nodes = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "width", (F.col("number") - F.col("first")).alias("position"), "hash", "doc_id", "received")

    inside, over = _stages(widest or 0), max(1, _stages(count))
    for n in range(inside + over):
        if n == inside:
            # One node is left of each source. They are the leaves of the last tree.
            nodes = nodes.withColumns({"position": F.col("tree"), "tree": F.lit(0).cast("long"), "width": F.lit(count)})
        nodes = _write_stage(nodes, n == inside + over - 1, n == inside - 1, n, f"{path}/nodes/{n}")
    root = nodes.select(F.lower(F.hex("hash"))).head()
    summary = {"root": root[0] if root else None, "sources": count, "source_stages": inside}
    storage.write_text(spark, f"{path}/manifest.json", json.dumps(summary))
    return summary


# Hash the way up from a node through its steps, and gather the siblings on it.
_FOLD = """aggregate(n.steps, {start}, (h, s) ->
    unhex(sha2(concat(lower(hex(s.before)), lower(hex(h)), lower(hex(s.after))), 256)))"""
_SIBLINGS = "aggregate(n.steps, X'', (p, s) -> concat(p, s.before, s.after))"

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT n.doc_id, n.hash AS leaf, IF({{source_stages}} = 0, n.hash, NULL) AS subroot, {_FOLD.format(start="n.received")} AS folded,
         {_SIBLINGS} AS siblings, n.parent_hash, 1 AS stage, n.parent_tree AS tree, n.parent AS node
  FROM {{leaves}} n
  UNION ALL
  SELECT c.doc_id, c.leaf, IF(c.stage = {{source_stages}}, n.hash, c.subroot), {_FOLD.format(start="c.folded")},
         concat(c.siblings, {_SIBLINGS}), n.parent_hash, c.stage + 1, n.parent_tree, n.parent
  FROM climb c JOIN {{inner}} n ON c.stage = n.stage AND c.tree = n.tree AND c.node = n.node
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(parent_hash)) AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = parent_hash AS verified
FROM climb WHERE node IS NULL
"""


def verify(spark: SparkSession, path: str) -> DataFrame:
    """Climb from every received document to the root of the manifest under ``path``.

    Per document: its ``leaf``, the ``subroot`` of its source and the ``root``; ``proof_sha256``,
    a hash of all siblings on the way, from left to right and upwards; the ``folded_root``
    that the received text gives; and whether it is the root (``verified``).
    The result is stored under ``path``.
    """
    summary = json.loads(storage.read_text(spark, f"{path}/manifest.json"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        (spark.sql(CLIMB, leaves=spark.read.parquet(f"{path}/nodes/0"), inner=spark.read.parquet(f"{path}/nodes/*").where("stage > 0"),
                   source_stages=summary["source_stages"])
         .write.parquet(f"{path}/verified"))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    return spark.read.parquet(f"{path}/verified")
