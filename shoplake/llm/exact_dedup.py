"""Exact deduplication with an extendible-hash index on shared storage.

Texts are equal when they are identical after every run of ASCII white space
became one space; NULL counts as empty. The index holds one entry per distinct
text, made by grouping on the text itself, so bytes decide and not hashes.

Entries lie in buckets by the leading bits of their hash. The directory starts
as one bucket; a bucket with more entries than ``capacity`` splits in two by
the next bit, until it fits. Each bucket is a hash range that one task writes.
Different texts with one hash are chained (``chain`` 1, 2, ...).

Of equal texts the row with the smallest ``doc_id`` stays; a NULL id only stays
if no copy has an id. Rows that repeat both id and text carry the same
decision; :func:`unique_documents` keeps one of them. An empty table gives an
empty index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.columns import unused_name

# The directory has at most 2^16 slots, so it is small enough to broadcast.
MAX_DEPTH = 16
CAPACITY = 1_000_000

INDEX_COLUMNS = ["bucket", "depth", "hash", "chain", "text_sha256", "keep_id", "group_size"]


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space.

    A run that already is one space is not matched, which saves most of the work.
    """
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _slot(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - MAX_DEPTH)


def directory(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """For each hash slot in use: its ``bucket`` (the bucket's first slot) and the bucket's ``depth``."""
    used = entries.groupBy(_slot(F.col("hash")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    prefix = F.expr(f"shiftleft(shiftright(slot, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    levels = used.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))).withColumn("bucket", prefix)
    size = F.sum("n").over(Window.partitionBy("depth", "bucket"))
    fits = (size <= capacity) | (F.col("depth") == MAX_DEPTH)
    return (levels.withColumn("fits", fits).where("fits").groupBy("slot")
            .agg(F.min(F.struct("depth", "bucket")).alias("b")).select("slot", "b.depth", "b.bucket"))


def write_index(docs: DataFrame, path: str, capacity: int = CAPACITY, hashed=F.xxhash64) -> DataFrame:
    """Index the distinct texts of ``docs`` under ``path`` and return the index.

    Copies are counted in each task before the shuffle, so a text that a third
    of all rows share costs no more than any other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalised().alias("text"))
    (texts.groupBy(hashed("text").alias("hash"), "text")
     .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
     .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
     .write.parquet(f"{path}/entries"))
    entries = spark.read.parquet(f"{path}/entries")
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("text_sha256"))
    (entries.withColumn("slot", _slot(F.col("hash"))).join(F.broadcast(directory(entries, capacity)), "slot")
     .repartition("bucket").withColumn("chain", chain).select(*INDEX_COLUMNS)
     .write.parquet(f"{path}/buckets"))
    return spark.read.parquet(f"{path}/buckets")


def decisions(docs: DataFrame, index: DataFrame, hashed=F.xxhash64) -> DataFrame:
    """For every row of ``docs``: which document of its group stays, and whether it is this one."""
    keys = (docs.select("doc_id", normalised().alias("text"))
            .select("doc_id", hashed("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")))
    return (keys.join(index, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def unique_documents(docs: DataFrame, path: str) -> DataFrame:
    """One whole row of ``docs`` per distinct text, with the index written under ``path``."""
    id_key, text_key = (unused_name(docs.columns, name) for name in ("id_key", "text_key"))

    def identity(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias(id_key)

    staying = write_index(docs, path).select(identity("keep_id"), F.col("text_sha256").alias(text_key))
    # Copies differ in their ids, so this key is never hot.
    keyed = docs.select("*", identity("doc_id"), F.sha2(normalised(), 256).alias(text_key))
    return (keyed.join(staying, [id_key, text_key], "left_semi").dropDuplicates([id_key, text_key])
            .select(*docs.columns))
