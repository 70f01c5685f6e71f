"""A text corpus made ready for training: filter, deduplicate and pack the documents.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept. ``sf_dir`` is the folder of the text tables.

NULL texts count as empty. Stages tell rows apart by id and text, not by id alone, so
a repeated id never takes another text along. All but the last return whole rows, with
any further columns, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import exact_dedup, jaccard_join, jobs, toxicity
from shoplake.llm.columns import unused_name
from shoplake.session import work_dir
from shoplake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Rows without a text stay."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score = unused_name(docs.columns, "toxicity")
    return toxicity.score(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: that with the smallest id."""
    return exact_dedup.unique_documents(docs, work_dir(spark, "text-index"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return jaccard_join.unique_documents(docs, work_dir(spark, "near-copies"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all documents to token-budget batches."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage and read again by the next."""
    docs, work = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
