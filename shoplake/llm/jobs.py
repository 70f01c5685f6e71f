"""Ready-made jobs over a folder of text tables.

Each job takes a session and the folder that holds ``documents``, ``labels``,
``embeddings``, ``pages`` and ``conversations`` as Parquet datasets. Tokenizer
files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (byte_bpe, chat_format, exact_dedup, jaccard_join, length_buckets, masked_lm, segment_search,
                          token_store, toxicity, url_reputation)
from shoplake.llm.url_reputation import Rule
from shoplake.session import work_dir
from shoplake.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded to byte-level BPE ids and decoded again."""
    return byte_bpe.round_trip(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by curated rules and host reputation."""
    return url_reputation.judge_urls(read_table(spark, root, "pages"), URL_RULES, work_dir(spark, "hosts"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Token-budget batches of all documents, measured in byte-level BPE tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack every document with an end token, which is all that an empty or NULL text has.

    ``start`` and ``length`` are places in the ids that :func:`byte_bpe.encode_texts` gives, and the end token.
    """
    counted = byte_bpe.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return length_buckets.pack(counted, F.col("n_tokens") + 1, work_dir(spark, "sequences"))


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    docs = read_table(spark, root, "documents")
    return exact_dedup.decisions(docs, exact_dedup.write_index(docs, work_dir(spark, "text-index")))


def format_chats(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and summarise what the strings hold."""
    parts = turns.withColumn("parts", chat_format.text_parts())
    return chat_format.summarise(chat_format.format_conversations(parts))


def token_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the word-piece ids of all documents and list what the store holds."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return token_store.TokenStore(spark, path).documents()


def jaccard_join_job(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that each document belongs to: 85% of all four-word shingles shared."""
    return jaccard_join.link_documents(read_table(spark, root, "documents"), work_dir(spark, "near-copies"), words=4, percent=85)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth embedding."""
    vectors = segment_search.usable_vectors(read_table(spark, root, "embeddings"))
    return segment_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def masked_lm_job(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the whole corpus."""
    return masked_lm.score_corpus(read_table(spark, root, "documents"), work_dir(spark, "windows"))
