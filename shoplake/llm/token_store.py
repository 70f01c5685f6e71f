"""Token ids on storage: compressed per document, readable one document at a time.

``write_tokens`` encodes texts and stores their ids in ascending id order.
The store is a folder with two Parquet datasets:

- ``blocks``: each row holds the documents of about 256 KB of ids. ``frames``
  is one Zstandard frame per document, joined; ``ends`` is the offset index
  into it, ``n_tokens`` the length of each document. ``part`` and
  ``start_in_part`` place the block in the order of all ids.
- ``dictionary``: the Zstandard dictionary that all frames share, with its hash.
  Short documents compress badly alone; the dictionary gives them a common start.

Ids are little-endian unsigned integers of ``id_bytes`` bytes. Every document
ends with the end id, so an empty or NULL text still has one id. Rows with the
same document id are all kept, next to each other; a NULL id sorts first.
Other columns are ignored. An empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.columns import slices
from shoplake.llm.pieces import PieceEncoder

LEVEL = 3
BLOCK_BYTES = 256 << 10
DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted on the starts of this many texts. It changes the
# size of the store, never its content.
DICTIONARY_TEXTS = 1000
DICTIONARY_TEXT_CHARS = 4000

BLOCKS = ("part int, start_in_part long, id_bytes int, dictionary_sha256 string, "
          "doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary")


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, built once per Python worker."""
    return PieceEncoder(Tokenizer.from_file(tokenizer_path))


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary fitted on the ids of a bounded sample; empty if there is too little text."""
    texts = [r[0] for r in docs.where("text != ''").select(F.substring("text", 1, DICTIONARY_TEXT_CHARS))
             .limit(DICTIONARY_TEXTS).collect()]
    ids, rows = encoder(tokenizer_path).encode(pa.array(texts, pa.string()))
    samples = [ids[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> dict:
    if not dictionary:
        return {}
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)  # Else every short document would prepare it anew.
    return {"dict_data": shared}


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode ``text`` of every row and store the ids at ``path``, ordered by ``doc_id``."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterable[pa.RecordBatch]):
        encode = encoder(tokenizer_path)
        compress = zstandard.ZstdCompressor(level=LEVEL, **_shared(dictionary)).compress
        part, written = TaskContext.get().partitionId(), 0
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in slices(batches):
            ids, rows = encode.encode(batch.column("text"))
            frames = [compress(ids[a:b].tobytes() + end) for a, b in zip(rows[:-1], rows[1:])]
            lengths, doc_ids = np.diff(rows) + 1, batch.column("doc_id").to_pylist()
            size = BLOCK_BYTES // encode.dtype.itemsize
            cuts = np.unique(np.searchsorted(rows, np.arange(0, rows[-1] + size, size)).clip(0, len(batch)))
            for a, b in zip([0, *cuts[1:-1]], [*cuts[1:-1], len(batch)]):
                columns = [part, written, encode.dtype.itemsize, digest, doc_ids[a:b], lengths[a:b],
                           np.cumsum([len(f) for f in frames[a:b]]), b"".join(frames[a:b])]
                written += int(lengths[a:b].sum())
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, _BLOCK_TYPES)], _BLOCK_NAMES)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


_BLOCK_NAMES = [c.split()[0] for c in BLOCKS.split(", ")]
_LONGS = pa.list_(pa.int64())
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int32(), pa.string(), _LONGS, _LONGS, _LONGS, pa.binary()]


class TokenStore:
    """A folder written by :func:`write_tokens`."""

    def __init__(self, spark: SparkSession, path: str):
        self.digest, dictionary = spark.read.parquet(f"{path}/dictionary").head()
        self.dictionary = bytes(dictionary)
        self.blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def _open(self):
        """A function that yields (document id, ids) for the frames of a block; runs in tasks."""
        expected, dictionary = self.digest, self.dictionary

        def documents(block: dict, wanted: frozenset | None = None):
            if block["dictionary_sha256"] != expected:
                raise ValueError("the block was compressed with another dictionary")
            decompress = zstandard.ZstdDecompressor(**_shared(dictionary)).decompress
            first = 0
            for doc_id, end in zip(block["doc_ids"], block["ends"]):
                if wanted is None or doc_id in wanted:
                    yield doc_id, np.frombuffer(decompress(block["frames"][first:end]), f"<u{block['id_bytes']}")
                first = end

        return documents

    def read(self, doc_ids: Sequence[int]) -> DataFrame:
        """``doc_id`` and ``ids`` of a few documents; only their frames are decompressed."""
        documents, wanted = self._open(), frozenset(doc_ids)

        def run(batches):
            for batch in batches:
                for block in batch.to_pylist():
                    found = [(d, ids.tolist()) for d, ids in documents(block, wanted)]
                    yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()),
                                                      pa.array([i for _, i in found], _LONGS)], ["doc_id", "ids"])

        holds = F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>"))
        return self.blocks.where(holds).mapInArrow(run, "doc_id long, ids array<long>")

    def documents(self) -> DataFrame:
        """One row per document: its first position among all ids, its length and a checksum.

        ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
        """
        documents = self._open()

        def run(batches):
            for batch in batches:
                for block in batch.to_pylist():
                    found = list(documents(block))
                    lengths = np.array([len(ids) for _, ids in found], np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([d for d, _ in found], pa.int64()), pa.array([block["part"]] * len(found), pa.int32()),
                        pa.array(block["start_in_part"] + np.cumsum(lengths) - lengths), pa.array(lengths),
                        pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found], pa.int64()),
                    ], ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])

        # One row per part, however large the store is.
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = (self.blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
                 .groupBy("part").agg(F.sum("n").alias("n"))
                 .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
        read = self.blocks.mapInArrow(
            run, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
        return read.join(parts, "part").select(
            "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
