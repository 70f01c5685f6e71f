"""Byte-level BPE: text to token ids and back, without loss.

A byte-level vocabulary holds byte strings. The ``tokenizers`` library works
on characters, so every byte is written as one printable character (the
table below) before merging; decoding reverses the table. A character of the
text can be split over several tokens, so decoding joins the bytes of all
tokens first and turns them into text last.

NULL and empty texts have no ids and decode to no bytes. Rows are handled one
by one, so repeated rows and extra columns make no difference.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shoplake.llm.columns import gather, slices
from shoplake.llm.pieces import CACHED_PIECES, PieceEncoder

# The public split pattern of this family of vocabularies: contractions,
# letters, digits, other characters, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cached: int = CACHED_PIECES):
        table = byte_characters()
        name = {token: "".join(table[b] for b in token) for token in ranks}
        # A pair merges when its joined bytes are a token; the lowest rank goes first.
        merges = [(name[token[:i]], name[token[i:]])
                  for token in sorted(ranks, key=ranks.__getitem__)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._encoder = PieceEncoder(tokenizer, cached)
        back = {c: b for b, c in enumerate(table)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for written, rank in tokenizer.get_vocab().items():
            tokens[rank] = bytes(back[c] for c in written)
        self._tokens = tokens
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a string column, and the offsets of the rows in them."""
        return self._encoder.encode(column)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self._bytes, self._starts[ids], self._lengths[ids]).tobytes()

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token in the decoded text.

        Tokens that share a split character both cover it.
        """
        data = np.frombuffer(self.decode(ids), np.uint8)
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        ends = np.cumsum(self._lengths[ids])
        starts = ends - self._lengths[ids]
        inside = (data[starts] & 0xC0) == 0x80
        return begins[starts] - inside, begins[ends]

    def stream(self, ids: Sequence[int]) -> Iterator[str]:
        """Text that each token completes; a split character appears with its last token."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for i in ids:
            yield decoder.decode(self._tokens[i])


@lru_cache(maxsize=2)
def codec(ranks_path: str, cached: int = CACHED_PIECES) -> ByteBpe:
    """The codec of a rank file, built once per Python worker."""
    return ByteBpe(read_ranks(ranks_path), cached=cached)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, and ``token_starts`` and ``token_ends``, the characters each token covers."""
    added = "token_ids array<int>, token_starts array<int>, token_ends array<int>"

    def run(batches):
        bpe = codec(ranks_path)
        for batch in slices(batches, text):
            ids, rows = bpe.encode(batch.column(text))
            spans = [bpe.offsets(ids[a:b]) for a, b in zip(rows[:-1], rows[1:])]
            firsts, ends = (np.concatenate([s[i] for s in spans]) for i in (0, 1))
            lists = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(v.astype(np.int32)))
                     for v in (ids, firsts, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists],
                                             [*batch.schema.names, "token_ids", "token_starts", "token_ends"])

    kept = docs.drop("token_ids", "token_starts", "token_ends")
    return kept.mapInArrow(run, f"{_ddl(kept)}, {added}")


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a NULL text has none.

    Counting is a small part of longer jobs whose workers live on, so it keeps fewer pieces in memory.
    """
    def run(batches):
        bpe = codec(ranks_path, CACHED_PIECES // 10)
        for batch in slices(batches):
            _, rows = bpe.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(rows))], ["doc_id", "n_tokens"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def decode_texts(tokens: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of an array of ids; bytes that are not UTF-8 become U+FFFD."""
    def run(batches):
        bpe = codec(ranks_path)
        for batch in batches:
            texts = [bpe.decode(np.array(row or [], np.int64)).decode("utf-8", "replace")
                     for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    kept = tokens.drop("decoded")
    return kept.mapInArrow(run, f"{_ddl(kept)}, decoded string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; per document its number of tokens and two digests.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the decoded bytes.
    """
    def run(batches):
        bpe = codec(ranks_path)
        for batch in slices(batches):
            ids, rows = bpe.encode(batch.column("text"))
            each = [ids[a:b] for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(rows)),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in each], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
