"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shoplake.llm import byte_bpe, jobs

# Made-up texts with awkward characters, spaces and control strings.
TEXTS = ["", None, " ", "a", "Hello world, it's   fine\n\n  ok ", "héé    x   y　 z", "日本語 text 🙂🙂 é",
         "\x1c\x1d a\x1c b", "<|endoftext|> hi <|im_end|>", "a" * 5000, "\t\n\r\n   x", "don't we'LL 123 4567 !!??", "\u0085    q"]


@pytest.fixture(scope="module")
def ranks_path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path),
                             special_tokens={})


def random_texts(n):
    rnd = random.Random(4)
    alphabet = " \n\t'stre,.;12aéßñ日🙂  ́\x1fAB" + " " * 6
    return ["".join(rnd.choices(alphabet, k=rnd.randint(0, 60))) for _ in range(n)]


def test_ids_equal_tiktoken_and_decode_exactly(ranks_path, reference):
    bpe = byte_bpe.codec(ranks_path)
    texts = TEXTS + random_texts(3000)
    ids, rows = bpe.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, rows[:-1], rows[1:]):
        assert ids[a:b].tolist() == reference.encode_ordinary(text or ""), repr(text)
        assert bpe.decode(ids[a:b]) == (text or "").encode()


def test_every_character_splits_as_tiktoken_does(ranks_path, reference):
    bpe = byte_bpe.codec(ranks_path)
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(1, 0x3000)]
    ids, rows = bpe.encode(pa.array(texts, pa.string()))
    wrong = [t for t, a, b in zip(texts, rows[:-1], rows[1:]) if ids[a:b].tolist() != reference.encode_ordinary(t)]
    assert not wrong, (len(wrong), wrong[:20])


def test_split_characters(ranks_path):
    bpe = byte_bpe.codec(ranks_path)
    text = "ok 🙂語"
    ids, _ = bpe.encode(pa.array([text]))
    starts, ends = bpe.offsets(ids)
    assert len(ids) > len(text) - 2 and starts[0] == 0 and ends[-1] == len(text)
    assert all(0 < e - s for s, e in zip(starts, ends)) and (starts[1:] <= ends[:-1]).all()
    pieces = list(bpe.stream(ids.tolist()))
    assert "".join(pieces) == text and "" in pieces and "�" not in "".join(pieces)


def test_dataframe_round_trip(spark, ranks_path, reference):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    back = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks_path), ranks_path)
    assert all(r.decoded == (r.text or "") for r in back.collect())
    for r in byte_bpe.round_trip(docs, ranks_path).where("doc_id IS NOT NULL").collect():
        want = reference.encode_ordinary(TEXTS[r.doc_id] or "")
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.round_trip(docs.limit(0), ranks_path).count() == 0


def test_packing_covers_every_token(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, "again"), (None, "x y")], "doc_id long, text string")
    packed = defaultdict(int)
    for r in jobs.pack_documents(spark, docs).collect():
        packed[r.doc_id] += r.length
    want = defaultdict(int)
    for r in docs.collect():
        want[r.doc_id] += len(reference.encode_ordinary(r.text or "")) + 1
    assert packed == want
