"""The token store gives back every document's ids, in order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.token_store import TokenStore, write_tokens
from shoplake.session import work_dir


@pytest.fixture(scope="module")
def tokenizer_path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def expected(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_store_round_trip(spark, tokenizer_path):
    # Made-up texts, some empty, odd or long.
    texts = ["The Cat sat, didn't it?", None, "", "  \n ", "ΟΔΟΣ Σ é   x\x1cy İstanbul <|endoftext|>", "word " * 30000]
    texts += [f"short text number {i} of the corpus with the same words" for i in range(300)]
    rows = [(i * 3, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    path = work_dir(spark, "test-tokens")
    write_tokens(docs, tokenizer_path, path, end_id=1)
    store, start = TokenStore(spark, path), 0
    assert store.dictionary
    got = store.documents().orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, (doc_id, _, _), ids in zip(got, rows, expected(tokenizer_path, texts)):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: r.ids for r in store.read([0, 15, 999999]).collect()} == {
        0: expected(tokenizer_path, texts[:1])[0], 15: expected(tokenizer_path, texts[5:6])[0]}


def test_empty_repeated_and_null_rows(spark, tokenizer_path):
    schema = "doc_id long, text string"
    path = work_dir(spark, "test-tokens")
    write_tokens(spark.createDataFrame([], schema), tokenizer_path, f"{path}/none", end_id=1)
    assert TokenStore(spark, f"{path}/none").documents().count() == 0
    write_tokens(spark.createDataFrame([(2, "b"), (2, "b"), (None, "a")], schema), tokenizer_path, f"{path}/few", end_id=1)
    got = sorted(((r.start, r.doc_id, r.n_tokens) for r in TokenStore(spark, f"{path}/few").documents().collect()))
    assert got == [(0, None, 2), (2, 2, 2), (4, 2, 2)]
