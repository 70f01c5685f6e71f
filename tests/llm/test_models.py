"""Toxicity and language-model scores on held-out texts; vector search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import masked_lm, segment_search, toxicity
from shoplake.session import work_dir

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ran", "ber", "dol", "fin", "gat", "hul")]


def test_toxicity_on_held_out_texts(spark):
    # Made-up corpus: toxic texts hold forms of three invented insults; half of them are unlabelled.
    rnd = random.Random(1)
    docs, labels, toxic = [(9000, None, 0.5), (9001, "", 0.5), (None, "x", 0.5)], [(1, None), (None, 1)], {}
    for i in range(2000):
        words = rnd.choices(WORDS, k=rnd.randint(10, 60))
        toxic[i] = i % 8 == 0
        if toxic[i]:
            for _ in range(3):
                words[rnd.randrange(len(words))] = rnd.choice(["zurgh", "blyxk", "qwomp"]) + rnd.choice(["", "en", "os"])
        docs.append((i, " ".join(words), 0.5))
        if i % 2 == 0:
            labels.append((i, int(toxic[i])))
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, labels)).where(toxicity.held_out()).collect()
    right = sum((r.toxicity >= 0.5) == toxic.get(r.doc_id, False) for r in got)
    assert len(got) > 300 and right / len(got) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in got)
    none = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, none).where("toxicity < 0.5").count() == docs.count()
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_fluent_text_scores_higher_than_shuffled(spark):
    rnd = random.Random(2)
    follows = {w: rnd.sample(WORDS, 2) for w in WORDS}

    def fluent(n):
        text = [rnd.choice(WORDS)]
        while len(text) < n:
            text.append(rnd.choice(follows[text[-1]]))
        return text

    corpus = spark.createDataFrame([(i, " ".join(fluent(400))) for i in range(600)], "doc_id long, text string")
    words = masked_lm.vocabulary(masked_lm.count_words(corpus))
    network = masked_lm.train(masked_lm.write_windows(corpus, words, work_dir(spark, "test-windows")))
    new = [fluent(60) for _ in range(50)]
    rows = [(2 * i, " ".join(t)) for i, t in enumerate(new)] + [(2 * i + 1, " ".join(rnd.sample(t, 60))) for i, t in enumerate(new)]
    got = {r.doc_id: r for r in masked_lm.score(spark.createDataFrame(rows, "doc_id long, text string"), words, network).collect()}
    better = sum(got[2 * i].log_likelihood > got[2 * i + 1].log_likelihood for i in range(50))
    assert better >= 48 and all(r.n_words == 60 for r in got.values())
    assert np.mean([got[2 * i].mean_log_likelihood for i in range(50)]) > -np.log(len(WORDS)) + 1


def test_language_model_learns_from_every_word(spark):
    # Made-up texts of 40 words: one opening word, then three words in turn.
    text = " ".join(["once"] + ["ka", "lo", "mi"] * 13)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    got = masked_lm.score_corpus(docs, work_dir(spark, "test-windows")).agg(F.min("mean_log_likelihood")).head()[0]
    assert got > -1


def test_language_model_on_odd_rows(spark):
    schema = "doc_id long, text string, windows string"
    rows = [(1, None, "a"), (2, " \n", "a"), (None, "a b", "a"), (3, "a", None), (3, "a", None)]
    got = masked_lm.score_corpus(spark.createDataFrame(rows, schema), work_dir(spark, "test-windows")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.mean_log_likelihood is None) for r in got) == [
        (0, 2, False), (1, 0, True), (2, 0, True), (3, 1, False), (3, 1, False)]
    assert masked_lm.score_corpus(spark.createDataFrame([], schema), work_dir(spark, "test-windows")).count() == 0


@pytest.mark.parametrize("blocks", [(8192, 1024), (40, 7)])
def test_top_k_equals_brute_force(spark, blocks):
    rnd = np.random.default_rng(3)
    vectors = {i: rnd.normal(0, 0.2, 24).round(2) for i in range(300)}
    vectors.update({i: vectors[7] for i in range(300, 330)})
    rows = [(i, v.tolist(), i) for i, v in vectors.items()]
    # Two ids repeat, and one of them is a query's.
    repeats = [(5, vectors[5]), (20, vectors[20]), (20, vectors[21])]
    rows += [(1000, None, 0), (1001, [None] * 24, 0), (1002, [float("nan")] * 24, 0), (1003, [float("inf")] * 24, 0), (None, [9.0] * 24, 0),
             (2000, [1.0, 2.0], 0), (2010, [3.0, 1.0], 0), (2020, [], 0)] + [(i, v.tolist(), 1) for i, v in repeats]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long")
    got = segment_search.top_k(segment_search.usable_vectors(df), F.col("vec_id") % 10 == 0, 5, *blocks).collect()
    whole = [(i, np.floor(v * 256)) for i, v in [*vectors.items(), *repeats]] + [(2000, np.array([256.0, 512])), (2010, np.array([768.0, 256]))]
    want = []
    for n, (q, own) in enumerate(whole):
        if q % 10 == 0:
            best = sorted((-int(own @ v), i) for m, (i, v) in enumerate(whole) if m != n and len(v) == len(own))[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert segment_search.top_k(segment_search.usable_vectors(df.limit(0)), F.lit(True), 5).count() == 0


def test_blocks_meet_in_separate_tasks(spark):
    # Small shuffles are put into one task, where blocks would meet in any case.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        df = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("embedding"))
        got = segment_search.top_k(segment_search.usable_vectors(df, 1), F.col("vec_id") % 10 == 0, 2, 7, 3).collect()
    finally:
        spark.conf.set(setting, before)
    best = {q: [59, 58] for q in range(10, 60, 10)} | {0: [1, 2]}
    assert sorted(tuple(r) for r in got) == [(q, rank, i, 1 + q * i) for q in sorted(best) for rank, i in enumerate(best[q], 1)]


def test_large_scores_are_exact(spark):
    # Inner products between 2^53 and 2^63, which differ by less than a double can tell, and one beyond a long.
    vectors = {0: [2.0**21, 3 / 256], 1: [2.0**21, 1 / 256], 2: [2.0**21, 2 / 256], 3: [2.0**21, 3 / 256], 4: [2.0**40, 0.0]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = segment_search.top_k(segment_search.usable_vectors(df), F.col("vec_id") == 0, 4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(4, 2**63 - 1), (3, 2**58 + 9), (2, 2**58 + 6), (1, 2**58 + 3)]
