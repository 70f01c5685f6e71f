"""The Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import jaccard_join
from shoplake.llm.shingles import shingle_sets
from shoplake.session import work_dir


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def families(seed, groups=12, copies=9):
    """Made-up texts: families with growing edits, so that links chain through them."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, " \n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(groups):
        text = rnd.choices(words, k=rnd.randint(5, 80))
        for _ in range(rnd.randint(1, copies)):
            texts.append(" ".join(text))
            if rnd.random() < 0.8:
                text = list(text)
                text[rnd.randrange(len(text))] = rnd.choice(words)
            if rnd.random() < 0.3:
                text = text + rnd.choices(words, k=2)
    rnd.shuffle(texts)
    return dict(enumerate(texts))


def test_shingle_sets_have_the_right_sizes_and_overlaps():
    texts = list(families(1).values()) + ["a b c d " * 50, "x" * 70000 + " y"]
    sets = shingle_sets(pa.array(texts, pa.string()), 4)
    plain = [shingles(t, 4) for t in texts]
    for a, x in zip(sets, plain):
        assert len(a) == len(x) and (np.diff(a.astype(object)) > 0).all()
        for b, y in zip(sets, plain):
            assert len(np.intersect1d(a, b)) == len(x & y)


@pytest.mark.parametrize("seed,region_documents,pivots", [(2, 10_000, 16), (3, 3, 2), (4, 5, 3)])
def test_components_equal_brute_force(spark, seed, region_documents, pivots):
    texts = families(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, region string").repartition(4)
    got = jaccard_join.link_documents(docs, work_dir(spark, "test-join"), 4, 80, region_documents, pivots).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, 4, 80)


def test_overlapping_excerpts_link_through_each_other():
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[start:start + 103]) for start in (0, 43, 14, 20, 24, 29)]
    label = jaccard_join.link_region(shingle_sets(pa.array(texts), 4), 85)
    assert label.tolist() == [0, 1, 2, 2, 2, 2] == [label for _, label in brute_force(dict(enumerate(texts)), 4, 85).values()]


def test_large_regions_of_spread_out_documents_end(spark, monkeypatch):
    # Made-up texts: each joins passages that many others hold too, and every tenth is a near copy of the one before.
    rnd = random.Random(6)
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(12)]
    texts = {}
    for i in range(200):
        texts[i] = texts[i - 1] + f" p0w{i % 12}" if i % 10 == 9 else " ".join(rnd.sample(passages, 5))
    rounds, split = [], jaccard_join._split_regions

    def counted(*args):
        rounds.append(1)
        assert len(rounds) <= 2, "regions do not get smaller"
        return split(*args)

    monkeypatch.setattr(jaccard_join, "_split_regions", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = jaccard_join.link_documents(docs, work_dir(spark, "test-join"), 4, 80, 50, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, 4, 80)
    assert rounds


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (9, None)]
    got = jaccard_join.link_documents(spark.createDataFrame(rows, schema), work_dir(spark, "test-join"))
    assert sorted(map(tuple, got.collect()), key=str) == [(3, 1, 3), (5, 1, 3), (5, 1, 3), (9, 0, 9), (None, 1, None)]
    assert jaccard_join.link_documents(spark.createDataFrame([], schema), work_dir(spark, "test-join")).count() == 0


def test_regions_link_exactly():
    rnd = np.random.default_rng(5)
    for _ in range(60):
        base = rnd.choice(1000, 40, replace=False)
        sets = []
        for _ in range(25):
            keep = base[rnd.random(40) < rnd.choice([0.8, 0.95])]
            sets.append(np.unique(np.append(keep, rnd.integers(0, 1000, rnd.integers(1, 5)))))
        label = np.arange(25)
        for i in range(25):
            for j in range(25):
                shared = len(np.intersect1d(sets[i], sets[j]))
                if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
        assert (jaccard_join.link_region(sets, 80) == label).all()
