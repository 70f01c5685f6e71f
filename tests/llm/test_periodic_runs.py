"""Periodic runs against a search over all periods, and texts put together again."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from shoplake.llm import periodic_runs


def runs_of(words):
    """Every run, by trying each period at each place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd, alphabet):
    words = []
    while len(words) < 120 and rnd.random() < 0.85:
        unit = [rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))]
        words += unit * rnd.randint(1, 7) + unit[:rnd.randint(0, len(unit))]
    return words


def test_runs_equal_those_of_a_full_search():
    rnd = random.Random(1)
    for _ in range(1500):
        texts = [repetitive(rnd, range(rnd.randint(1, 4))) for _ in range(rnd.randint(1, 4))]
        rows = np.cumsum([0] + [len(t) for t in texts])
        got = periodic_runs.find_runs(np.array(sum(texts, []), np.int32), rows)
        want = [(start + at, length, q) for t, at in zip(texts, rows.tolist()) for start, length, q in runs_of(t)]
        assert list(zip(*(x.tolist() for x in got))) == want


def test_long_runs_and_long_texts_take_little_time():
    for words, found in [(np.arange(300_000) % 3, 1), (np.zeros(300_000, np.int64), 1), (np.arange(300_000), 0)]:
        assert len(periodic_runs.find_runs(words, np.array([0, len(words)]))[0]) == found


def test_collapsed_texts(spark):
    rnd = random.Random(2)
    # Made-up texts with other white space, characters beyond ASCII, and neighbours without a gap.
    texts = ["".join(w + rnd.choice([" ", "\n", "\t\x0b ", "  "]) for w in repetitive(rnd, ["a", "é", "日本", "a b"])) for _ in range(300)]
    texts += [None, "", " \n", "a a a a a a", "x", "a b a b a b a b", "spam " * 50_000, "a a a a a a b b b b b b", *["w"] * 6]
    rows = [(None if i % 50 == 0 else i % 290, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 50_000 else [(0, 50_000, 1)]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        want.append((doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                     *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed))))
    assert sorted(map(tuple, periodic_runs.summarise_runs(docs).collect()), key=repr) == sorted(want, key=repr)
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0
