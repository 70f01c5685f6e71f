"""Document fingerprints: sums over paragraphs, and likeness of edited texts."""

import hashlib
import random

from pyspark.sql import functions as F

from shoplake.llm import fingerprints
from shoplake.session import work_dir


def vectors(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}


def prose(rnd, n):
    return ["".join(rnd.choices("abcde", k=4)) for _ in range(n)]


def test_paragraphs_add_up(spark):
    rnd = random.Random(1)
    a, b, c = (" ".join(prose(rnd, 9)) for _ in range(3))
    texts = ["\n".join([a, b, c]), "\n".join([c, a, b]), "\n".join([a, b]), c, "\n".join([a, b, b]), None, "", f"{a} {b}\n{c}", "x", "y", "\n"]
    f = vectors(spark, texts)
    assert f[0] == f[1] and f[5] == f[6]
    assert len({tuple(v) for v in f.values()}) == len(texts) - 2
    both = spark.createDataFrame([(f[2], f[3], f[0])], "a array<long>, b array<long>, c array<long>")
    r = both.select(fingerprints.combine(F.col("a"), F.col("b")).alias("sum"), fingerprints.remove(F.col("c"), F.col("b")).alias("rest")).head()
    assert (r.sum, r.rest) == (f[0], f[2])


def test_lanes_count_the_bits_of_word_pairs(spark):
    """Against the definition: each pair of words adds 1 or -1 to every lane."""
    words = ["a", "b", "a", "b", "a"]
    pairs = spark.createDataFrame(list(zip(words, [*words[1:], None])), "x string, y string").select(F.xxhash64("x", "y")).collect()
    got = vectors(spark, [" a b\ta  b a "])[0]
    for i, counter in enumerate(got[fingerprints.IDENTITY:]):
        low, high = (sum(1 if h >> place & 1 else -1 for h, in pairs) for place in (i, i + 31))
        assert counter == (low + (high << 31)) % (1 << 62)


def test_likeness_follows_the_shared_part(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(60):
        words, other = prose(rnd, 400), prose(rnd, 400)
        rows.append((i, "\n".join([" ".join(words[:200]), " ".join(words[200:])]), " ".join(words[:300] + other[:100]), (i + 1) % 60, "x"))
    # Odd rows: NULL and empty texts, a long text of one word, an id that nothing has, a repeated row.
    rows += [(100, None, "", 101, "x"), (101, "", "a", 102, "x"), (102, "ab " * 100_000, "ab " * 100_000, 103, "x"), (None, "a", None, None, "x"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long, fingerprint string")
    got = {r.doc_id: r for r in fingerprints.compare_versions(docs, work_dir(spark, "test-fingerprints")).collect()}
    assert len(got) == len(rows) - 1
    assert all(0.55 < got[i].near_edited < 0.9 and got[i].near_next < 0.45 for i in range(1, 59))
    assert all((got[r[0]].n_chars, got[r[0]].edited_sha256) == (len(r[1] or ""), hashlib.sha256((r[2] or "").encode()).hexdigest()) for r in rows)
    assert (got[100].near_edited, got[100].near_next, got[101].near_edited, got[102].near_edited) == (1, 1, 0, 1)
    assert got[102].near_next is None and got[None].near_next is None
    assert fingerprints.compare_versions(docs.limit(0), work_dir(spark, "test-fingerprints")).count() == 0
