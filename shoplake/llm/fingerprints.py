"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A fingerprint is a vector of counters modulo a power of two. Every paragraph (a line
of the text) is hashed into such a vector, and that of a text is the sum over its
paragraphs. So the order of paragraphs doesn't matter, and a paragraph is inserted
or deleted by adding or subtracting its vector, without reading the text again.

The vector has two parts:

- ``IDENTITY`` counters modulo 2^32 take the paragraph's SHA-256 in eight slices. They
  tell different texts apart.
- ``LIKENESS`` counters modulo 2^62 hold two lanes of 31 bits each. Every pair of
  neighbouring words adds 1 or -1 to each lane, by a bit of its hash. The squared
  difference of two texts' lanes then estimates how many word pairs only one has.

NULL counts as the empty text. Rows that repeat a key are parts of one document: their
paragraphs add up. Words are summed up in the task that reads them, so only one small
vector for each document and task is shuffled, however long or frequent a text is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = 8
LIKENESS = 32
_MODULI = [1 << 32] * IDENTITY + [1 << 62] * LIKENESS
_BOTH_LANES = (1 << 31) + 1
_LANE = (1 << 31) - 1


def _moduli() -> Column:
    return F.array(*[F.lit(m - 1).cast("long") for m in _MODULI])


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(F.zip_with(a, b, lambda x, y: x + y), _moduli(), lambda x, m: x.bitwiseAND(m))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of the first text without the second one's paragraphs."""
    return F.zip_with(F.zip_with(a, b, lambda x, y: x - y), _moduli(), lambda x, m: x.bitwiseAND(m))


def _word_pairs(paragraph: Column) -> Column:
    """A hash of each word with the next one; the last word has none."""
    words = F.array_remove(F.split(paragraph, r"[\x20\x09-\x0D]+"), "")
    return F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` vector of every document; other columns are not read."""
    paragraphs = docs.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_paragraph"))
    # Hashed before the words are taken apart, so once for each paragraph.
    hashed = paragraphs.select(*keys, F.sha2("_paragraph", 256).alias("_digest"), _word_pairs(F.col("_paragraph")).alias("_pairs"))
    pairs = hashed.select(*keys, "_digest", F.posexplode_outer("_pairs").alias("_place", "_pair"))
    # The first pair of a paragraph, or the row of an empty one, brings its digest.
    first = F.coalesce("_place", F.lit(0)) == 0
    digest = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(IDENTITY)]
    ones = [F.shiftright("_pair", i).bitwiseAND(F.lit(_BOTH_LANES)) for i in range(LIKENESS)]
    sums = pairs.groupBy(*keys).agg(F.count("_pair").alias("_n"),
                                    *[F.sum(F.when(first, d).otherwise(0)).alias(f"_d{i}") for i, d in enumerate(digest)],
                                    *[F.coalesce(F.sum(o), F.lit(0)).alias(f"_o{i}") for i, o in enumerate(ones)])
    # A lane with k ones of n bits stands at k - (n - k).
    steps = [F.col(f"_o{i}") * 2 - F.col("_n") * F.lit(_BOTH_LANES) for i in range(LIKENESS)]
    counters = [c.bitwiseAND(F.lit(m - 1)) for c, m in zip([*[F.col(f"_d{i}") for i in range(IDENTITY)], *steps], _MODULI)]
    return sums.select(*keys, F.array(*counters).alias("fingerprint"))


def as_text(vector: Column) -> Column:
    """The vector as 16 hexadecimal digits for each counter."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def _squares(vector: Column) -> Column:
    """Squared length of a vector's lanes."""
    def square(x: Column) -> Column:
        low = x.bitwiseAND(F.lit(_LANE))
        low = F.when(low > _LANE // 2, low - _LANE - 1).otherwise(low)
        high = F.shiftright(x - low, 31).bitwiseAND(F.lit(_LANE))
        high = F.when(high > _LANE // 2, high - _LANE - 1).otherwise(high)
        return low.cast("double") * low + high.cast("double") * high

    return F.aggregate(F.slice(vector, IDENTITY + 1, LIKENESS), F.lit(0.0), lambda total, x: total + square(x))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, from their fingerprints alone.

    1 for equal fingerprints, about 0 for unrelated texts, NULL if one is NULL.
    """
    total = _squares(a) + _squares(b)
    return F.when(a == b, F.lit(1.0)).when(total == 0, F.lit(0.0)).when(
        total > 0, F.greatest(F.lit(0.0), 1 - _squares(remove(a, b)) / total))


def compare_versions(docs: DataFrame, path: str) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``docs`` has ``doc_id, text, edited`` and ``next_id``, another document to compare
    with; other columns are ignored. The fingerprints are stored under ``path``
    before they are compared. One row for each distinct row of ``docs``; ``near_next``
    is NULL if no document has the id ``next_id``.
    """
    spark, keys = docs.sparkSession, ["doc_id", "next_id", "n_chars", "digest"]
    named = docs.select("doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        F.unhex(F.sha2(F.coalesce("edited", F.lit("")), 256)).alias("digest"), F.array("text", "edited").alias("texts"))
    fingerprints(named.select(*keys, F.posexplode("texts").alias("version", "text")), [*keys, "version"]).write.parquet(path)
    stored = spark.read.parquet(path)
    versions = stored.groupBy(*keys).agg(*[F.first(F.when(F.col("version") == v, F.col("fingerprint")), True).alias(name)
                                           for v, name in enumerate("ab")])
    others = stored.where("version = 0").select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("c"))
    return (versions.join(others, "next_id", "left")
            .select("doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"), as_text(F.col("a")).alias("fingerprint"), as_text(F.col("b")).alias("edited_fingerprint"),
                    likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("c")).alias("near_next")))
