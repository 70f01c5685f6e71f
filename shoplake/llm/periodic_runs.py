"""Periodic runs of words, and texts without their repetitions.

A run is a stretch of consecutive words that repeats with its smallest period ``q`` (words
``q`` apart are identical), holds at least ``max(6, 4 * q)`` words, and can't be
extended on either side. Words are separated by ASCII white space and compared exactly.

Runs are found by recursive frequency splitting. In a run with period ``q``, every
word occurs at least four times. So a word that occurs less often in its segment of the
text belongs to no run and splits the segment there, which makes others rare in what
is left; this goes on until nothing changes. What survives is scanned for words that equal
the one a period later. Longer periods work on groups of 2, 4, 8, ... words instead of
single ones: ordinary text has hardly any frequent groups, so few words survive the
first rounds, and only periods at which a group really comes back are scanned.

All texts of a slice are handled at once as NumPy arrays. NULL and empty texts have
no words. Every row is answered on its own, repeated ids or not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columns import IS_SPACE, gather, slices, utf8

PERIODS = 4
LEAST_WORDS = 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _split_by_frequency(at: np.ndarray, part: np.ndarray, group: np.ndarray, times: int, size: int):
    """Drop groups that occur fewer than ``times`` times in their segment, and short segments, until none is left to drop.

    ``at`` are the first words of the groups, ascending; ``part`` numbers their segments.
    """
    while len(at):
        _, same, count = np.unique(part * (int(group.max()) + 1) + group, return_inverse=True, return_counts=True)
        frequent = count[same] >= times
        # Segments end where the text does and where a group was dropped.
        begins = np.ones(len(at), bool)
        begins[1:] = (part[1:] != part[:-1]) | ~frequent[:-1]
        new = np.cumsum(begins & frequent | ~frequent)
        keep = frequent & (np.bincount(new, frequent)[new] >= size)
        at, group = at[keep], group[keep]
        part = np.unique(new[keep], return_inverse=True)[1]
        if keep.all():
            break
    return at, part, group


def _returns(at: np.ndarray, part: np.ndarray, group: np.ndarray, size: int, covered: np.ndarray):
    """Segments and periods from ``size`` to ``2 * size - 1`` at which a group comes back.

    Every run holds a group that starts at a multiple of ``size``, so only those are
    looked up. A return inside a run that is already known can't start a new one.
    """
    n = len(at)
    same = np.unique(part * (int(group.max()) + 1) + group, return_inverse=True)[1] * n
    places = np.sort(same + np.arange(n))
    probe = np.flatnonzero(at % size == 0)
    first = np.searchsorted(places, same[probe] + np.minimum(probe + size, n))
    found = np.searchsorted(places, same[probe] + np.minimum(probe + 2 * size, n)) - first
    lag = gather(places, first, found) - np.repeat(same[probe] + probe, found)
    probe = np.repeat(probe, found)
    new = at[probe] + lag + size > covered[at[probe]]
    return np.unique(np.stack([part[probe[new]], lag[new]], axis=1), axis=0)


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run; ``rows`` are the ``len + 1`` offsets of texts in ``words``."""
    at, group = np.arange(len(words)), words.astype(np.int64)
    part = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    # The furthest end of a known run that starts at or before each word.
    covered = np.zeros(len(words), np.int64)
    found = [np.empty((0, 3), np.int64)]
    size = 1
    while True:
        # A run of period q >= size has at least 3 * size + 1 groups, each at least three times.
        at, part, group = _split_by_frequency(at, part, group, *((PERIODS, LEAST_WORDS) if size == 1 else (3, 3 * size + 1)))
        if not len(at):
            break
        bounds = np.searchsorted(part, np.arange(part[-1] + 2))
        scans = [(0, len(at), 1)] if size == 1 else [
            (bounds[p], bounds[p + 1], lag) for p, lag in _returns(at, part, group, size, covered).tolist()]
        for a, b, lag in scans:
            same = np.zeros(b - a - lag + 2, np.int8)
            same[1:-1] = (group[a:b - lag] == group[a + lag:b]) & (part[a:b - lag] == part[a + lag:b])
            edges = np.flatnonzero(np.diff(same))
            start, length = at[a + edges[::2]], edges[1::2] - edges[::2] + lag + size - 1
            # A run inside a known one has that one's shorter period.
            new = (length >= max(LEAST_WORDS, PERIODS * lag)) & (start + length > covered[start])
            found.append(np.stack([start[new], length[new], np.full(new.sum(), lag)], axis=1))
        runs = np.concatenate(found)
        covered[:] = 0
        np.maximum.at(covered, runs[:, 0], runs[:, 0] + runs[:, 1])
        covered = np.maximum.accumulate(covered)
        # Join each group with the one that follows it.
        pairs = np.arange(max(0, len(at) - size))
        pairs = pairs[part[pairs] == part[pairs + size]]
        joined = group[pairs] * (int(group.max()) + 1) + group[pairs + size]
        at, part, group = at[pairs], part[pairs], np.unique(joined, return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length in bytes of every word, and the offsets of the rows in them."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    begins, ends = np.diff(inside) == 1, np.diff(inside) == -1
    # A text that ends in a word is followed by one that may start with one.
    edge = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    edge = edge[(inside[edge] == 1) & (inside[edge + 1] == 1)]
    begins[edge] = ends[edge] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) - starts, np.searchsorted(starts, rows)


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, rows = utf8(column)
    starts, lengths, offsets = _words(data, rows)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    joined = pa.py_buffer(np.ascontiguousarray(gather(data, starts, lengths)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), joined])
    first, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), offsets)

    owner = np.searchsorted(offsets, first, side="right") - 1
    fields = [pa.array(x) for x in (first - offsets[owner], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows))), pa.int32()),
                                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    # Keep the first period of each run, and every word outside.
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    # Each word takes the space before it along, unless it is the first of its text.
    spaced = np.ones(len(kept), np.int64)
    counts = np.searchsorted(kept, offsets)
    spaced[counts[:-1][np.diff(counts) > 0]] = 0
    sizes = np.concatenate(([0], np.cumsum(lengths[kept] + spaced)))
    text = gather(data, starts[kept] - spaced, lengths[kept] + spaced)
    text[sizes[:-1][spaced == 1]] = 0x20
    return runs, pa.Array.from_buffers(pa.large_string(), len(column),
                                       [None, pa.py_buffer(sizes[counts]), pa.py_buffer(np.ascontiguousarray(text))])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text by start and period, and the text ``collapsed``.

    Runs count words from 0. The collapsed text keeps only the first period of each
    run, and has one space between words. Other columns are not read.
    """
    def run(batches):
        for batch in slices(batches):
            runs, text = _collapse(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, text], ["doc_id", "runs", "collapsed"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with most repetitions, and digests of all runs and of the collapsed text.

    Of runs with equally many repetitions the first counts, then the one with the shorter period.
    """
    # Lengths over periods are compared as products, so exactly.
    by_repetitions = """array_sort(runs, (a, b) -> CASE WHEN a.length * b.period <> b.length * a.period
        THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1) ELSE CAST(sign(a.period - b.period) AS INT) END)"""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", F.get(F.expr(by_repetitions), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
