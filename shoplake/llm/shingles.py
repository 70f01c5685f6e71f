"""Word shingles of a string column as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, compared without
regard to the case of A-Z. A shingle is ``n`` words in a row; a text of fewer
words is one shingle of all of them, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoplake.llm.columns import IS_SPACE, utf8

_random = np.random.default_rng(2024)
_PLACES = 1 << 16
_PLACE = _random.integers(0, 1 << 63, _PLACES, np.uint64) * 2 + 1
_CODE = _random.integers(1, 1 << 63, 256, np.uint64)
_CODE[65:91] = _CODE[97:123]
_CODE[IS_SPACE] = 0


def _mix(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(column: pa.Array, gaps: np.ndarray = IS_SPACE, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words of a column, and the ``len + 1`` offsets of its rows in them.

    ``gaps`` marks the bytes between words. For each length in ``stems``, one
    more array follows with the hashes of the words' first bytes.
    """
    data, rows = utf8(column)
    first = ~gaps[data]
    after_word = first[:-1].copy()
    after_word[rows[(rows > 0) & (rows < len(data))] - 1] = False
    first[1:] &= ~after_word
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(rows), np.int64), *[np.empty(0, np.uint64)] * len(stems)
    data = data[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(starts, append=len(data) + starts[0]))
    values = _CODE[data] * _PLACE[place % _PLACES]
    values[gaps[data]] = 0
    begins = starts - starts[0]
    return (_mix(np.add.reduceat(values, begins)), np.searchsorted(starts, rows),
            *[_mix(np.add.reduceat(np.where(place < n, values, 0), begins) + np.uint64(n)) for n in stems])


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct shingles of each row, sorted."""
    words, rows = word_hashes(column)
    weights = _PLACE[:n]
    joined = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i, weight in enumerate(weights):
        joined += words[i:i + len(joined)] * weight
    joined = _mix(joined)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= n:
            found = np.sort(joined[a:b - n + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            sets.append(_mix((words[a:b] * weights[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
