"""Token ids of text columns, encoding each distinct piece of text once per worker.

Text is cut before a run of white space that follows another character, and
before punctuation that follows a letter. The tokenizers used here never join
characters across such a place, so the ids of a text are the ids of its pieces
in order. Words repeat a lot, and the
library's slow part then runs on distinct pieces only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoplake.llm.columns import IS_SPACE, gather, utf8

# About 200 MB in each Python worker. Pieces found later are rare ones.
CACHED_PIECES = 1_000_000
_LOOKUP = 4096
_LETTER, _PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Offsets at which pieces begin, with the end of the data as the last."""
    space = IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
    # Not after a character that may itself be white space beyond ASCII: those
    # are encoded as C2 85, C2 A0, or three bytes starting with E1, E2 or E3.
    late = np.flatnonzero(begins[1:] & (data >= 0x80)) + 1
    two, three = data[late - 2], data[np.maximum(late - 3, 0)]
    unsafe = ((two == 0xC2) & np.isin(data[late - 1], (0x85, 0xA0))) | np.isin(three, (0xE1, 0xE2, 0xE3))
    begins[late[unsafe]] = False
    begins[rows] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Encodes string columns with a ``tokenizers`` tokenizer, without special tokens."""

    def __init__(self, tokenizer: Tokenizer, cached: int = CACHED_PIECES):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ids: dict[str, bytes] = {}
        self._cached = cached

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the ``len + 1`` offsets of the rows in it."""
        data, rows = utf8(column)
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(rows), np.int64)
        starts = piece_starts(data, rows)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                       [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        ids = self._lookup(coded.dictionary.to_pylist())
        width = self.dtype.itemsize
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // width
        code = coded.indices.to_numpy()
        flat = gather(np.frombuffer(b"".join(ids), self.dtype), (np.cumsum(lengths) - lengths)[code], lengths[code])
        before = np.concatenate(([0], np.cumsum(lengths[code])))
        return flat, before[np.searchsorted(starts, rows)]

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        known = self._ids
        new = [p for p in pieces if p not in known]
        found = {}
        for i in range(0, len(new), _LOOKUP):
            part = new[i:i + _LOOKUP]
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, self.dtype).tobytes()
            ends = np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(part)), side="right")
            first = 0
            for piece, end in zip(part, (ends * self.dtype.itemsize).tolist()):
                found[piece] = ids[first:end]
                first = end
        if len(known) + len(found) <= self._cached:
            known.update(found)
        return [known[p] if p in known else found[p] for p in pieces]
