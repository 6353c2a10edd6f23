"""Vectorised word and character n-gram hashing over Arrow text columns.

Everything here works on bounded slices of an Arrow batch, so a task's memory
depends on the slice size and its longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D

#: Bytes of words that any white space ends, and of words of letters, digits and non-ASCII text.
SPACED = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly: equal inputs stay equal, others look random."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's index, the run's UTF-8 bytes and its row offsets
    (one more than rows).  NULL texts count as empty; a row is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, text[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the step and of its inverse, for as many bytes as a slice has."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        steps = np.full(SLICE_BYTES, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _letter_values(kept: bytes) -> np.ndarray:
    """A random number for each byte, the same for both cases of A-Z, 0 outside words."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[65:91] = values[97:123]
    values[np.frombuffer(kept, bool) == 0] = 0
    return values


def word_hashes(text: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z taken as a-z) and where each row's words begin (one more than rows).

    ``kept`` says which bytes belong to words.
    """
    if not len(text):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = kept[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers()
    values, sums = _letter_values(kept.tobytes()), np.zeros(len(at), np.uint64)
    for p in range(0, len(text), SLICE_BYTES):  # in pieces, as one text may be very long
        piece = values[text[p:p + SLICE_BYTES]]
        piece *= up[:len(piece)]
        a, b = np.searchsorted(at, [p, p + len(piece)])
        heads = at[a:b] - p
        if a:  # the rest of a word that began in an earlier piece
            rest = piece[:heads[0] if a < b else None].sum(keepdims=True)
            sums[a - 1:a] += rest * np.uint64(pow(_STEP, p - int(at[a - 1]), 1 << 64))
        if a < b:
            sums[a:b] = np.add.reduceat(piece, heads) * down[heads]
    return mixed(sums), np.searchsorted(at, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and where each row's runs begin.

    A row with fewer words, but not none, has its whole sequence as its one run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    rows = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(starts[-1]) - starts[rows] + bounds[rows]
    length = np.minimum(counts, size)[rows]
    out = length.astype(np.uint64) * _ODD
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        factor = np.uint64(pow(_STEP, j + 3, 1 << 64))
        out += np.where(length > j, padded[at + j], np.uint64(0)) * factor
    return mixed(out), starts
