"""Hashed character n-grams of text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from clinark.llm.words import slices

BITS = 16
FEATURES = 1 << BITS


@lru_cache(maxsize=1)
def _lower_case() -> np.ndarray:
    """The lower-case form of every code point that has a single one."""
    low = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x1E944):
        form = chr(c).lower()
        if len(form) == 1:
            low[c] = ord(form)
    return low


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(column: pa.Array, fold_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of a text column, slice by slice, with each row's start (one more than rows)."""
    for _, text, offsets in slices(column):
        codes = np.frombuffer(text.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[offsets]
        yield (_lower_case()[codes] if fold_case else codes), starts


def has_letter(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(_letters()[codes])])[starts]) > 0


def hashed(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature of the n-gram at every character, and whether it lies within its row."""
    value = np.full(len(codes), size * 0x2545F491 & 0xFFFFFFFF, np.uint32)
    for j in range(size):
        value *= np.uint32(0x9E3779B1)
        value[:len(codes) - j] ^= codes[j:] * np.uint32(0x85EBCA77)
    value ^= value >> np.uint32(15)
    value *= np.uint32(0xC2B2AE3D)
    whole = np.ones(len(codes), bool)
    for j in range(1, size):
        ends = starts[1:] - j
        whole[ends[ends >= 0]] = False
    return (value >> np.uint32(32 - BITS)).astype(np.int32), whole


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; 0 for an empty row."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0, dtype=np.float64)
    return out


def distinct_features(codes: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
    """The features that occur in each row, in order."""
    grams = [hashed(codes, starts, n) for n in sizes]
    seen = np.zeros(FEATURES, bool)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        for feature, whole in grams:
            seen[feature[a:b][whole[a:b]]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found
