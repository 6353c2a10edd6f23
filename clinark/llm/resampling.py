"""Importance resampling: draw the documents whose words look most like those of a target collection.

Word n-grams are hashed into buckets.  A bucket's gain says how much commoner
it is in the target than in the documents; a document's weight is its mean
gain.  Weights plus seeded Gumbel noise give a draw without replacement in
which likelier documents win more often.

Within a batch every n-gram is interned in an open-addressed table, so its
bucket is computed once, and its occurrences are counted and scored by slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinark.llm.scan import scan_text
from clinark.sources.parquet import stored
from clinark.llm.words import ALPHANUMERIC, slices
from clinark.operators.ordering import row_index

BUCKETS = 10_000
#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Interned:
    """The distinct byte strings among ``data[begins:ends]``, in an open-addressed table.

    ``slot`` has the table's slot of each string; ``bucket`` and ``count``
    what is known of each slot (-1 and 0 where it is free).
    """

    def __init__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, buckets: int):
        self._data, self._begins, self._sizes = data, begins, ends - begins
        text, spans = data.tobytes(), list(zip(begins.tolist(), ends.tolist()))
        keys = np.fromiter((xxh64_intdigest(text[a:b]) for a, b in spans), np.uint64, len(spans))
        capacity = 1 << (2 * len(spans) + 1).bit_length()
        holder = np.full(capacity, -1, np.int64)
        self.slot = (keys & np.uint64(capacity - 1)).astype(np.int64)
        open_ = np.arange(len(spans))
        while len(open_):
            at = self.slot[open_]
            free = holder[at] < 0
            holder[at[free]] = open_[free]
            own = holder[at]
            same = (keys[own] == keys[open_]) & (self._sizes[own] == self._sizes[open_])
            same[same] = self._equal(own[same], open_[same])
            open_ = open_[~same]
            self.slot[open_] = (self.slot[open_] + 1) & (capacity - 1)
        self.count = np.bincount(self.slot, minlength=capacity)
        self.bucket = np.full(capacity, -1, np.int64)
        used = np.flatnonzero(holder >= 0)
        self.bucket[used] = [crc32(text[slice(*spans[k])]) % buckets for k in holder[used].tolist()]

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings a[i] and b[i], of the same length, hold the same bytes."""
        sizes = self._sizes[a]
        heads = np.cumsum(sizes) - sizes
        inside = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
        differ = self._data[inside + np.repeat(self._begins[a], sizes)] != self._data[inside + np.repeat(self._begins[b], sizes)]
        return np.add.reduceat(differ, heads, dtype=np.int64) == 0 if len(a) else np.empty(0, bool)


def _words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case with one space after each, where they begin and end, and where each row's words begin."""
    inside = np.concatenate([[False], ALPHANUMERIC[text], [False]])
    row_edge = np.zeros(len(text) + 1, bool)
    row_edge[offsets] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | row_edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | row_edge))
    sizes = ends - begins
    heads = np.cumsum(sizes + 1) - sizes - 1
    out = np.full(int((sizes + 1).sum()), 32, np.uint8)
    step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[step + np.repeat(heads, sizes)] = LOWER[text[step + np.repeat(begins, sizes)]]
    return out, heads, heads + sizes, np.searchsorted(begins, offsets)


def _grams(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, list[tuple[Interned, np.ndarray]]]]:
    """For each slice of a text column: the words of each row, and the n-grams of each length with each row's start."""
    for _, text, offsets in slices(column):
        data, begins, ends, bounds = _words(text, offsets)
        counts = np.diff(bounds)
        found = []
        for size in range(1, longest + 1):
            runs = np.maximum(counts - size + 1, 0)
            starts = np.concatenate([[0], np.cumsum(runs)])
            first = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], runs)
            found.append((Interned(data, begins[first], ends[first + size - 1], buckets), starts))
        yield counts, found


def bucket_counts(documents: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in _grams(batch.column(0), longest, buckets):
                for grams, _ in found:
                    used = grams.bucket >= 0
                    np.add.at(total, grams.bucket[used], grams.count[used])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = documents.select(documents[f"`{text}`"].cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    sums = dict(parts.groupBy("bucket").agg(F.sum("n")).collect())
    return [sums.get(k, 0) for k in range(buckets)]


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """How much likelier each bucket is in the target, in thousandths of a natural logarithm, smoothed by one."""
    buckets, s, t = len(documents), sum(documents), sum(target)
    return np.array([math.floor(1000 * math.log(float(b + 1) * float(s + buckets) / (float(a + 1) * float(t + buckets))))
                     for a, b in zip(documents, target)], np.int64)


def resample(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, by likeness to the target.

    Returns a row for each document: its id; n_features, all its runs of 1 to
    ``longest`` words; weight, their mean gain (0 without any); score, the
    weight with noise that depends on ``seed`` and the id; rank, 1 for the
    highest score, NULL for documents not drawn.  Ties go to the smaller id.
    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  NULL and empty texts have no words.  A document without an id has
    no score and is never drawn; rows that repeat an id score alike and are
    each drawn.  With an empty target, all n-grams gain by rarity alone.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def weigh(column: pa.Array) -> list[pa.Array]:
        words, features, weights = [], [], []
        for counts, found in _grams(column, longest, buckets):
            n, total = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
            for grams, starts in found:
                gain = np.where(grams.bucket >= 0, gains[grams.bucket], 0)[grams.slot]
                total += np.diff(np.concatenate([[0], np.cumsum(gain)])[starts])
                n += np.diff(starts)
            words.extend(counts.tolist())
            features.extend(n.tolist())
            weights.extend((total // np.maximum(n, 1)).tolist())
        return [pa.array(x, pa.int64()) for x in (words, features, weights)]

    ids = documents.select(documents[f"`{doc_id}`"].alias("id"), documents[f"`{text}`"].alias("body"))
    weighed = scan_text(ids, "body", ["id"], "n_words long, n_features long, weight long", weigh)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32))).cast("long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling")

    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole thousandths, so there are some ten thousand different ones at most.
    by_score = scored.where(able).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    wanted = percent * sum(r.n for r in by_score) // 100
    last, reached = None, 0
    for r in by_score:
        if reached >= wanted:
            break
        last, reached = r.score, reached + r.n
    near = F.coalesce(able & (F.col("score") >= F.lit(last).cast("long")), F.lit(False))
    order = [F.desc("score"), F.asc("id"), F.asc("n_features"), F.asc("weight")]
    ranked = row_index(scored.where(near), order).withColumn("rank", F.when(F.col("row_index") < wanted, F.col("row_index") + 1))
    columns = [F.col("id").alias(doc_id), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return ranked.select(*columns).union(scored.where(~near).withColumn("rank", F.lit(None)).select(*columns))
