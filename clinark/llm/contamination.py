"""Benchmark decontamination: find benchmark passages in training texts through an FM-index per shard.

Benchmark texts are cut into windows of consecutive words.  Each shard of the
corpus (about ``SHARD_WORDS`` words of a task's documents) gets an FM-index: a
suffix order, the wavelet matrix of its Burrows-Wheeler transform, and sampled
suffix positions.  All windows are searched backwards at once, located through
the samples, and merged into spans to remove.  Only stretches of benchmark
vocabulary as long as the shortest window are indexed, since nothing else can
match; every word of every text is looked at.
"""

from __future__ import annotations

import math
import sys
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinark.llm.scan import scan_text
from clinark.llm.words import ALPHANUMERIC, slices, word_hashes
from clinark.sources.parquet import stored

WINDOW = 10
SHARD_WORDS = 1 << 20
#: Benchmark text searched in one pass over the corpus; a larger benchmark takes several.
BLOCK_CHARS = 2_000_000
SAMPLED = 16
SPANS = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
FOUND = f"n_words long, n_hit long, spans {SPANS}, items array<string>"


class PhraseIndex:
    """FM-index of a word sequence; 0 separates stretches and never matches."""

    def __init__(self, ids: np.ndarray, top: int):
        n = len(ids)
        stops = ids == 0
        rank = np.where(stops, np.cumsum(stops) - 1, ids + int(stops.sum())).astype(np.int64)
        step = 1
        while True:  # sort suffixes by 1, 2, 4, ... words; separators all differ, so this ends
            after = np.zeros(n, np.int64)
            after[:-step or None] = rank[step:] + 1 if step < n else 0
            keys = rank * (max(n, top) + n + 2) + np.where(stops, 0, after)
            order = np.argsort(keys, kind="stable")
            changes = np.diff(keys[order]) != 0
            rank[order] = np.concatenate([[0], np.cumsum(changes)])
            step *= 2
            if changes.all():
                break
        last = ids[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=top + 1))])
        at_sample = (order % SAMPLED == 0) | (last == 0)
        self.sampled, self.sample = at_sample, np.where(at_sample, order, 0)
        self.last = last
        self.levels = []
        for bit in range(int(top).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, n - int(before[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.heads = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[at]
            at = np.where((word >> bit) & 1, zeros + ones, at - ones)
        return at

    def back(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes before row ``at`` go when ``word`` is put before them."""
        return self.starts[word] + self._descend(word, at) - self.heads[word]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all phrases (rows of equal length) and the phrase found at each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[alive, column]
            low, high = self.back(word, low), self.back(word, high)
            alive, low, high = (x[low < high] for x in (alive, low, high))
            if not len(alive):
                break
        counts = high - low
        which = np.repeat(alive, counts)
        row = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        found, walked = np.zeros(len(which), np.int64), 0
        open_ = np.arange(len(which))
        while len(open_):
            done = self.sampled[row]
            found[open_[done]] = self.sample[row[done]] + walked
            open_, row = open_[~done], row[~done]
            row, walked = self.back(self.last[row], row), walked + 1
        return found, which


class Phrases:
    """The distinct windows of a set of benchmark items, by length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        texts = pa.array([t for _, t in items], pa.string())
        hashes, bounds = [np.empty(0, np.uint64)], [0]
        for _, text, offsets in slices(texts):
            words, cuts = word_hashes(text, offsets, ALPHANUMERIC)
            hashes.append(words)
            bounds += (cuts[1:] + bounds[-1]).tolist()
        self.vocabulary, ids = np.unique(np.concatenate(hashes), return_inverse=True)
        owners: dict[int, list] = {}
        windows: dict[int, list] = {}
        for (name, _), a, b in zip(items, bounds, bounds[1:]):
            if size := min(window, b - a):
                windows.setdefault(size, []).append(np.lib.stride_tricks.sliding_window_view(ids[a:b] + 1, size))
                owners.setdefault(size, []).extend([name] * (b - a - size + 1))
        self.sizes = []
        for size in sorted(windows):
            distinct, which = np.unique(np.concatenate(windows[size]), axis=0, return_inverse=True)
            names: list[set] = [set() for _ in distinct]
            for k, name in zip(which.ravel().tolist(), owners[size]):
                names[k].update([name] if name is not None else [])
            self.sizes.append((size, distinct, names))

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[set]]:
        """Which words lie in an occurrence of a window, and each row's items."""
        covered, items = np.zeros(len(words), bool), [set() for _ in bounds[1:]]
        if not self.sizes or not len(words):
            return covered, items
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        # Stretches of known words within a row, as long as the shortest window at least.
        edge = np.flatnonzero(np.diff(known, prepend=False, append=False))
        cuts = np.unique(np.concatenate([edge, bounds]))
        begins, ends = cuts[:-1], cuts[1:]
        long = (ends - begins >= self.sizes[0][0]) & known[np.minimum(begins, len(words) - 1)]
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return covered, items
        heads = np.cumsum(sizes + 1) - sizes
        ids = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
        shift = np.repeat(begins - heads, sizes)
        inside = np.arange(int(sizes.sum())) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
        ids[inside] = at[inside + shift] + 1
        back = np.zeros(len(ids), np.int64)
        back[inside] = inside + shift
        index = PhraseIndex(ids, len(self.vocabulary))
        marks = np.zeros(len(words) + 1, np.int64)
        for size, phrases, names in self.sizes:
            position, which = index.search(phrases)
            position = back[position]
            np.add.at(marks, position, 1)
            np.add.at(marks, position + size, -1)
            rows = np.searchsorted(bounds, position, "right") - 1
            for row, phrase in np.unique(np.stack([rows, which], 1), axis=0).tolist():
                items[row].update(names[phrase])
        return np.cumsum(marks[:-1]) > 0, items


def _scanner(phrases: Phrases):
    def build(column: pa.Array) -> list[pa.Array]:
        n_words, n_hit, spans, items = [], [], [], []

        def shard(parts: list[tuple]) -> None:
            words = np.concatenate([p[0] for p in parts])
            bounds = np.cumsum([0, *np.concatenate([np.diff(p[1]) for p in parts])])
            covered, found = phrases.find(words, bounds)
            n_words.extend(np.diff(bounds).tolist())
            items.extend(sorted(x) for x in found)
            total = np.concatenate([[0], np.cumsum(covered)])
            n_hit.extend(np.diff(total[bounds]).tolist())
            row = 0
            for _, cuts, text, offsets in parts:
                for k in range(len(cuts) - 1):
                    spans.append([])
                    if n_hit[len(spans) - 1]:
                        spans[-1] = _characters(text[offsets[k]:offsets[k + 1]], covered[bounds[row]:bounds[row + 1]])
                    row += 1

        parts, held = [], 0
        for _, text, offsets in slices(column):
            words, cuts = word_hashes(text, offsets, ALPHANUMERIC)
            parts.append((words, cuts, text, offsets))
            held += len(words)
            if held >= SHARD_WORDS:
                shard(parts)
                parts, held = [], 0
        if parts:
            shard(parts)
        span = pa.struct([(k, pa.int64()) for k in ("first_word", "end_word", "start", "end")])
        return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(spans, pa.list_(span)),
                pa.array(items, pa.list_(pa.string()))]

    return build


def _characters(text: np.ndarray, covered: np.ndarray) -> list[dict[str, int]]:
    """Each covered stretch in words and, from its first to its last word, in code points."""
    inside = ALPHANUMERIC[text]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    runs = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return [{"first_word": a, "end_word": b, "start": int(characters[edges[2 * a]]),
             "end": int(characters[edges[2 * b - 1]])} for a, b in zip(runs[::2].tolist(), runs[1::2].tolist())]


def find_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find benchmark windows in every document.

    Returns the ``keep`` columns and: n_words; n_hit, words inside an
    occurrence of a window; spans, the merged stretches to remove, in words
    and code points (ends exclusive); items, ids of the benchmark items found, sorted.
    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  An item of fewer words than ``window`` is one window; NULL and
    empty texts have no words and match nothing; an item without an id still
    marks words.  The benchmark is searched in blocks of ``block_chars``
    characters, one at a time, so that a task holds one block however large
    the benchmark is.  With several blocks the documents are stored once, and
    each further block reads their texts and stores only what it finds.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))

    def scanner(block: int):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        return _scanner(Phrases([tuple(r) for r in part.distinct().collect()], window))

    if blocks == 1:
        return scan_text(documents, text, keep, FOUND, scanner(0))
    row, body, more = (uuid.uuid4().hex for _ in range(3))
    numbered = documents.select(*[documents[f"`{c}`"] for c in keep], documents[f"`{text}`"].cast("string").alias(body),
                                F.monotonically_increasing_id().alias(row))
    first = stored(scan_text(numbered, body, [*keep, body, row], FOUND, scanner(0)), "contamination")
    later = [stored(scan_text(first, body, [row], FOUND, scanner(block)).where("n_hit > 0").select(row, "spans", "items"),
                    "contamination") for block in range(1, blocks)]
    found = reduce(DataFrame.unionByName, later).groupBy(row).agg(F.struct(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")).alias(more))
    also = lambda c: F.when(F.col(more).isNull(), F.col(c)).otherwise(F.concat(c, F.col(more)[c]))
    return first.join(found, row, "left").withColumns({
        "spans": _merged(also("spans")), "items": F.array_sort(F.array_distinct(also("items")))}).withColumn(
        "n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    ).drop(row, body, more)


def _merged(spans: Column) -> Column:
    """Spans in order; those that touch become one."""
    last = lambda done: F.get(done, F.size(done) - 1)
    return F.aggregate(
        F.array_sort(spans), F.expr(f"cast(array() as {SPANS})"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (last(done)["end_word"] >= x["first_word"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                last(done)["first_word"].alias("first_word"),
                F.greatest(last(done)["end_word"], x["end_word"]).alias("end_word"),
                last(done)["start"].alias("start"),
                F.greatest(last(done)["end"], x["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(x))))


def _plain_words(text: str) -> Column:
    """The words of a text in lower case, one space apart: runs of letters, combining marks and digits of any script."""
    return F.trim(F.regexp_replace(F.lower(F.col(f"`{text}`").cast("string")), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def documents_per_item(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How many documents hold the whole text of each benchmark item, to see which benchmarks have leaked.

    Returns item_id and documents for every row of ``benchmark``, repeated and
    NULL ids included.  A document holds an item if the item's words follow
    each other in it; case, punctuation and white space don't matter, accents
    do.  Equal documents count each, several occurrences in one document once.
    An item that is NULL or has no words is held by none.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), _plain_words(item_text).alias("words")).withColumn(
        "phrase", F.sha2("words", 256))
    found = find_contamination(documents.select(_plain_words(text).alias("text")), items, [], item_id="phrase",
                               item_text="words", window=sys.maxsize, block_chars=block_chars)
    counts = found.select(F.explode("items").alias("phrase")).groupBy("phrase").agg(F.count("*").alias("documents"))
    return items.join(counts, "phrase", "left").select("item_id", F.coalesce("documents", F.lit(0)).alias("documents"))


#: The same counts by plain text search, for small tables.
DOCUMENTS_PER_ITEM_SQL = r"""
WITH said AS (
    SELECT ' ' || trim(regexp_replace(lower(text), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) || ' ' AS words FROM documents
), items AS (
    SELECT item_id, row_number() OVER () AS place,
           trim(regexp_replace(lower(text), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS words
    FROM benchmark
)
SELECT any_value(item_id) AS item_id, count(said.words) AS documents
FROM items LEFT JOIN said ON items.words <> '' AND contains(said.words, ' ' || items.words || ' ')
GROUP BY place
"""


def without_spans(text: str = "text", spans: str = "spans"):
    """The text with its spans cut out."""
    return F.aggregate(F.reverse(spans), F.col(text), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")),
        F.substring(t, (s["end"] + 1).cast("int"), F.length(t))))
