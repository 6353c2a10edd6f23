"""Document fingerprints by MinHash.

A fingerprint keeps, for each of ``PERMUTATIONS`` random orders of all five-word
shingles, a byte of the shingle that comes first in a text.  The share of equal
bytes estimates how many shingles two texts have in common.  To find similar
documents, fingerprints are cut into bands that are joined in Spark, and the
overlap of what meets is verified on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.operators.components import components
from clinark.llm.groups import connected
from clinark.llm.near_duplicates import confirmed_groups, likely_links
from clinark.llm.scan import scan_text
from clinark.sources.parquet import stored
from clinark.llm.words import SPACED, mixed, shingles, slices, word_hashes

SHINGLE = 5
PERMUTATIONS = 128
#: Bytes that must agree for two fingerprints to meet: 32 bands of 4 miss a pair of 75 % likeness once in 200,000 times.
BAND = 4
#: Members of a band that are compared in one task.
TILE_ROWS = 1000
#: Shingles hashed at a time, so that the work stays in the processor's cache.
STRETCH = 1 << 13


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of universal hash functions (a * x + b, upper half) on 32-bit numbers."""
    seeds = mixed(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).reshape(2, -1)
    return seeds[0] | np.uint64(1), seeds[1]


def fingerprint(column: pa.Array) -> list[bytes]:
    """The fingerprint of each text: ``PERMUTATIONS`` bytes, none for a text without words."""
    out: list[bytes] = []
    factors, offsets = _permutations()
    for _, text, bounds in slices(column):
        values, starts = shingles(*word_hashes(text, bounds, SPACED), SHINGLE)
        values >>= np.uint64(32)
        full = np.flatnonzero(np.diff(starts))
        lowest = np.full((len(starts) - 1, PERMUTATIONS), np.iinfo(np.uint64).max, np.uint64)
        for a in range(0, len(values), STRETCH):
            part = values[a:a + STRETCH]
            low, high = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, a + len(part), "left")
            rows = full[np.searchsorted(full, low):np.searchsorted(full, high)]
            heads = np.maximum(starts[rows] - a, 0)
            for k in range(PERMUTATIONS):
                least = np.minimum.reduceat(part * factors[k] + offsets[k] >> np.uint64(32), heads)
                lowest[rows, k] = np.minimum(lowest[rows, k], least)
        kept = lowest.astype(np.uint8)
        filled = np.diff(starts) > 0
        out.extend(row.tobytes() if words else b"" for row, words in zip(kept, filled))
    return out


def likeness(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Estimated share of common shingles of fingerprints a[i] and b[i]: 1 if equal, 0 if only one has words."""
    equal = np.array([x == y for x, y in zip(a, b)], bool)
    both = np.array([bool(x and y) for x, y in zip(a, b)], bool)
    out = equal.astype(np.float64)
    if both.any():
        left, right = (np.frombuffer(b"".join(x for x, keep in zip(side, both) if keep), np.uint8).reshape(-1, PERMUTATIONS)
                       for side in (a, b))
        chance = 1 / 256  # unrelated bytes are equal this often
        out[both] = np.maximum(0, ((left == right).mean(1) - chance) / (1 - chance))
    return out


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def _compared(texts: pa.Array) -> list[pa.Array]:
    """What ``COMPARED`` lists, for each text but the last, which only follows another."""
    own = texts.to_pylist()
    changed = [edited(t, after) for t, after in zip(own, own[1:])]
    found, remade = fingerprint(texts), fingerprint(pa.array(changed, pa.large_string()))
    return [pa.array([len(t) for t in own[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).digest() for t in changed], pa.binary()),
            pa.array(found[:-1], pa.binary()), pa.array(remade, pa.binary()),
            pa.array(likeness(found[:-1], remade)), pa.array(likeness(found[:-1], found[1:]))]


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted documents of a task; its first and last text come out as they are as well."""
    part, last = TaskContext.get().partitionId(), None

    def rows(ids: pa.Array, found: list[pa.Array] | None, opens: bool | None = None, text: pa.Array | None = None) -> pa.RecordBatch:
        n = len(ids)
        nothing = [pa.nulls(n, t) for t in (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64())]
        columns = [ids, *(found or nothing), pa.array([part] * n, pa.int32()), pa.array([opens] * n, pa.bool_()),
                   pa.nulls(n, pa.string()) if text is None else text.cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, [str(k) for k in range(len(columns))])

    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield rows(batch.column(0)[:1], None, True, batch.column(1)[:1])
        run = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        ids, texts = (c.chunk(0) for c in run.columns)
        if len(ids) > 1:
            yield rows(ids[:-1], _compared(texts))
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield rows(last.column(0), None, False, last.column(1))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            text, following = batch.column(1)[k].as_py(), batch.column(2)[k].as_py()
            found = _compared(pa.array([text, following], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[k:k + 1], *found], [str(k) for k in range(len(found) + 1)])


def compare_with_edits(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, an edited version of it, and the document that follows it by id.

    The edited text ends in the beginning of the following document (see
    ``edited``); the last document is followed by the first.  Returns a row
    for each document: its id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (lower-case hexadecimal digits, none without words),
    near_edited and near_next (likeness to the edited text and to the
    following document).  NULL texts count as empty.  A document without an
    id comes first; rows that repeat an id follow each other by text.

    Texts are sorted by id across tasks once.  The last document of a task is
    compared with the first of the next task afterwards.
    """
    held = documents.select(documents[f"`{doc_id}`"].alias("id"), F.coalesce(documents[f"`{text}`"].cast("string"), F.lit("")).alias("body"))
    key = f"id {held.schema['id'].dataType.simpleString()}, {COMPARED}"
    ordered = held.repartitionByRange("id").sortWithinPartitions("id", "body")
    found = stored(ordered.mapInArrow(_along, f"{key}, part int, opens boolean, body string"), "fingerprints")

    # One row for each task from here on.
    firsts = found.where("opens").select(F.col("part").alias("next_part"), F.col("body").alias("next_body"))
    parts = sorted(r.next_part for r in firsts.select("next_part").collect())
    after = documents.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    lasts = found.where("not opens").select("part", "id", "body").join(after, "part").join(firsts, "next_part")
    whole = found.where("opens is null").drop("part", "opens", "body").union(
        lasts.select("id", "body", "next_body").mapInArrow(_pairs, key))
    digits = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return whole.select(F.col("id").alias(doc_id), "n_chars", *digits, "near_edited", "near_next")


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that share 75 % of their five-word shingles, by fingerprints whose bands agree.

    Returns id and component (the smallest id of the group) of every document
    that is similar to another one.  Ids are whole numbers; NULL ids and texts
    without words are left out, and repeated rows count once.
    """
    held = documents.select(documents[f"`{doc_id}`"].cast("long").alias("id"), documents[f"`{text}`"].alias("body"))
    scanned = scan_text(held.where("id is not null"), "body", ["id"], "tokens binary, n_shingles long, whole binary", _sketched)
    prints = stored(scanned.where("n_shingles > 0"), "fingerprints")
    heads = stored(prints.groupBy("whole", "n_shingles").agg(F.min("id").alias("head"), F.first("tokens").alias("tokens")), "fingerprints")
    bands = [F.xxhash64(F.lit(k), F.substring("tokens", k + 1, BAND)) for k in range(0, PERMUTATIONS, BAND)]
    places = heads.select(F.col("head").alias("id"), F.explode(F.array(*bands)).alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(places.join(shared, "band").join(heads.select(F.col("head").alias("id"), "n_shingles", "tokens"), "id"), "fingerprints")
    clusters = connected(met.withColumn("parts", F.ceil(F.col("n") / TILE_ROWS)).drop("n"), "band", likely_links, "fingerprints")
    groups = confirmed_groups(held, clusters, heads.select(F.col("head").alias("id"), "n_shingles"), "id", "body")
    copies = prints.join(heads.drop("tokens"), ["whole", "n_shingles"]).where("id != head").select("id", "head")
    return components(groups.toDF("id", "head").union(copies))


def _sketched(column: pa.Array) -> list[pa.Array]:
    """Fingerprint, number of distinct shingles, and a digest of the whole set."""
    sizes, digests = [], []
    for _, text, bounds in slices(column):
        values, starts = shingles(*word_hashes(text, bounds, SPACED), SHINGLE)
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            own = np.unique(values[a:b])
            sizes.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
    return [pa.array(fingerprint(column), pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
