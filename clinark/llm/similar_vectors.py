"""Near-duplicate vectors by PCA-ordered tiled comparison.

Unit vectors are turned so that their leading dimensions hold most of their
variance.  Vectors within reach of each other lie in the same or adjacent
cells of the first two dimensions; cells are compared in tiles of bounded
size.  A tile multiplies the leading dimensions first, then ever more of them,
and each time bounds what the rest can add by the lengths of the remaining
parts; it goes on only with vectors that can still reach the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.operators.components import components
from clinark.llm.groups import by_group, tiled
from clinark.sources.parquet import stored

THRESHOLD = 0.98
TILE_ROWS = 1500
#: Vectors that the turn is fitted on; it orders the work and doesn't touch the results.
SAMPLE_ROWS = 5000
LEADING = 8
SLACK = 1e-9


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes by falling variance of a sample of unit vectors of the most common length."""
    rows = [np.array(r[0]) for r in vectors.orderBy("h1", "h2").limit(SAMPLE_ROWS).select("vector").toLocalIterator()]
    if not rows:
        return np.zeros((0, 0))
    lengths = [len(r) for r in rows]
    size = max(set(lengths), key=lengths.count)
    x = np.stack([r / np.linalg.norm(r) for r in rows if len(r) == size])
    return np.linalg.svd(np.cov(x, rowvar=False, bias=True).reshape(size, size))[0]


def _turned(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return unit @ axes if len(axes) == x.shape[1] else unit


def _compare(axes: np.ndarray, threshold: float):
    def work(tile: pa.Table) -> pa.Table | None:
        ids, n = tile["id"].to_numpy(), tile.num_rows
        part, other, times = (tile[c].to_numpy() for c in ("part", "other", "times"))
        near = tile["near"].to_numpy()
        x = np.asarray(tile["vector"].combine_chunks().values, np.float64).reshape(n, -1)
        y = _turned(x, axes)
        steps = [0]
        while steps[-1] < y.shape[1]:
            steps.append(min(max(LEADING, 2 * steps[-1]), y.shape[1]))
        rests = [np.sqrt((y[:, end:] ** 2).sum(1)) for end in steps]
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        links, linked = np.zeros(n, np.int64), np.zeros((n, n), bool)
        for a in range(0, n, 256):
            b = slice(a, a + 256)
            # Each pair counts in one tile only: where its parts meet, in the lower cell of the two.
            open_ = (part[b, None] == other) & (other[b, None] == part) & ((near[b, None] & near) == 0)
            columns = np.flatnonzero(open_.any(0))
            open_ = open_[:, columns]
            product = np.zeros(open_.shape)
            for begin, end, rest in zip(steps, steps[1:], rests[1:]):
                product += y[b, begin:end] @ y[columns, begin:end].T
                open_ &= product + rest[b, None] * rest[columns] >= threshold - SLACK
                some = open_.any(0)
                columns, open_, product = columns[some], open_[:, some], product[:, some]
            if len(columns):
                linked[b, columns] = open_ & (np.einsum("id,jd->ij", x[b], x[columns], optimize=True) >= threshold)
        np.fill_diagonal(linked, False)
        links = linked @ times
        if not links.any():
            return None
        labels = np.arange(n)
        while True:
            low = np.minimum(np.where(linked, labels, n).min(1), labels)
            low = low[low]
            if (low == labels).all():
                break
            labels = low
        first = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(first, labels, ids)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "low": first[labels][some]})

    return work


def similar_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    Returns a row for each vector: its id, n_links (other vectors linked
    directly), component_id (smallest id that links reach) and kept (whether
    that is its own).  Labels must be equal and not NULL.  Vectors that are
    NULL, empty or zero, hold NULL or non-finite numbers, or differ in length
    link with nothing.  Equal vectors are compared once and counted as often
    as they occur.  A row without an id takes its copies' group and isn't kept.
    """
    values = F.col(f"`{vector}`").cast("array<double>")
    rows = table.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), values.alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    plain = F.transform("vector", lambda v: v + F.lit(0.0))  # -0 as 0
    keyed = stored(rows.withColumn("good", F.coalesce(usable, F.lit(False))).withColumns({
        "h1": F.xxhash64("label", plain), "h2": F.xxhash64(plain, "label", F.lit(1))}), "similar-vectors")
    same = ["h1", "h2"]
    classes = stored(keyed.where("good").groupBy(*same).agg(
        F.min("id").alias("head"), F.count("*").alias("times"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).where("head is not null"), "similar-vectors")
    axes = _principal_axes(classes)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    # Cells of the two leading dimensions, as wide as linked vectors can lie apart.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    along = lambda k: F.aggregate(F.zip_with("vector", F.lit(axes[:, k].tolist()), lambda v, w: v * w), F.lit(0.0), lambda s, v: s + v) / length
    turned = F.size("vector") == len(axes)
    cell = lambda k: F.when(turned, F.floor(along(k) / reach)).otherwise(0) if k < len(axes) else F.lit(0)
    cells = classes.withColumns({"c0": cell(0), "c1": cell(1)}).withColumn("near", F.explode(F.array(*[F.lit(k) for k in range(4)])))
    placed = cells.select(F.col("head").alias("id"), "times", "vector", "near", F.xxhash64(
        "label", F.size("vector"), F.col("c0") - F.col("near") % 2, F.col("c1") - F.shiftright("near", 1)).alias("cell"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"), F.count("*").alias("n")).where("n > 1")
    tiles = tiled(placed.join(sizes, "cell"), "cell", F.col("parts"), "id")
    found = stored(by_group(tiles, "tile", "id long, links long, low long", _compare(axes, threshold)), "similar-vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "low"))

    counted = classes.select(*same, "head", "times").join(links.withColumnRenamed("id", "head"), "head", "left").join(
        groups.withColumnRenamed("id", "head"), "head", "left")
    joined = keyed.select("id", "good", *same).join(counted, same, "left")
    component = F.when(F.col("good"), F.coalesce("component", "head", "id")).otherwise(F.col("id"))
    n_links = F.when(F.col("good"), F.coalesce("links", F.lit(0)) + F.coalesce("times", F.lit(1)) - 1).otherwise(0)
    return joined.select(F.col("id").alias(vec_id), n_links.cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
