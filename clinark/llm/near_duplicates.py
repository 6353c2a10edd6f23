"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles, embedded as ``COORDINATES``
minwise tokens.  In each of ``TREES`` independent trees a node picks, from its
own path, the coordinates to branch on (one, and a second with a chance that
keeps similar pairs together whatever the depth), and sends each document to
the child of its token there.  Nodes still large after ``DEPTH`` levels branch
on; small ones are compared exhaustively on the tokens.  What may be similar
forms clusters, and links are then confirmed on the full shingle sets within
each cluster, in parts of bounded size.  A pair at exactly ``PERCENT`` shares
a compared node with a chance of 99.9 % at least, however deep its nodes lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.llm.groups import connected
from clinark.llm.scan import scan_text
from clinark.sources.parquet import stored
from clinark.llm.words import SPACED, mixed, shingles, slices, word_hashes

SHINGLE = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
COORDINATES = 96
TREES = 12
DEPTH = 3
DEEPEST = 8
#: Share of equal tokens from which a pair goes on to the full comparison: over four standard deviations below 75 %.
LIKELY = 0.55
NODE_ROWS = 1000
TILE_ROWS = 1500
TILE_SHINGLES = 1_500_000
SECOND_BRANCH = 100 / PERCENT - 1
#: The same chance below ``DEPTH``, higher so that the few large nodes lose no pairs on their longer way.
SECOND_BRANCH_BELOW = 0.5


def _distinct(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values in order, once each."""
    values = values.copy()
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        values[a:b].sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    first[starts[:-1][starts[:-1] < len(values)]] = True
    return values[first], np.concatenate([[0], np.cumsum(first)])[starts]


def _sets(column: pa.Array):
    for _, text, offsets in slices(column):
        yield _distinct(*shingles(*word_hashes(text, offsets, SPACED), SHINGLE))


def _tokens(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minwise tokens of non-empty sets, a row each."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    low = values.astype(np.uint32)
    seeds = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
    return np.stack([np.minimum.reduceat((short ^ a) * (b | np.uint32(1)) ^ low, starts)
                     for a, b in seeds.T], 1)


def _nodes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each document reaches in all trees, and which of these places are in use."""
    rows = np.arange(len(tokens))[:, None]
    node = np.broadcast_to(mixed(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), TREES))
    used = np.ones(node.shape, bool)
    for _ in range(DEPTH):
        children, live = [], []
        for branch in (1, 2):
            pick = mixed(node + np.uint64(branch))
            token = tokens[rows, (pick % np.uint64(COORDINATES)).astype(np.int64)]
            children.append(mixed(pick ^ mixed(token.astype(np.uint64) + np.uint64(branch << 40))))
            chosen = mixed(node + np.uint64(7)) < np.uint64(int(SECOND_BRANCH * 2**64))
            live.append(used & (chosen if branch == 2 else True))
        node, used = np.concatenate(children, 1), np.concatenate(live, 1)
    return node.view(np.int64), used


def _sketch(column: pa.Array) -> list[pa.Array]:
    sizes, first, second, tokens_out, nodes_out, counts = [], [], [], [], [], []
    for values, starts in _sets(column):
        size = np.diff(starts)
        full = size > 0
        sums = np.zeros((2, len(size)), np.uint64)
        tokens = np.zeros((len(size), COORDINATES), np.uint8)
        n_nodes = np.zeros(len(size), np.int64)
        if full.any():
            heads = starts[:-1][full]
            sums[:, full] = [np.add.reduceat(mixed(values + np.uint64(k)), heads) for k in (1, 2)]
            wide = _tokens(values, heads)
            tokens[full] = wide.astype(np.uint8)
            node, used = _nodes(wide)
            nodes_out.append(node[used])
            n_nodes[full] = used.sum(1)
        sizes.append(size)
        first.append(sums[0].view(np.int64))
        second.append(sums[1].view(np.int64))
        tokens_out.extend(t.tobytes() for t in tokens)
        counts.append(n_nodes)
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    offsets = pa.array(np.concatenate([[0], np.cumsum(join(counts))]), pa.int32())
    return [pa.array(join(sizes), pa.int64()), pa.array(join(first), pa.int64()), pa.array(join(second), pa.int64()),
            pa.array(tokens_out, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(join(nodes_out), pa.int64()))]


def _full_set(column: pa.Array) -> list[pa.Array]:
    return [pa.array([values[a:b].tobytes() for values, starts in _sets(column)
                      for a, b in zip(starts.tolist(), starts[1:].tolist())], pa.binary())]


def _star(ids: np.ndarray, labels: np.ndarray) -> pa.Table | None:
    """Links from each row to the smallest id under its label."""
    _, group = np.unique(labels, return_inverse=True)
    low = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, group, ids)
    other = low[group]
    moved = other != ids
    return pa.table({"a": ids[moved], "b": other[moved]}) if moved.any() else None


def likely_links(group: pa.Table) -> pa.Table | None:
    """Links between documents of a group whose tokens look similar enough."""
    ids, sizes = group["id"].to_numpy(), group["n_shingles"].to_numpy()
    tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), np.uint8).reshape(len(ids), -1)
    n = len(ids)
    near = np.empty((n, n), bool)
    for a in range(0, n, 64):
        equal = (tokens[a:a + 64, None, :] == tokens[None, :, :]).sum(2)
        near[a:a + 64] = (equal >= LIKELY * tokens.shape[1]) & (
            100 * np.minimum(sizes[a:a + 64, None], sizes) >= PERCENT * np.maximum(sizes[a:a + 64, None], sizes))
    labels = np.arange(n)
    while True:
        spread = np.where(near, labels, n).min(1)
        spread = np.minimum(spread, spread[spread])
        if (spread == labels).all():
            return _star(ids, labels)
        labels = spread


def _confirmed(group: pa.Table) -> pa.Table | None:
    """Links within a tile between documents whose full sets are similar enough."""
    ids = group["id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(value, kind="stable")]
    begins = np.cumsum(count) - count
    starts = np.cumsum(sizes) - sizes
    labels = np.arange(len(sets))
    for k in range(len(sets)):
        own = value[starts[k]:starts[k] + sizes[k]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        n = count[own]
        at = np.arange(n.sum()) + np.repeat(begins[own] - (np.cumsum(n) - n), n)
        shared = np.bincount(holders[at], minlength=len(sets))
        linked = labels[100 * shared >= PERCENT * (sizes + sizes[k] - shared)]
        if len(linked := np.unique(linked)) > 1:
            labels[np.isin(labels, linked)] = linked[0]
    return _star(ids, labels)


def _small_nodes(members: DataFrame) -> DataFrame:
    """Branch large nodes further; those that never shrink are left to be compared in parts."""
    done = None
    for level in range(DEPTH, DEEPEST):
        small = members.where(F.col("n") <= NODE_ROWS)
        done = small if done is None else done.unionByName(small)
        large = members.where(F.col("n") > NODE_ROWS)
        if large.isEmpty():
            return done
        picks = [F.pmod(F.xxhash64("node", F.lit(b)), F.lit(COORDINATES)).cast("int") for b in (1, 2)]
        second = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1000)) < int(1000 * SECOND_BRANCH_BELOW)
        child = [F.xxhash64("node", F.lit(b), F.expr("substring(tokens, pick + 1, 1)")) for b in (1, 2)]
        grown = [large.withColumn("pick", p).withColumn("node", c) for p, c in zip(picks, child)]
        grown[1] = large.where(second).withColumn("pick", picks[1]).withColumn("node", child[1])
        below = stored(grown[0].unionByName(grown[1]).drop("pick", "n"), "near-duplicates")
        sizes = below.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        members = stored(below.join(sizes, "node"), "near-duplicates")
    return done.unionByName(members)


def confirmed_groups(documents: DataFrame, clusters: DataFrame, sizes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Groups of similar documents within clusters of ones that may be similar; both have columns id and component.

    ``sizes`` has the n_shingles of each id.  Full sets are compared, in parts of bounded size.
    """
    size = clusters.join(sizes, "id").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("parts"))
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def with_sets(rows: DataFrame) -> DataFrame:
        return scan_text(texts.join(rows, "id"), "text", rows.columns, "shingles binary", _full_set)

    rows = clusters.join(size, "component").withColumnRenamed("component", "cluster")
    return connected(rows, "cluster", _confirmed, "near-duplicates", with_sets)


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 75 % or more, directly or through others.

    Returns a row for each document: its id, n_shingles (distinct shingles),
    component_id (the smallest id of its group) and kept (whether that is its
    own).  A-Z count as a-z; words end at white space.  A text of fewer than
    five words is one shingle; a NULL or empty text has none and links with
    nothing.  Ids are whole numbers; rows that repeat an id count as one
    document.  A row without an id takes the group of its exact copies (NULL
    where none has an id) and is never kept.
    """
    sketches = stored(scan_text(documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")),
                                "text", ["id"], "n_shingles long, h1 long, h2 long, tokens binary, nodes array<long>",
                                _sketch), "near-duplicates")
    same = ["h1", "h2", "n_shingles"]
    # Stored, so that the joins below can split a text with very many copies.
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min("id").alias("head")).where("head is not null"), "near-duplicates")
    heads = stored(sketches.join(classes.select(F.col("head").alias("id"), *same), ["id", *same], "left_semi"), "near-duplicates")
    places = heads.select("id", F.explode("nodes").alias("node"))
    shared = places.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(places.join(shared, "node").join(heads.select("id", "n_shingles", "tokens"), "id"), "near-duplicates")
    nodes = _small_nodes(members).withColumn("parts", F.ceil(F.col("n") / NODE_ROWS)).drop("n")
    clusters = connected(nodes, "node", likely_links, "near-duplicates")
    groups = confirmed_groups(documents, clusters, heads.select("id", "n_shingles"), doc_id, text).withColumnRenamed("id", "head")

    joined = sketches.select("id", *same).join(classes, same, "left").join(groups, "head", "left")
    component = F.coalesce("component", "head", "id")
    return joined.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
