"""Mix documents of overlapping sources to target sizes.

Documents are summed up by their membership pattern (the sources that hold
them).  A min-cost flow routes the patterns' words to the sources' targets,
where each repetition of a text costs more than the one before.  Documents are
then chosen by a seeded order until each pattern's words are reached.
"""

from __future__ import annotations

import uuid
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinark.sources.parquet import stored

#: A text is taken this many times at most.
REPEATS = 2
WEIGHTS = (3, 1, 2)
SHARE = 1.5
#: The seeded order is summed in 2**STEP_BITS steps, and the one where the sum is reached in as many again.
STEP_BITS = 10
#: Plans of up to so many patterns (a few MB) go to every task; larger ones are joined by shuffling.
BROADCAST_PATTERNS = 20_000


def _small(plan: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(plan) if rows <= BROADCAST_PATTERNS else plan


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code point order, NULL last, take the weights in turn and get
    ``share`` of all words between them; none gets more than ``repeats`` times
    its own words, and what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[k % len(weights)] for k, (name, _) in enumerate(order)}
    size, left = dict(order), share * sum(n for _, n in order)
    targets: dict[str | None, float] = {}
    while open_ := [name for name in weight if name not in targets]:
        unit = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if unit * weight[name] > repeats * size[name]]
        for name in full or open_:
            targets[name] = float(repeats * size[name]) if full else unit * weight[name]
            left -= targets[name] if full else 0
    return targets


def route(patterns: dict[tuple, int], targets: dict, repeats: int = REPEATS) -> dict[tuple, float]:
    """Words to take of each pattern so that sources come nearest their targets with the least repetition.

    Successive cheapest paths from the patterns to the sources: the k-th copy
    of a pattern's words costs k, and words may move between the sources of a
    pattern to make room.
    """
    names = list(patterns)
    used = {p: 0.0 for p in names}
    flow: dict[tuple, float] = {}
    need = dict(targets)
    holders: dict = {}
    for p in names:
        for s in p:
            holders.setdefault(s, []).append(p)
    for copy in range(1, repeats + 1):
        for p in names:
            while used[p] < copy * patterns[p]:
                came, queue, end = {s: None for s in p}, deque(p), []
                while queue and not end:
                    source = queue.popleft()
                    if need.get(source, 0) > 1e-6:
                        end = [source]
                    for q in holders[source]:  # words that q gives this source may go to another of its sources
                        if flow.get((q, source), 0) > 1e-6:
                            for other in q:
                                if other not in came:
                                    came[other] = (source, q)
                                    queue.append(other)
                if not end:
                    break
                path, at = [], end[0]
                while came[at]:
                    source, q = came[at]
                    path.append((q, source, at))
                    at = source
                amount = min([copy * patterns[p] - used[p], need[end[0]], *[flow[q, s] for q, s, _ in path]])
                for q, source, other in path:
                    flow[q, source] -= amount
                    flow[q, other] = flow.get((q, other), 0) + amount
                flow[p, at] = flow.get((p, at), 0) + amount
                used[p] += amount
                need[end[0]] -= amount
    return used


def _reached(words: DataFrame, wanted: dict[tuple, float]) -> list[tuple]:
    """For each pattern: full copies of every document, and the spot before which one more is taken.

    ``words`` has pattern, size and spot.  Only sums by step come to the
    driver: 2**STEP_BITS for each pattern, twice.
    """
    steps = 1 << STEP_BITS
    found: dict[tuple, list] = {}
    spark = words.sparkSession
    for fine in (False, True):
        step, part = F.shiftright("spot", STEP_BITS), words
        if fine:
            edges = spark.createDataFrame([(list(p), x[1] // steps) for p, x in found.items()],
                                          "pattern array<string>, edge long")
            part = words.join(_small(edges, len(found)), "pattern").where(step == F.col("edge"))
            step = F.col("spot") % steps
        sums: dict[tuple, dict] = {}
        for row in part.groupBy("pattern", step.alias("step")).agg(F.sum("size").alias("n")).toLocalIterator():
            sums.setdefault(tuple(row["pattern"]), {})[row["step"]] = row["n"]
        for pattern, parts in sums.items():
            if fine:
                times, edge, rest = found[pattern]
            else:
                everything = sum(parts.values())
                times = int(wanted.get(pattern, 0) // everything) if everything else 0
                edge, rest = 0, wanted.get(pattern, 0) - times * everything
            at = 0
            while at < steps and rest >= parts.get(at, 0) / (2 if fine else 1):
                rest -= parts.get(at, 0)
                at += 1
            found[pattern] = [times, edge + at if fine else at * steps, rest]
    return [(list(p), times, edge) for p, (times, edge, _) in found.items()]


def mix(documents: DataFrame, sources: Column, order: Column, text: str = "text") -> DataFrame:
    """Choose documents so that each source comes near its target share of words.

    ``sources`` is an array of the sources that hold a document (NULL counts
    as one more source); ``order`` a column that identifies the document, by
    whose seeded hash documents are chosen.  Adds size (words of the text, 0
    for NULL), source_size and target (words of its first source, held and
    wanted), copies (0 to ``REPEATS``) and taken (words times copies).
    Documents without words are never taken.  Reruns choose alike.  Columns that
    have one of the added names give way to it.
    """
    pattern, spot, times, edge = (f"{name}_{uuid.uuid4().hex}" for name in ("pattern", "spot", "times", "edge"))
    held = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    sized = documents.withColumns({pattern: held, spot: F.pmod(F.xxhash64(order, F.lit(29)), F.lit(1 << (2 * STEP_BITS)))}
                                  ).drop("source_size", "target", "copies", "taken").withColumn("size", word_count(text))
    words = stored(sized.select(F.col(pattern).alias("pattern"), "size", F.col(spot).alias("spot")), "mixing")
    patterns = {tuple(r[0]): r[1] for r in words.groupBy("pattern").agg(F.sum("size")).toLocalIterator()}
    sizes: dict = {}
    for key, n in patterns.items():
        for source in key:
            sizes[source] = sizes.get(source, 0) + n
    targets = source_targets(list(sizes.items()))
    plan = documents.sparkSession.createDataFrame(
        [(p, n, at, sizes[p[0]], targets[p[0]]) for p, n, at in _reached(words, route(patterns, targets))],
        f"{pattern} array<string>, {times} int, {edge} long, source_size long, target double")
    copies = F.least(F.col(times) + (F.col(spot) < F.col(edge)).cast("int"), F.lit(REPEATS))
    return (sized.join(_small(plan, len(patterns)), pattern).withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .withColumn("taken", F.col("size") * F.col("copies")).drop(pattern, spot, times, edge))
