"""Work on groups of rows that may be very large, in tasks that hold a bounded part."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinark.operators.components import components
from clinark.sources.parquet import stored

LINKS = "a long, b long"
#: Rows of a large group that all its other rows are compared with first.
REPRESENTATIVES = 8


def tiled(df: DataFrame, key: str, blocks: Column, spread: str) -> DataFrame:
    """Deal a group into ``blocks`` parts by its ``spread`` column and pair the parts with each other.

    Adds part, other and tile: a tile holds the rows of two parts (or of one,
    when it meets itself), so every two rows of a group share a tile; each
    row's ``other`` is the part that it meets there.
    """
    part = df.withColumn("blocks", blocks.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64(spread, F.lit(17)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (part.withColumn("other", other)
            .withColumn("tile", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .drop("blocks"))


def by_group(df: DataFrame, key: str, schema: str, work: Callable[[pa.Table], pa.Table | None]) -> DataFrame:
    """Apply ``work`` to the rows of each value of ``key``; cheap for very many small groups."""
    out = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        done: list[pa.Table] = []
        at = df_names.index(key)

        def close() -> None:
            group = pa.Table.from_batches(held)
            if group.num_rows > 1 and (result := work(group)) is not None:
                done.append(result)
            held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(at).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and held[-1].column(at)[0].as_py() != keys[a]:
                    close()
                held.append(batch.slice(a, b - a))
            if done:
                yield from pa.concat_tables(done).select(out).combine_chunks().to_batches()
                done.clear()
        if held:
            close()
        if done:
            yield from pa.concat_tables(done).select(out).combine_chunks().to_batches()

    df_names = df.columns
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def connected(rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], purpose: str,
              content: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """What the links that ``work`` finds within groups connect: columns id and component (its smallest id).

    ``rows`` has id, the group's ``key`` and parts, the number of tasks that
    the group's data needs; ``content`` adds what ``work`` compares, where the
    rows don't hold it yet, and keeps the other columns.  The parts of a large group are first compared each
    within itself and with a few representatives of the whole group.  Rows of
    the group that this leaves outside its largest component then meet all its
    other parts.  So every link counts, but rows known to belong together are
    not compared again, and a group of near copies costs in proportion to its size.
    """
    large = rows.where("parts > 1")
    chosen = large.groupBy(key).agg(F.slice(
        F.array_distinct(F.array(*[F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(REPRESENTATIVES)])),
        F.lit(1), F.greatest(F.lit(1), F.floor(F.count("*") / F.max("parts"))).cast("int")).alias("chosen"))
    part = F.pmod(F.xxhash64("id", F.lit(17)), F.col("parts"))
    everywhere = F.coalesce(F.array_contains("chosen", F.col("id")), F.lit(False))
    places = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))
    dealt = content(rows.join(chosen, key, "left").withColumn("places", places).drop("chosen"))
    tiles = dealt.withColumn("place", F.explode("places")).withColumn("tile", F.xxhash64(key, "place")).drop(
        key, "parts", "place", "places")
    links = stored(by_group(tiles, "tile", LINKS, work), purpose)
    groups = components(links)

    joined = large.join(groups, "id", "left").withColumn("component_", F.coalesce("component", "id"))
    counts = joined.groupBy(key, "component_").agg(F.count("*").alias("n"))
    split = counts.groupBy(key).agg(F.max_by("component_", F.struct("n", "component_")).alias("main"),
                                    (F.lit(1) - F.max("n") / F.sum("n")).alias("share")).where("share > 0")
    left = stored(joined.join(split, key).select(*rows.columns, (F.col("component_") == F.col("main")).alias("known"),
                                                 F.ceil(F.col("parts") * F.col("share")).alias("rest")), purpose)
    if left.isEmpty():
        return groups
    # Parts below ``rest`` hold the rows still to place, the others those of the largest component.
    at = F.when(F.col("known"), F.col("rest") + part).otherwise(F.pmod(F.xxhash64("id", F.lit(17)), F.col("rest")))
    last = F.when(F.col("known"), F.col("rest") - 1).otherwise(F.col("rest") + F.col("parts") - 1)
    again = content(left.withColumns({"at": at, "last": last}).drop("parts", "known", "rest"))
    tiles = again.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).withColumn(
        "tile", F.xxhash64(key, F.least("at", "other"), F.greatest("at", "other"))).drop(key, "at", "last", "other")
    return components(links.unionByName(by_group(tiles, "tile", LINKS, work)))
