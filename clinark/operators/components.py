"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.parquet import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    ``links`` has two columns of ids; links with a NULL end or to the same id
    are ignored, and ids without other links are not returned.  Each round
    joins every id to the smallest of its neighbours, first towards larger
    neighbours and then towards smaller ones, until each component is a star.
    Neighbours are only ever counted down to their minimum, never gathered.
    """
    ends = links.toDF("x", "y").where("x != y")
    edges = stored(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        edges = stored(small, "components")
