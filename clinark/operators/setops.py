"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and filling missing columns with NULL.

    Columns come in order of first appearance across the inputs.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
