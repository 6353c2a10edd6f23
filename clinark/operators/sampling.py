"""Seeded, size-exact train/test split."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import row_index


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 3,
                     required: Sequence[str] = (), features: Sequence[str] | None = None,
                     label: str | None = None) -> DataFrame:
    """Label each distinct key 'test' or 'train'; exactly ceil(n * test_size) are test.

    Keys are ranked by ``md5(seed:key)`` (ties broken by the key), which
    depends only on the key and the seed, so the split is the same whatever
    the partitioning or row order.  Ranking uses the distributed
    :func:`row_index`, never a one-task window.  With ``features`` and
    ``label`` the rows come back with those columns (key, features, label,
    split); a missing column raises an error naming it.
    """
    wanted = [*required, *(features or []), *([label] if label else [])]
    for col in (key, *wanted):
        if col not in df.columns:
            raise ValueError(f"column {col!r} is missing from the input")
    if not 0 <= test_size <= 1:
        raise ValueError("test_size must be between 0 and 1")
    keys = df.select(F.col("`" + key + "`").alias(key)).distinct()
    n = keys.count()
    n_test = math.ceil(n * test_size)
    hashed = keys.withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))))
    ranked = row_index(hashed, ["__h", key], name="__rank")
    split = ranked.select(
        F.col(key), F.when(F.col("__rank") < n_test, "test").otherwise("train").alias("split"))
    if features is None and label is None:
        return split
    carried = [*(features or []), *([label] if label else [])]
    return df.select(key, *carried).join(split, on=key, how="inner").select(key, *carried, "split")
