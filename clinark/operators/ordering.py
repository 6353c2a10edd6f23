"""Sorting, top-k and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col("`" + c + "`") if isinstance(c, str) else c for c in order_by]


def sort_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending with missing values last."""
    return df.orderBy(*[F.asc_nulls_last("`" + c + "`") for c in cols])


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column],
               rank_name: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in the given order, with an optional 1-based rank.

    Plans as a top-k (each task keeps its own best ``n`` rows), so no full
    sort of the input happens; the rank window then runs over at most ``n`` rows.
    """
    order = _cols(order_by)
    top = df.orderBy(*order).limit(n)
    if rank_name is None:
        return top
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *[c for c in df.columns])


def row_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index",
              num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in the given total order, without a one-task window.

    The rows are range-partitioned and sorted, then checkpointed to the
    session's shared checkpoint folder so that every later evaluation sees
    the same partitions.  Each row's index is its position inside its
    partition plus the row count of all earlier partitions; those per-
    partition counts are one row per partition, so broadcasting them is
    bounded by the partition count, not the data.
    """
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    order = _cols(order_by)
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    ordered = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("__part", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(earlier), F.lit(0))
                           .cast("bigint").alias("__offset"))
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), on="__part", how="inner")
            .select((F.col("__offset") + local).alias(name), *[F.col("`" + c + "`") for c in df.columns]))
