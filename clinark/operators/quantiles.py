"""Exact and approximate quantiles that scale past one task's memory.

``percentile_disc`` keeps every value of a column in one aggregation
buffer, which does not survive a billion-row table.  ``exact_lower_quantile``
instead counts the rows of each value, range-partitions these counts and
sums each partition, so that only the partition holding the wanted rank is
ranked, whatever the size of the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


@dataclass(frozen=True)
class QuantileResult:
    value: object | None
    count: int


def _clean_values(df: DataFrame, column: str) -> DataFrame:
    field = df.schema[column]
    v = F.col("`" + column + "`")
    keep = v.isNotNull()
    if isinstance(field.dataType, _FLOATING):
        keep = keep & ~F.isnan(v)
    return df.select(v.alias("v")).where(keep)


def exact_lower_quantile(df: DataFrame, column: str, q: float = 0.5) -> QuantileResult:
    """The value at 1-based rank ``ceil(n*q)`` of the sorted non-NULL, non-NaN values.

    For ``q=0.5`` this is the lower median, never an interpolation
    (-5, 10, 20, 30 gives 10).  Returns ``QuantileResult(None, 0)`` for
    an empty column.  The counts per value are checkpointed once to the
    session's shared checkpoint folder, so that their partitions stay the same.
    """
    from ..session import ensure_checkpoint_dir

    if not 0 < q <= 1:
        raise ValueError("q must be in (0, 1]")
    ensure_checkpoint_dir(df.sparkSession)
    counts = (_clean_values(df, column).groupBy("v").agg(F.count("*").alias("c"))
              .repartitionByRange("v").checkpoint(eager=True).withColumn("part", F.spark_partition_id()))
    sizes = sorted(counts.groupBy("part").agg(F.sum("c").alias("c")).collect())
    n = sum(size["c"] for size in sizes)
    target = max(1, math.ceil(n * q))
    for size in sizes:
        if target <= size["c"]:
            upto = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
            ranked = counts.where(F.col("part") == size["part"]).withColumn("upto", upto)
            return QuantileResult(ranked.where(F.col("upto") >= target).agg(F.min("v")).first()[0], n)
        target -= size["c"]
    return QuantileResult(None, 0)


def exact_median(df: DataFrame, column: str) -> QuantileResult:
    """Exact lower median (rank ceil(n/2)) of the non-NULL, non-NaN values."""
    return exact_lower_quantile(df, column, 0.5)


def impute_negative_median(df: DataFrame, column: str) -> DataFrame:
    """Replace negatives with the column's exact lower median, taken over all rows."""
    return impute_negative(df, column, exact_median(df, column).value)


def approx_quantile(df: DataFrame, column: str, q: float = 0.5,
                    accuracy: int = 10_000) -> DataFrame:
    """One-row frame with an approximate quantile (rank error about n/accuracy) and n.

    Uses Spark's mergeable sketch, so it runs as partial and final
    aggregation with memory independent of the row count.
    """
    values = _clean_values(df, column)
    return values.agg(
        F.percentile_approx("v", q, accuracy).cast("double").alias("value"),
        F.count("*").alias("value_count"))


def impute_negative(df: DataFrame, column: str, replacement: object | None) -> DataFrame:
    """Replace negative values with a constant; the column becomes double; NULL stays NULL."""
    col = F.col("`" + column + "`").cast("double")
    rep = F.lit(replacement).cast("double")
    out = [F.when(col < 0, rep).otherwise(col).alias(column) if c == column
           else F.col("`" + c + "`") for c in df.columns]
    return df.select(out)
