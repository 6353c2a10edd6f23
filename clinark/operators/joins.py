"""Equi-joins on same-named key columns (SQL ``USING`` semantics).

In every join here each key column appears once, first, holding whichever
side's value is present.  NULL keys never match unless a join says it is
null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _non_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def split_by_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that have all the keys, and those that lack one and so match nothing."""
    lacks = reduce(Column.__or__, [F.col(_q(k)).isNull() for k in keys])
    return df.where(~lacks), df.where(lacks)


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join; output is keys, then left columns, then right columns."""
    return left.join(right, on=list(keys), how="full")


def full_outer_join_split(left: DataFrame, right: DataFrame, keys: Sequence[str],
                          left_keys: DataFrame | None = None) -> DataFrame:
    """Full outer join written as a left outer join plus the unmatched right rows.

    Gives exactly the rows of :func:`full_outer_join`.  Spark's adaptive
    execution splits skewed partitions of a left outer join but not of a
    full outer join, so this form keeps a key that holds a large share of
    the left rows from landing in one task.  The right-only rows come from
    an anti join against ``left_keys``: any frame whose rows carry every key
    value present on the left (defaults to the left's keys).  Pass
    a cheaper frame when the left side is itself an expensive join.  Right rows
    that lack a key stay out of both joins, so that these shuffle the same rows
    and Spark does it once.
    """
    keys = list(keys)
    right, unkeyed = split_by_keys(right, keys)
    lcols = _non_keys(left, keys)
    rcols = _non_keys(right, keys)
    matched = left.join(right, on=keys, how="left")
    if left_keys is None:
        left_keys = left.select(*keys)
    probe = left_keys.select(*keys)  # not made distinct: the skewed side of a join must not be an aggregate to be split
    right_only = right.join(probe, on=keys, how="left_anti").unionByName(unkeyed)
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    right_only = right_only.select(
        *[F.col(_q(k)) for k in keys],
        *[F.lit(None).cast(ltypes[c]).alias(c) for c in lcols],
        *[F.col(_q(c)) for c in rcols])
    return matched.select(*keys, *lcols, *rcols).unionByName(right_only)


def join_with_suffixes(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                       suffixes: tuple[str, str] = ("_x", "_y"),
                       null_safe: bool = True, split: bool = False,
                       left_keys: DataFrame | None = None) -> DataFrame:
    """Join keeping both copies of clashing non-key columns, renamed with suffixes.

    Keys come first, once, taken from the left for a left join (coalesced
    for a full join); then the left's other columns, then the right's.
    With ``split`` a full join runs as a left join plus the right rows no
    left key matches (an anti join), which adaptive execution can split
    when one key holds many left rows; the rows are the same.  ``left_keys``
    (a frame with the key columns holding every left key value) spares the
    anti join from re-evaluating the left side.
    """
    keys = list(keys)
    lcols = _non_keys(left, keys)
    rcols = _non_keys(right, keys)
    clash = set(lcols) & set(rcols)
    lname = {c: (c + suffixes[0] if c in clash else c) for c in lcols}
    rname = {c: (c + suffixes[1] if c in clash else c) for c in rcols}
    lr = left.select(*[F.col(_q(k)).alias(f"__l_{k}") for k in keys],
                     *[F.col(_q(c)).alias(lname[c]) for c in lcols])
    rr = right.select(*[F.col(_q(k)).alias(f"__r_{k}") for k in keys],
                      *[F.col(_q(c)).alias(rname[c]) for c in rcols])
    conds = []
    for k in keys:
        lcol, rcol = F.col(f"__l_{k}"), F.col(f"__r_{k}")
        conds.append(lcol.eqNullSafe(rcol) if null_safe else lcol == rcol)
    cond = reduce(lambda a, b: a & b, conds)
    if split and how in ("full", "outer", "full_outer"):
        matched = lr.join(rr, on=cond, how="left").select(
            *[F.col(f"__l_{k}").alias(k) for k in keys],
            *[F.col(_q(lname[c])) for c in lcols], *[F.col(_q(rname[c])) for c in rcols])
        source = left if left_keys is None else left_keys
        probe = source.select(*[F.col(_q(k)).alias(f"__l_{k}") for k in keys])
        ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
        right_only = rr.join(probe, on=cond, how="left_anti").select(
            *[F.col(f"__r_{k}").alias(k) for k in keys],
            *[F.lit(None).cast(ltypes[c]).alias(lname[c]) for c in lcols],
            *[F.col(_q(rname[c])) for c in rcols])
        return matched.unionByName(right_only)
    joined = lr.join(rr, on=cond, how=how)
    if how in ("left", "left_outer", "inner"):
        key_cols = [F.col(f"__l_{k}").alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"__r_{k}").alias(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, *[F.col(_q(lname[c])) for c in lcols],
                         *[F.col(_q(rname[c])) for c in rcols])



def join_outcomes(left: DataFrame, right: DataFrame, keys: Sequence[str], name: str,
                  split: bool = False,
                  left_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Full outer join plus a one-row frame counting its outcomes.

    Returns ``(joined, counts)`` where counts has join_name, output_rows,
    matched, left_only and right_only.  Presence markers ride along the
    join, so the counts come from one aggregation over its output.  With
    ``split`` the join runs as :func:`full_outer_join_split` (same rows).
    """
    keys = list(keys)
    lm = left.withColumn("__in_left", F.lit(True))
    rm = right.withColumn("__in_right", F.lit(True))
    joined = (full_outer_join_split(lm, rm, keys, left_keys) if split
              else lm.join(rm, on=keys, how="full"))
    in_l = F.col("__in_left").isNotNull()
    in_r = F.col("__in_right").isNotNull()
    counts = joined.agg(
        F.lit(name).alias("join_name"),
        F.count("*").alias("output_rows"),
        F.count_if(in_l & in_r).alias("matched"),
        F.count_if(in_l & ~in_r).alias("left_only"),
        F.count_if(~in_l & in_r).alias("right_only"))
    return joined.drop("__in_left", "__in_right"), counts
