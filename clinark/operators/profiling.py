"""Counting and profiling: nulls, distinct values, duplicates, negatives, shares.

Every profile is a single aggregation pass (partial aggregation before the
shuffle), producing one small row that is then unpivoted in Spark; no table
rows are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _unpivot_one_row(agg_row: DataFrame, records: list[dict[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into one row per record of literal/aggregate columns."""
    structs = [F.struct(*[v.alias(k) for k, v in rec.items()]) for rec in records]
    return agg_row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: NULL count, NaN count (0 for non-floating columns) and row count."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_q(c).isNull()).alias(f"__n{i}"))
        if isinstance(types[c], _FLOATING):
            aggs.append(F.count_if(F.isnan(_q(c))).alias(f"__f{i}"))
    row = df.agg(*aggs)
    records = []
    for i, c in enumerate(df.columns):
        rec: dict[str, Column] = {}
        if table_name is not None:
            rec["table_name"] = F.lit(table_name)
        rec["column_name"] = F.lit(c)
        rec["null_count"] = F.col(f"__n{i}")
        rec["nan_count"] = (F.col(f"__f{i}") if isinstance(types[c], _FLOATING)
                            else F.lit(0).cast("bigint"))
        rec["row_count"] = F.col("__rows")
        records.append(rec)
    return _unpivot_one_row(row, records)


def tables_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`null_counts` of several tables, stacked with a table_name column."""
    return reduce(DataFrame.unionByName, [null_counts(df, name) for name, df in tables.items()])


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, type name and non-NULL count (NaN is non-NULL)."""
    row = df.agg(*[F.count(_q(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)])
    records = [{
        "position": F.lit(i),
        "column_name": F.lit(f.name),
        "data_type": F.lit(f.dataType.simpleString()),
        "non_null_count": F.col(f"__c{i}"),
    } for i, f in enumerate(df.schema.fields)]
    return _unpivot_one_row(row, records)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column_name, distinct value as text), NULL included when present.

    All columns are handled in one shuffle: each row is expanded to one
    (column, value) pair per column and deduplicated with map-side partial
    aggregation, so a column with few values costs almost nothing to shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               _q(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).distinct()


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_count(df: DataFrame, cols: Sequence[str], name: str = "distinct_count") -> DataFrame:
    """Distinct value tuples of ``cols``, NULL counted as a value."""
    return df.select(*[_q(c) for c in cols]).distinct().agg(F.count(F.lit(1)).alias(name))


def grouped_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def grouped_count_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per group, exactly."""
    return df.groupBy(*[_q(k) for k in keys]).agg(F.count_distinct(_q(col)).alias(name))


def conditional_percentage(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows where the predicate is true, all rows, and 100 * ratio (NULL if empty)."""
    passing = F.count_if(F.coalesce(predicate, F.lit(False)))
    total = F.count(F.lit(1))
    return df.agg(passing.alias("passing"), total.alias("total")).withColumn(
        "percent", F.try_divide(F.col("passing") * F.lit(100.0), F.col("total")))


def percent_of_total(df: DataFrame, col: str, name: str = "percent") -> DataFrame:
    """Each row's share of the column total, in percent; NULL when the total is 0.

    Meant for aggregated rows (one per group): the total is a window over
    the whole, already small, frame.
    """
    total = F.sum(_q(col)).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(_q(col) * F.lit(100.0), total))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows and whole-row repeats beyond the first; NULL equals NULL, NaN equals NaN."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("__distinct")).select(
        "row_count", (F.col("row_count") - F.col("__distinct")).alias("duplicate_rows"))


def wide_duplicate_row_count(df: DataFrame) -> DataFrame:
    """Columns, rows, distinct rows and repeats of a wide, mostly distinct table.

    Rows are told apart by the SHA-256 digest of all their values, for which no
    two texts with equal digests are known, so 32 bytes a row are shuffled
    however wide the table is.  NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    values = [(_q(f.name) + F.lit(0.0) if isinstance(f.dataType, _FLOATING) else _q(f.name)).alias(f"c{i}")
              for i, f in enumerate(df.schema.fields)]
    digests = df.select(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("digest"))
    groups = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(len(df.columns)).alias("column_count"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeats of the key beyond the first, and key values occurring more than once."""
    groups = df.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_keys"),
        F.count_if(F.col("__n") > 1).alias("repeated_key_values"))


#: Tasks that the rows of one repeated key are dealt to.
KEY_PARTS = 16


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Every row whose key occurs in two or more rows, with the occurrence count.

    NULL keys count as equal.  Counts are aggregated per key first (a hot key
    collapses map-side), and only repeated keys are joined back.  Each row
    looks for its key in one of ``KEY_PARTS`` copies, so that the rows of a hot
    key go to as many tasks.
    """
    keys = list(keys)
    counts = (df.groupBy(*[_q(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias(name))
              .where(F.col(name) > 1)
              .withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))))
    rows = df.withColumn("__row", F.pmod(F.xxhash64(*[_q(c) for c in df.columns], F.monotonically_increasing_id()), F.lit(KEY_PARTS)))
    same = F.col("__row") == F.col("__part")
    for i, k in enumerate(keys):
        same = same & rows[f"`{k}`"].eqNullSafe(counts[f"__k{i}"])
    return rows.join(counts, same).select(*[rows[f"`{c}`"] for c in df.columns], counts[name])


def negative_value_counts(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Per column: values below 0 (NULL, NaN and -0.0 are not), and the smallest real value."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for i, c in enumerate(cols):
        v = _q(c)
        real = v if not isinstance(types[c], _FLOATING) else F.when(~F.isnan(v), v)
        aggs.append(F.count_if(v < 0).alias(f"__neg{i}"))
        aggs.append(F.min(real).cast("double").alias(f"__min{i}"))
    row = df.agg(*aggs)
    records = [{
        "table_name": F.lit(table_name),
        "column_name": F.lit(c),
        "negative_count": F.col(f"__neg{i}"),
        "min_value": F.col(f"__min{i}"),
    } for i, c in enumerate(cols)]
    return _unpivot_one_row(row, records)
