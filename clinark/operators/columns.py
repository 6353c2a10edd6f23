"""Projection and row-filter steps shared by the table cleaners.

Each step is a single ``select`` or ``where`` so that Catalyst collapses a
cleaner into one projection over the scan and pushes its NULL tests into
the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def clamp_expr(col: Column, data_type: T.DataType) -> Column:
    """``col`` with negatives turned into 0 of its own type; NULL, NaN and -0.0 stay."""
    return F.when(col < 0, F.lit(0).cast(data_type)).otherwise(col)


def fill_expr(col: Column, value: object, data_type: T.DataType) -> Column:
    """``col`` with NULL (not NaN) replaced by a constant of its own type."""
    return F.coalesce(col, F.lit(value).cast(data_type))


def present_expr(fields: Iterable[T.StructField]) -> Column:
    """True when none of the fields is NULL, nor NaN for floating-point fields."""
    test: Column | None = None
    for f in fields:
        col = _quoted(f.name)
        cond = col.isNotNull()
        if isinstance(f.dataType, _FLOATING):
            cond = cond & ~F.isnan(col)
        test = cond if test is None else (test & cond)
    return F.lit(True) if test is None else test


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns whose name matches a key exactly (case included); keep the rest."""
    return df.select([_quoted(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist with exactly that name."""
    gone = set(cols)
    return df.select([_quoted(c) for c in df.columns if c not in gone])


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select([_quoted(c) for c in cols])


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (not NaN) in each listed column with its constant."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select([fill_expr(_quoted(c), defaults[c], types[c]).alias(c) if c in defaults
                      else _quoted(c) for c in df.columns])


def clamp_non_negative(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn negative values into 0; NULL, NaN and -0.0 stay as they are."""
    targets = set(cols)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select([clamp_expr(_quoted(c), types[c]).alias(c) if c in targets
                      else _quoted(c) for c in df.columns])


def present(df: DataFrame, cols: Iterable[str] | None = None) -> Column:
    """True when none of the columns is NULL, nor NaN for floating-point columns."""
    by_name = {f.name: f for f in df.schema.fields}
    return present_expr([by_name[c] for c in (df.columns if cols is None else cols)])


def drop_incomplete_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding NULL or NaN in any column (or in any of ``cols``)."""
    return df.where(present(df, cols))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows whose key columns hold NULL (or NaN)."""
    return df.where(present(df, keys))


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL; NaN is kept."""
    test: Column = F.lit(True)
    for c in cols:
        test = test & _quoted(c).isNotNull()
    return df.where(test)


def flag_all_at_least(df: DataFrame, cols: Iterable[str], threshold: float, out: str) -> DataFrame:
    """Add a three-valued flag: false if any value is below, else NULL if any is NULL, else true."""
    from ..functions.scores import all_at_least

    return df.withColumn(out, all_at_least([_quoted(c) for c in cols], threshold))


def filter_by_flag(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag is true; false and NULL are dropped."""
    return df.where(_quoted(flag))
