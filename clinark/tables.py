"""Loading the raw clinical tables from a folder of Parquet files.

Each raw table lives at ``<folder>/<name>.parquet`` and is read with its
declared schema, so no inference pass runs and the column types never
depend on the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS, RAW_TABLES


def raw_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; expected one of {', '.join(RAW_TABLES)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(folder, name))


def load_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load_raw(spark, folder, name) for name in RAW_TABLES}
