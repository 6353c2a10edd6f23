"""Parquet readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, shared_work_dir


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when given (header/inference options do not apply)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: list[str] | None = None) -> None:
    """Write Parquet into ``path``; overwrite mode replaces earlier contents.

    Files are compressed with zstd, which halves identifiers of random digits;
    Spark's default codec hardly shortens them.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back: short lineage that outlives executors."""
    ensure_checkpoint_dir(df.sparkSession)
    path = shared_work_dir(df.sparkSession, purpose)
    parquet_sink(df, path, "errorifexists")
    return parquet_scan(df.sparkSession, path, df.schema)
