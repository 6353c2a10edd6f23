"""What a new delivery changes in stored tables, so that copies can be updated instead of overwritten.

Tables may hold equal rows several times, so rows are counted, not just
looked up: a change says how many copies of a row come or go.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pack_id, unpack_id
from ..sources.parquet import parquet_scan, parquet_sink
from .combine import with_ids

INSERT, DELETE = "insert", "delete"


def _balance(parts: list[tuple[DataFrame, object]], columns: list[str]) -> DataFrame:
    """Distinct rows and ``copies``, the sum of what each part counts them as; rows that come to 0 are left out."""
    counted = [df.select(*columns, F.lit(n).cast("bigint").alias("copies") if isinstance(n, int) else n.alias("copies")) for df, n in parts]
    packed = with_ids(reduce(DataFrame.unionByName, counted), pack_id)
    return with_ids(packed.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies != 0"), unpack_id)


def table_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows that ``later`` holds more often (change 'insert') or less often ('delete') than ``earlier``.

    Adds change and copies, the difference, to the columns.  Rows are equal if
    all columns are; NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.  A
    changed row is a delete and an insert.
    """
    return _balance([(later, 1), (earlier, -1)], earlier.columns).select(
        *earlier.columns, F.when(F.col("copies") > 0, INSERT).otherwise(DELETE).alias("change"), F.abs("copies").alias("copies"))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after its deletes and inserts."""
    signed = F.when(F.col("change") == INSERT, F.col("copies")).otherwise(-F.col("copies"))
    after = _balance([(table, 1), (changes, signed)], table.columns)
    return after.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


def store_changes(earlier: Mapping[str, DataFrame], later: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the changes of each table to ``<folder>/<table>/change=insert|delete`` and return them read back.

    What was written is then checked to turn the earlier table into the later
    one; otherwise the job fails, for instance because a delivery was replaced
    while it was being compared.
    """
    stored = {}
    for name, before in earlier.items():
        path = os.path.join(folder, name)
        changes = table_changes(before, later[name])
        parquet_sink(changes, path, partition_by=["change"])
        stored[name] = parquet_scan(before.sparkSession, path, changes.schema)
        signed = F.when(F.col("change") == INSERT, F.col("copies")).otherwise(-F.col("copies"))
        if not _balance([(before, 1), (stored[name], signed), (later[name], -1)], before.columns).isEmpty():
            raise RuntimeError(f"the stored changes of {name} do not lead to the later delivery")
    return stored


def changed_visits(changes: Mapping[str, DataFrame]) -> DataFrame:
    """The changes of encounters, medications and conditions stacked: whom, when and what each concerns."""
    def common(name: str, df: DataFrame) -> DataFrame:
        code = {"encounters": "encounter_code", "medications": "medication_code", "conditions": "condition_code"}[name]
        stop = F.col("stop_date") if "stop_date" in df.columns else F.lit(None).cast("date")
        return df.select(F.lit(name).alias("table_name"), "change", "patient_id", "encounter_id", "start_date",
                         stop.alias("stop_date"), F.col(code).alias("code"), "copies")

    return reduce(DataFrame.unionByName, [common(name, df) for name, df in changes.items()])
