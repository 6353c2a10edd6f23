"""Keep a stored wide table up to date as visits, prescriptions and diagnoses arrive in batches.

Every join of the wide table includes the patient id, so a batch changes the
rows of its own patients only.  Those are built anew from all their cleaned
rows and stored as the batch's part; the rows of other patients stay where
they are.  A list of each batch's patients, written last, says which part
holds a patient's current rows::

    <folder>/cleaned/<table>/batch=<n>   cleaned rows that batch n brought (0: the start)
    <folder>/wide/batch=<n>              wide rows built with batch n
    <folder>/patients/batch=<n>          patients of batch n

A refresh replaces its own batch's folders only, so one that stopped can be
run again, and until it ends readers see the table as it was before.

Most rows belong to patients whom no batch brought.  They are told apart by a
filter of limited size before any join, so only the others are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ..functions.text import pack_id, unpack_id
from ..schemas import CLEAN_SCHEMAS, RAW_TABLES, WIDE_COLUMNS
from ..sources.parquet import parquet_scan, parquet_sink, stored
from .cleaning import clean_all
from .combine import combine_cleaned, with_ids

PATIENTS = StructType().add("patient_id", "string")

#: Bits of the filter for patients; its rows hold 64 each, so it has at most 262,144 rows however many patients there are.
FILTER_BITS = 1 << 24


def _store(df: DataFrame, folder: str, part: str, batch: int) -> None:
    parquet_sink(df, os.path.join(folder, part, f"batch={batch}"))


def _parts(spark: SparkSession, folder: str, part: str, schema: StructType) -> DataFrame:
    return parquet_scan(spark, os.path.join(folder, part), StructType([*schema.fields]).add("batch", IntegerType()))


def _cleaned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _parts(spark, folder, os.path.join("cleaned", table), CLEAN_SCHEMAS[table])


def _with_filter(df: DataFrame, patients: DataFrame) -> DataFrame:
    """The rows with a column ``listed``: true for every row of the given patients, and for a few others."""
    place = F.pmod(F.xxhash64("patient_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    bits = (patients.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit"))
            .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = df.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    return marked.withColumn("listed", F.coalesce(F.bit_get("__bits", bit) == 1, F.lit(False))).drop("__word", "__bits")


def _rows_of(df: DataFrame, patients: DataFrame) -> DataFrame:
    """The rows of the given patients, whose identifiers are packed while they are shuffled."""
    near = with_ids(_with_filter(df, patients).where("listed").drop("listed"), pack_id)
    return with_ids(near.join(with_ids(patients, pack_id), "patient_id", "left_semi"), unpack_id).select(*df.columns)


def start_wide_table(spark: SparkSession, raw: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Store the cleaned tables and the wide table of the six raw tables, ready to be refreshed."""
    for table, rows in clean_all(raw).items():
        _store(rows, folder, os.path.join("cleaned", table), 0)
    wide = combine_cleaned({table: _cleaned(spark, folder, table).drop("batch") for table in RAW_TABLES})
    _store(wide, folder, "wide", 0)
    _store(spark.createDataFrame([], PATIENTS), folder, "patients", 0)
    return current_wide_table(spark, folder)


def refresh_wide_table(spark: SparkSession, arrived: Mapping[str, DataFrame], folder: str, batch: int) -> DataFrame:
    """Add a batch of raw encounters, medications and conditions to the stored wide table; returns the whole table.

    Batches count up from 1.  One that stopped must be run again before the
    next one starts; running the latest batch again changes nothing.
    """
    if batch < 1 or not set(arrived) <= {"encounters", "medications", "conditions"}:
        raise ValueError("a batch has a number from 1 on and brings encounters, medications or conditions")
    for table, rows in clean_all(arrived).items():
        _store(rows, folder, os.path.join("cleaned", table), batch)
    cleaned = {table: _cleaned(spark, folder, table).where(F.col("batch") <= batch) for table in RAW_TABLES}
    patients = stored(reduce(DataFrame.union, [cleaned[table].where(F.col("batch") == batch).select("patient_id")
                                               for table in arrived]).distinct(), "refreshed-patients")
    # Stored, since the wide table's joins read each table several times.
    changed = {table: stored(_rows_of(rows.drop("batch"), patients), "refreshed-rows") for table, rows in cleaned.items()}
    _store(combine_cleaned(changed), folder, "wide", batch)
    _store(patients, folder, "patients", batch)
    return current_wide_table(spark, folder)


def current_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with all finished batches: each patient's rows from the latest batch that brought any."""
    brought = _parts(spark, folder, "patients", PATIENTS)
    latest = brought.groupBy("patient_id").agg(F.max("batch").alias("latest"))
    wide = _with_filter(parquet_scan(spark, os.path.join(folder, "wide")), brought)
    untouched = wide.where(~F.col("listed") & (F.col("batch") == 0))
    others = wide.where("listed").join(latest, "patient_id", "left").where(F.col("batch") == F.coalesce("latest", F.lit(0)))
    return untouched.select(*WIDE_COLUMNS).unionByName(others.select(*WIDE_COLUMNS))
