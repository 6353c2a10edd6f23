"""Distinct patients and medications of any range of days, from one small summary per day.

Daily distinct counts can't be added up, as the same patient may come on
several days.  HyperLogLog sketches can: the sketch of a range is the union of
its days' sketches, so no prescription is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.parquet import parquet_scan, parquet_sink

#: Sketches have 2**SKETCH_BITS registers: a standard error of 0.8 %, and 16 KB at most for a busy day.
SKETCH_BITS = 14
SCHEMA = "start_date date, patients binary, medications binary, delivery int"


def store_daily_summaries(medications: DataFrame, folder: str, delivery: int = 0) -> None:
    """Write one summary for each day on which cleaned prescriptions of a delivery start.

    A further delivery is stored beside the earlier ones under its own number,
    and only concerns ranges that hold its days; storing it again replaces it.
    """
    sketch = lambda c: F.hll_sketch_agg(c, F.lit(SKETCH_BITS))
    days = medications.groupBy("start_date").agg(sketch("patient_id").alias("patients"), sketch("medication_code").alias("medications"))
    parquet_sink(days, os.path.join(folder, f"delivery={delivery}"))


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_scan(spark, folder, SCHEMA)


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year that holds a summarised day: first_day and last_day."""
    day = F.col("start_date")
    first = lambda unit: F.trunc(day, unit)
    month = F.struct(first("month").alias("first_day"), F.last_day(day).alias("last_day"))
    year = F.struct(first("year").alias("first_day"), F.date_sub(F.add_months(first("year"), 12), 1).alias("last_day"))
    return summaries.select(F.explode(F.array(month, year)).alias("range")).select("range.*").distinct()


def distinct_counts(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct patients and medications of each range of days, both ends included.

    Counts are within 5 % of the exact ones (six standard errors) and
    practically exact below a thousand.  Ranges without any day are left out.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("start_date"))
    count = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"distinct_{c}")
    return days.join(summaries, "start_date").groupBy("first_day", "last_day").agg(count("patients"), count("medications"))
