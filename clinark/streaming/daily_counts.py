"""Keep the daily count of distinct medications up to date as files arrive.

Cleaned medication rows are reduced to distinct (start_date,
medication_code) pairs with streaming deduplication, and the pairs are
counted per day.  The state is bounded by days x codes, not by rows.  No
watermark is used, so a late file for an old day updates that day.  Each
micro-batch writes the whole result (one row per day, so small whatever the
input size) as one file into a folder of its own.  Readers take the latest, so
they never find the result missing or half written, and a batch that is
repeated after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.cleaning import clean_medications
from .cleaning import raw_stream


def daily_distinct_medications(cleaned: DataFrame) -> DataFrame:
    pairs = cleaned.select("start_date", "medication_code").dropDuplicates()
    return pairs.groupBy("start_date").agg(F.count(F.lit(1)).alias("distinct_medications"))


def as_one_part(counts: DataFrame) -> DataFrame:
    """The finished counts in one partition; ``coalesce`` would have one task do the counting as well."""
    return counts.repartition(1)


def start_daily_counts_stream(spark: SparkSession, source_dir: str, result_dir: str,
                              checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    counts = daily_distinct_medications(clean_medications(raw_stream(spark, source_dir,
                                                                     "medications")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        as_one_part(batch).write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}"))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir)
              .queryName("daily_distinct_medications"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_daily_counts_once(spark: SparkSession, source_dir: str, result_dir: str,
                          checkpoint_dir: str) -> None:
    query = start_daily_counts_stream(spark, source_dir, result_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_daily_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The counts of the latest batch, in order of days."""
    batches = spark.read.schema("start_date date, distinct_medications bigint, batch bigint").parquet(result_dir)
    latest = batches.agg(F.max("batch")).scalar()
    return batches.where(F.col("batch") == latest).drop("batch").orderBy("start_date")
