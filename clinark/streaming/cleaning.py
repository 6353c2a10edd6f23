"""Clean raw table files as they arrive and append the cleaned rows to a table.

The raw files are read as a file stream with the table's declared schema
and cleaned by the same (stateless) cleaner as the batch job, then
appended to a Parquet table.  The file sink and the checkpoint together
give exactly-once output: after a stop, a restart with the same checkpoint
folder neither loses nor repeats rows.  There is no watermark, so rows
for any date, however old, are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.cleaning import CLEANERS
from ..schemas import RAW_SCHEMAS

STREAMABLE = ("medications", "encounters", "conditions", "symptoms", "patient_gender")


def raw_stream(spark: SparkSession, source_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_cleaning_stream(spark: SparkSession, table: str, source_dir: str, sink_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending cleaned rows of ``table`` from ``source_dir`` into ``sink_dir``.

    ``available_now`` processes every file present and then stops (for
    scheduled runs); otherwise the query keeps running with the given
    ``processing_time`` trigger.  Patients are not streamable: their
    cleaning imputes a median over the whole table.
    """
    if table not in STREAMABLE:
        raise ValueError(f"{table} cannot be cleaned incrementally")
    cleaned = CLEANERS[table](raw_stream(spark, source_dir, table, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .queryName(f"clean_{table}_stream"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_cleaning_stream_once(spark: SparkSession, table: str, source_dir: str, sink_dir: str,
                             checkpoint_dir: str) -> None:
    """Process every file that has arrived so far, then return."""
    query = start_cleaning_stream(spark, table, source_dir, sink_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
