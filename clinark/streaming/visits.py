"""Join visits to their prescriptions while both keep arriving.

Both tables arrive as files in order of start date.  A row waits for partners
until the slower of the two streams has passed its day by ``LATENESS``; then it
is appended alone if none came, and forgotten.  So the state holds the last
weeks of both streams, not all earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.cleaning import CLEANERS
from ..schemas import RAW_SCHEMAS
from .cleaning import raw_stream

#: Rows of one stream may come this much out of order.  However far one stream lags behind the other, both are waited for.
LATENESS = "30 days"
KEYS = ("patient_id", "encounter_id", "start_date")
VISIT = ("encounter_class", "encounter_code", "total_claim_cost")
PRESCRIPTION = ("medication_code", "dispense_count", "total_cost")
#: Start day of the row that says that nothing more will come; no other row may be as late.
END = dt.date(9999, 12, 31)


def _arriving(spark: SparkSession, folder: str, table: str, values: tuple[str, ...], files: int | None) -> DataFrame:
    cleaned = CLEANERS[table](raw_stream(spark, folder, table, files)).select(*KEYS, *values)
    return cleaned.withColumn("day", F.col("start_date").cast("timestamp")).withWatermark("day", LATENESS)


def visits_with_prescriptions(visits: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Full outer join on patient, encounter and start date, of two streams that have a watermark on ``day``."""
    v, p = visits.alias("v"), prescriptions.alias("p")
    same = [F.col(f"v.{k}") == F.col(f"p.{k}") for k in ("patient_id", "encounter_id", "day")]
    return v.join(p, same, "full").select(*[F.coalesce(f"v.{k}", f"p.{k}").alias(k) for k in KEYS], *VISIT, *PRESCRIPTION)


def start_visits_stream(spark: SparkSession, encounters_dir: str, medications_dir: str, result_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending joined rows to the Parquet table in ``result_dir``.

    A stopped query goes on where it was when it is started again with the
    same checkpoint folder.
    """
    joined = visits_with_prescriptions(_arriving(spark, encounters_dir, "encounters", VISIT, max_files_per_trigger),
                                       _arriving(spark, medications_dir, "medications", PRESCRIPTION, max_files_per_trigger))
    writer = (joined.writeStream.format("parquet").outputMode("append").option("path", result_dir)
              .option("checkpointLocation", checkpoint_dir).queryName("visits_with_prescriptions"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_visits_stream_once(spark: SparkSession, encounters_dir: str, medications_dir: str, result_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Join every file that has arrived so far, then return."""
    query = start_visits_stream(spark, encounters_dir, medications_dir, result_dir, checkpoint_dir,
                                max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def end_arrivals(spark: SparkSession, encounters_dir: str, medications_dir: str) -> None:
    """Say that nothing more will arrive: the next run also appends the rows that still wait for a partner.

    Adds one file with one row dated ``END`` to each folder.  These two rows
    are never appended to the result, and rows that arrive after them may be left out.
    """
    for folder, table in ((encounters_dir, "encounters"), (medications_dir, "medications")):
        values = {"string": f"end of {table}", "timestamp": dt.datetime.combine(END, dt.time()), "bigint": 0, "int": 0, "double": 0.0}
        row = {f.name: values[f.dataType.simpleString()] for f in RAW_SCHEMAS[table]}
        if table == "medications":
            row |= {"START": END.isoformat(), "STOP": END.isoformat()}
        spark.createDataFrame([tuple(row.values())], RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
