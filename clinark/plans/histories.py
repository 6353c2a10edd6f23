"""Patient histories: which visit a prescription belongs to, treatments over time, readmissions, related diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower_id
from ..operators.timelines import join_covering_periods, join_latest, merge_periods

#: A prescription counts wherever it says who got it and when; ongoing ones have no stop date.
PLACED = ("patient_id", "start_date")
READMISSION_DAYS = 30


def prescriptions_during_stay(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each prescription with every visit of its patient that was going on when it started.

    The encounter that a prescription names plays no part.  A visit without a
    stop date counts for its start day.
    """
    visits = encounters.select("patient_id", F.col("encounter_id").alias("visit_id"), F.col("start_date").alias("visit_start"),
                               F.col("stop_date").alias("visit_stop"), "encounter_class",
                               F.coalesce("stop_date", "start_date").alias("visit_end"))
    started = medications.select("patient_id", "encounter_id", "start_date", "medication_code", "total_cost")
    return join_covering_periods(started, visits, ["patient_id"], "start_date", "visit_start", "visit_end").drop("visit_end")


def latest_visit_at_prescription(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each prescription with its patient's latest visit that began up to then, and the days in between.

    Among visits on the same day the smallest encounter id counts, then the smallest class.
    """
    visits = encounters.select("patient_id", F.col("start_date").alias("visit_date"), F.col("encounter_id").alias("visit_id"), "encounter_class")
    started = medications.select("patient_id", "encounter_id", "start_date", "medication_code")
    return join_latest(started, visits, ["patient_id"], "start_date", "visit_date").select(
        *started.columns, "visit_id", "visit_date", "encounter_class",
        F.date_diff("start_date", "visit_date").alias("days_since_visit"))


def treatment_periods(medications: DataFrame) -> DataFrame:
    """The periods during which each patient was continuously on a medication; repeated prescriptions count once."""
    merged = merge_periods(medications.distinct(), ["patient_id", "medication_code"], "start_date", "stop_date")
    return merged.withColumnRenamed("merged", "prescriptions")


def readmissions(encounters: DataFrame) -> DataFrame:
    """For each organization, the share of hospital stays after which the patient came back within 30 days.

    A stay is an inpatient visit with a stop date; the next admission may be
    to any organization, from the day after the stop on.
    """
    admissions = encounters.where("encounter_class = 'inpatient'").distinct()
    # Days are negated: the latest event up to then is the first admission from then on.
    stays = admissions.where("stop_date >= start_date").select(
        "patient_id", "organization", (-F.unix_date("stop_date") - 1).alias("after"))
    returns = admissions.select("patient_id", (-F.unix_date("start_date")).alias("back"))
    soon = F.coalesce(F.col("after") - F.col("back") < READMISSION_DAYS, F.lit(False))
    counted = join_latest(stays, returns, ["patient_id"], "after", "back").groupBy("organization").agg(
        F.count("*").alias("stays"), F.count_if(soon).alias("readmitted"))
    return counted.withColumn("percent", 100 * F.col("readmitted") / F.col("stays"))


def condition_pairs(conditions: DataFrame) -> DataFrame:
    """Diagnoses that occur in the same patients, and how much more often than by chance (``lift``).

    Takes raw conditions, since neither a date nor an encounter is needed.  A
    patient brings each pair of codes once, so the work for one patient is
    bounded by the code book.
    """
    held = conditions.select(lower_id("PATIENT").alias("patient_id"), F.col("CODE").alias("code")).distinct()
    patients = held.agg(F.count_distinct("patient_id").alias("n"))
    sizes = held.where("patient_id is not null").groupBy("code").agg(F.count("*").alias("size"))
    a, b = (held.select("patient_id", F.col("code").alias(f"condition_{x}")) for x in "ab")
    pairs = a.join(b, "patient_id").where("condition_a < condition_b").groupBy("condition_a", "condition_b").agg(
        F.count("*").alias("patients"))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("code").alias(f"condition_{x}"), F.col("size").alias(f"patients_{x}")), f"condition_{x}")
    return pairs.select(
        "condition_a", "condition_b", "patients", "patients_a", "patients_b",
        (F.col("patients") * patients.scalar() / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"))
