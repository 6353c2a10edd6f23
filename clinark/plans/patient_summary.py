"""One row per patient: visits, prescriptions, diagnoses and costs.

The wide table repeats a visit's cost for every prescription and diagnosis
that it meets, so costs can't be summed there; each table is summed up on its
own here, and only the per-patient rows come together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(cost: str) -> Column:
    return F.sum(F.nanvl(F.col(cost), F.lit(0.0)))


def patient_summary(patients: DataFrame, encounters: DataFrame, medications: DataFrame,
                    conditions: DataFrame) -> DataFrame:
    """Summary of every patient id found in any of the four cleaned tables.

    Whole-row repeats within a table count once.  visits, medications and
    conditions count distinct ids and codes; NULL and NaN costs add nothing;
    a patient without rows in a table has counts and costs of 0 and no dates.
    """
    visits = encounters.distinct().groupBy("patient_id").agg(
        F.count_distinct("encounter_id").alias("visits"), F.min("start_date").alias("first_visit"),
        F.max("start_date").alias("last_visit"), _total("total_claim_cost").alias("visit_cost"))
    drugs = medications.distinct().groupBy("patient_id").agg(
        F.count_distinct("medication_code").alias("medications"), _total("total_cost").alias("medication_cost"))
    diagnoses = conditions.groupBy("patient_id").agg(F.count_distinct("condition_code").alias("conditions"))
    parts = [visits, drugs, diagnoses, patients.select("patient_id").distinct()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    number = lambda c: F.coalesce(F.max(c), F.lit(0)).alias(c)
    return rows.groupBy("patient_id").agg(
        number("visits"), F.max("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"),
        number("medications"), number("conditions"), number("visit_cost"), number("medication_cost"))
