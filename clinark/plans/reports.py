"""Reports on the wide table: patients, medications over time, shares, symptoms.

Each report takes the wide table (or a cleaned table) and returns a small
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import format_percent, format_share
from ..functions.scores import SYMPTOM_NAMES, all_at_least, symptom_score
from ..functions.text import concat_label
from ..operators.columns import filter_not_null
from ..operators.profiling import distinct_values, null_counts, percent_of_total

from .combine import ENCOUNTER_KEYS, MEDICATION_CONDITION_KEYS, PATIENT_KEYS, SYMPTOM_KEYS

THRESHOLD = 30

#: Wide-table columns whose distinct values show duplicates and codes at a glance.
DISTINCT_VALUE_COLUMNS = ["medication_description", "medication_code", "symptoms", "symptom_count", "ethnicity"]


def distinct_patients(wide: DataFrame) -> DataFrame:
    """Distinct patient_id values over all rows, NULL counted as one value."""
    return (wide.select("patient_id").distinct()
            .agg(F.count(F.lit(1)).alias("distinct_patients")))


def distinct_patients_of_tables(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Same count as :func:`distinct_patients` of the wide table, without its joins.

    Every cleaned row reaches the wide table with its own patient_id, and
    every wide-table patient_id comes from some cleaned row, so the wide
    table's distinct ids are the union of the six tables' ids.
    """
    ids = None
    for df in cleaned.values():
        part = df.select("patient_id")
        ids = part if ids is None else ids.unionByName(part)
    return distinct_patients(ids)


def distinct_values_of_tables(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Same rows as ``distinct_values`` of the wide table's ``DISTINCT_VALUE_COLUMNS``, without its joins.

    Every cleaned row reaches the wide table, so the cleaned tables hold all
    values.  Joins of key columns only decide whether NULL occurs as well: it
    does where a row of one table meets none of another.
    """
    m, c, g, p, s, e = (cleaned[n] for n in ("medications", "conditions", "patient_gender", "patients", "symptoms", "encounters"))
    medication, symptom, ethnicity = DISTINCT_VALUE_COLUMNS[:2], DISTINCT_VALUE_COLUMNS[2:4], DISTINCT_VALUE_COLUMNS[4:]
    ids = lambda *tables: reduce(DataFrame.union, [t.select(*PATIENT_KEYS) for t in tables])
    unmet = [
        (c, m, MEDICATION_CONDITION_KEYS, medication), (g, ids(m, c), PATIENT_KEYS, medication),
        (p, ids(m, c, g), PATIENT_KEYS, medication), (s, p, SYMPTOM_KEYS, medication), (p, s, SYMPTOM_KEYS, symptom),
        (ids(m, c, g), p, PATIENT_KEYS, symptom + ethnicity), (e, m, ENCOUNTER_KEYS, DISTINCT_VALUE_COLUMNS)]
    values = [distinct_values(df, columns) for df, columns in
              ((m, medication), (s, symptom + ethnicity), (p, ethnicity))]
    nulls = [left.select(*keys).join(right.select(*keys), keys, "left_anti")
             .select(F.explode(F.array(*map(F.lit, columns))), F.lit(None).cast("string")).distinct()
             for left, right, keys, columns in unmet]
    return reduce(DataFrame.union, values + nulls).distinct()


def medication_rows(wide: DataFrame) -> DataFrame:
    """Wide-table rows that carry both a start date and a medication code."""
    return filter_not_null(wide, ["start_date", "medication_code"])


def medications_over_time(wide: DataFrame) -> DataFrame:
    """Distinct medication codes started per day, in date order.

    Works on the wide table or directly on cleaned medications: only
    medication rows carry a medication_code, and each keeps its start date
    through every join, so both inputs give the same counts.
    """
    return (medication_rows(wide)
            .groupBy("start_date")
            .agg(F.count_distinct("medication_code").alias("distinct_medications"))
            .orderBy("start_date"))


def _shares(counts: DataFrame, count_col: str) -> DataFrame:
    with_pct = percent_of_total(counts, count_col)
    return with_pct.select(
        "race", "gender", count_col,
        concat_label("race", "gender").alias("label"),
        "percent",
        format_share(F.col("percent"), F.col(count_col)).alias("share"))


def race_gender_share_rows(wide: DataFrame) -> DataFrame:
    """Medication rows per (race, gender), with label, percent and formatted share."""
    counts = (medication_rows(wide).groupBy("race", "gender")
              .agg(F.count(F.lit(1)).alias("row_count")))
    return _shares(counts, "row_count")


def race_gender_share_patients(wide: DataFrame) -> DataFrame:
    """Distinct patients per (race, gender) over the whole table, with shares."""
    counts = (wide.groupBy("race", "gender")
              .agg(F.count_distinct("patient_id").alias("patient_count")))
    return _shares(counts, "patient_count")


def symptom_flag(packed: str = "symptoms", threshold: int = THRESHOLD):
    return all_at_least([symptom_score(packed, i) for i in range(len(SYMPTOM_NAMES))], threshold)


def symptom_threshold_rate_rows(wide: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Share of medication rows whose four symptom scores are all at least the threshold."""
    rows = medication_rows(wide)
    counted = rows.agg(
        F.count_if(F.coalesce(symptom_flag("symptoms", threshold), F.lit(False))).alias("passing"),
        F.count(F.lit(1)).alias("total"))
    return _with_percent(counted)


def symptom_threshold_rate_patients(wide: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Share of distinct patients with a row whose four symptom scores all pass.

    One aggregation per patient first (NULL ids form one group), so a
    patient with many rows is reduced map-side before the shuffle.
    """
    per_patient = (wide.groupBy("patient_id")
                   .agg(F.max(F.coalesce(symptom_flag("symptoms", threshold), F.lit(False)))
                        .alias("passes")))
    counted = per_patient.agg(F.count_if(F.col("passes")).alias("passing"),
                              F.count(F.lit(1)).alias("total"))
    return _with_percent(counted)


def symptom_threshold_rate_patients_of_tables(cleaned: Mapping[str, DataFrame],
                                              threshold: int = THRESHOLD) -> DataFrame:
    """Same rate as :func:`symptom_threshold_rate_patients` of the wide table, without its joins.

    Every symptom record reaches the wide table with its own patient id.
    """
    passing = (cleaned["symptoms"].where(symptom_flag("symptoms", threshold)).select("patient_id").distinct()
               .agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("all")))
    total = distinct_patients_of_tables(cleaned).select(F.lit(0).cast("long"), "distinct_patients")
    return _with_percent(passing.union(total).agg(F.sum("n").alias("passing"), F.sum("all").alias("total")))


def race_gender_share_patients_of_tables(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Same shares as :func:`race_gender_share_patients` of the wide table, from distinct ids.

    A patient's race and gender meet where the tables join on the patient id.
    Symptom records that match no patient bring their own race, and visits
    without a prescription bring neither.
    """
    ids = cleaned["medications"].select("patient_id").union(cleaned["conditions"].select("patient_id")).distinct()
    gender = cleaned["patient_gender"].select("patient_id", "gender").distinct()
    patients = cleaned["patients"].select("patient_id", "race", "ethnicity")
    known = (ids.join(gender, "patient_id", "full").join(patients.distinct(), "patient_id", "full")
             .select("patient_id", "race", "gender"))
    none = F.lit(None).cast("string")
    symptoms = (cleaned["symptoms"].join(patients, ["patient_id", "race", "ethnicity"], "left_anti")
                .select("patient_id", "race", none.alias("gender")))
    visits = (cleaned["encounters"].join(cleaned["medications"].select(*ENCOUNTER_KEYS), ENCOUNTER_KEYS, "left_anti")
              .select("patient_id", none.alias("race"), none.alias("gender")))
    return race_gender_share_patients(known.union(symptoms).union(visits))


def _with_percent(counted: DataFrame) -> DataFrame:
    percent = F.try_divide(F.col("passing") * F.lit(100.0), F.col("total"))
    return counted.select("passing", "total", percent.alias("percent")).withColumn(
        "percent_text", format_percent(F.col("percent"), 2))


def symptom_scores(symptoms: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The four positional scores and the all-at-least flag of each symptom record."""
    scores = [symptom_score("symptoms", i) for i in range(len(SYMPTOM_NAMES))]
    return symptoms.select(
        "patient_id", "symptoms",
        *[s.alias(name) for s, name in zip(scores, SYMPTOM_NAMES)],
        all_at_least(scores, threshold).alias(f"all_at_least_{threshold}"))


def race_gender_share(wide: DataFrame, unit: str = "rows") -> DataFrame:
    """Shares per (race, gender): by medication rows (``unit="rows"``) or distinct patients."""
    if unit == "rows":
        return race_gender_share_rows(wide)
    if unit == "patients":
        return race_gender_share_patients(wide)
    raise ValueError("unit must be 'rows' or 'patients'")


def symptom_threshold_rate(wide: DataFrame, threshold: int = THRESHOLD,
                           unit: str = "rows") -> DataFrame:
    """Share with all four symptom scores at or above ``threshold``, by rows or by patients."""
    if unit == "rows":
        return symptom_threshold_rate_rows(wide, threshold)
    if unit == "patients":
        return symptom_threshold_rate_patients(wide, threshold)
    raise ValueError("unit must be 'rows' or 'patients'")


def all_reports(wide: DataFrame) -> dict[str, DataFrame]:
    """Every report on the wide table by name; each sees all of its rows."""
    return {
        "distinct_patients": distinct_patients(wide),
        "wide_null_counts": null_counts(wide).select("column_name", "null_count"),
        "distinct_values": distinct_values(wide, DISTINCT_VALUE_COLUMNS),
        "medications_over_time": medications_over_time(wide),
        "race_gender_share_rows": race_gender_share_rows(wide),
        "race_gender_share_patients": race_gender_share_patients(wide),
        "symptom_threshold_rate_rows": symptom_threshold_rate_rows(wide),
        "symptom_threshold_rate_patients": symptom_threshold_rate_patients(wide),
    }


STACKED = ("start_date date, race string, gender string, column_name string, value string, amount bigint, "
           "total bigint, percent double")
AMOUNTS = ("distinct_patients", "null_count", "distinct_medications", "row_count", "patient_count", "passing")


def stacked_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one table: the report's name, its count as ``amount``, and its other columns where it has them."""
    def row(name: str, report: DataFrame) -> DataFrame:
        amount = next((c for c in AMOUNTS if c in report.columns), None)
        columns = [field.split() for field in STACKED.split(", ")]
        given = {c: F.col(c) for c, _ in columns if c in report.columns} | ({"amount": F.col(amount)} if amount else {})
        return report.select(F.lit(name).alias("report"),
                             *[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in columns])

    return reduce(DataFrame.unionByName, [row(name, report) for name, report in reports.items()])
