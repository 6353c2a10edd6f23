"""One function per named job, each reading the raw tables from a folder.

Every function takes ``(spark, folder)`` where ``folder`` holds the raw
tables as ``<name>.parquet`` and returns a lazy DataFrame (a few, noted
below, first run a small job for a scalar such as the income median).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import require_iso_timestamps, strict_iso_timestamp
from .functions.text import pack_id
from .operators import profiling
from .operators.ordering import first_rows as _first_rows
from .operators.ordering import row_index as _row_index
from .operators.quantiles import approx_quantile, exact_lower_quantile
from .operators.sampling import train_test_split as _split
from .operators.setops import union_by_name as _union
from .plans import cleaning, combine, daily_sketches, exploration, histories, jobs, reports
from .plans.patient_summary import patient_summary as _patient_summary
from .schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, RAW_TABLES
from .session import ensure_checkpoint_dir, shared_work_dir
from .sources.csv import csv_scan
from .sources.csv import csv_sink as _csv_sink
from .sources.parquet import parquet_scan as _parquet_read
from .sources.parquet import parquet_sink as _parquet_sink
from .tables import load_all_raw, load_raw, raw_path


def _cleaned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return cleaning.CLEANERS[name](load_raw(spark, folder, name))


def _all_cleaned(spark: SparkSession, folder: str,
                 income_values: bool = True) -> dict[str, DataFrame]:
    """The six cleaned tables.

    With ``income_values=False`` the patients' negative incomes get a
    placeholder instead of the median, saving the median's jobs: which
    patients survive cleaning depends only on whether the imputed income is
    NULL, and a median exists whenever a negative income does.
    """
    cleaned = {name: _cleaned(spark, folder, name) for name in RAW_TABLES if name != "patients"}
    raw_patients = load_raw(spark, folder, "patients")
    cleaned["patients"] = (cleaning.clean_patients(raw_patients) if income_values
                           else cleaning.clean_patients(raw_patients, median=0.0))
    return {name: cleaned[name] for name in RAW_TABLES}


def _wide(spark: SparkSession, folder: str, income_values: bool = True) -> DataFrame:
    return combine.combine_cleaned(_all_cleaned(spark, folder, income_values))


# Cleaners ---------------------------------------------------------------

def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patients (runs the exact income median first)."""
    return _cleaned(spark, folder, "patients")


def clean_medications(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder, "medications")


def clean_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder, "symptoms")


def clean_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder, "conditions")


def clean_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder, "encounters")


def clean_patient_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder, "patient_gender")


# Scans, sinks and parsing ------------------------------------------------

def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    if out is not None:
        return out
    ensure_checkpoint_dir(spark)
    return shared_work_dir(spark, purpose)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw encounters exactly as stored, with the declared schema."""
    return load_raw(spark, folder, "encounters")


def csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write cleaned patients as CSV with headers (overwrite) and read the folder back."""
    path = _out(spark, out, "csv_sink")
    _csv_sink(_cleaned(spark, folder, "patients"), path)
    return csv_scan(spark, path, CLEAN_SCHEMAS["patients"])


def parquet_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the wide table as Parquet (overwrite) and read the folder back."""
    path = _out(spark, out, "parquet_sink")
    _parquet_sink(_wide(spark, folder), path)
    return _parquet_read(spark, path)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw medication START/STOP with their UTC instants; a malformed value fails the job."""
    raw = require_iso_timestamps(load_raw(spark, folder, "medications"), "START", "STOP")
    return raw.select("START", "STOP", strict_iso_timestamp("START", "START").alias("start_ts"),
                      strict_iso_timestamp("STOP", "STOP").alias("stop_ts"))


# Wide table and joins ---------------------------------------------------

def combine_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean and store the six tables, then build, store and return the wide table.

    The cleaned tables are written under ``out/intermediate`` and read back,
    the wide table under ``out/primary`` with a CSV export under
    ``out/primary_csv``; each write replaces earlier output.
    """
    out_dir = _out(spark, out, "combine_tables")
    jobs.write_cleaned(spark, load_all_raw(spark, folder), out_dir, csv_export=False)
    return jobs.combine_stored(spark, out_dir, csv_export=True)


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table of the six raw tables as a lazy plan (nothing stored)."""
    return _wide(spark, folder)


def wide_table_required_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored wide table of all rows that have their ids, ongoing prescriptions and partial records included."""
    out_dir = _out(spark, out, "wide_table_required_ids")
    jobs.write_cleaned(spark, load_all_raw(spark, folder), out_dir, csv_export=False, required=cleaning.REQUIRED_IDS)
    return jobs.combine_stored(spark, out_dir, csv_export=False)


def clinic_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with the prescriptions that the clinics sent (``clinic_medications``) in place of the usual ones."""
    clinics = _parquet_read(spark, raw_path(folder, "clinic_medications"), RAW_SCHEMAS["medications"])
    return combine.combine_cleaned(cleaning.clean_all(load_all_raw(spark, folder) | {"medications": clinics}))


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, prescriptions, diagnoses and costs of every patient, ongoing prescriptions included."""
    names = ("patients", "encounters", "medications", "conditions")
    raw = {name: load_raw(spark, folder, name) for name in names}
    cleaned = {name: cleaning.CLEANERS[name](raw[name], required=cleaning.REQUIRED_IDS[name]) for name in names[1:]}
    # Only the patients' ids count, so no income median is needed.
    patients = cleaning.clean_patients(raw["patients"], compute_median=False, required=cleaning.REQUIRED_IDS["patients"])
    return _patient_summary(patients, **cleaned)


def run_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the wide table once, write every report on it, and return them stacked."""
    out_dir = _out(spark, out, "run_reports")
    jobs.write_cleaned(spark, load_all_raw(spark, folder), out_dir, csv_export=False)
    jobs.combine_stored(spark, out_dir, csv_export=False)
    return jobs.run_reports(spark, out_dir)


def quarantine_rejected_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the raw rows that cleaning drops and count them by missing column."""
    return jobs.quarantine_rejected(spark, load_all_raw(spark, folder), _out(spark, out, "quarantine"))


def join_duplicate_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole-row repeats after each join of the wide table; each join's result is stored for the next.

    Identifiers stay packed in these results: equal ones have equal bytes.
    """
    out_dir = _out(spark, out, "join_duplicate_rows")

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/steps/{name}"
        _parquet_sink(df, path)
        return _parquet_read(spark, path, df.schema)

    cleaned = {name: combine.with_ids(df, pack_id) for name, df in
               jobs.write_cleaned(spark, load_all_raw(spark, folder), out_dir, csv_export=False).items()}
    return _union(*[profiling.wide_duplicate_row_count(df).select(F.lit(name).alias("table_name"), "*")
                    for name, df in combine.join_steps(cleaned, keep).items()])


def join_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each wide-table join step (income values play no part)."""
    return combine.join_outcome_counts(_all_cleaned(spark, folder, income_values=False))


def join_medications_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.join_medications_conditions(_cleaned(spark, folder, "medications"),
                                                   _cleaned(spark, folder, "conditions"))


def join_with_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.join_medications_encounters(_cleaned(spark, folder, "medications"),
                                                   _cleaned(spark, folder, "encounters"))


def left_join_chain_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the left-join chain on patient id yields for every patient with prescriptions."""
    cleaned = _all_cleaned(spark, folder, income_values=False)
    return exploration.left_join_chain_sizes(cleaned, cleaned["medications"].select("patient_id"))


def null_safe_outer_chain(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.null_safe_outer_chain(_all_cleaned(spark, folder))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return _union(_cleaned(spark, folder, "medications"), _cleaned(spark, folder, "conditions"))


# Patient histories -------------------------------------------------------

def _placed_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned prescriptions with a patient and a start date, ongoing ones included."""
    return cleaning.clean_medications(load_raw(spark, folder, "medications"), required=histories.PLACED)


def prescriptions_during_stay(spark: SparkSession, folder: str) -> DataFrame:
    return histories.prescriptions_during_stay(_placed_medications(spark, folder), _cleaned(spark, folder, "encounters"))


def latest_visit_at_prescription(spark: SparkSession, folder: str) -> DataFrame:
    return histories.latest_visit_at_prescription(_placed_medications(spark, folder), _cleaned(spark, folder, "encounters"))


def treatment_periods(spark: SparkSession, folder: str) -> DataFrame:
    return histories.treatment_periods(_placed_medications(spark, folder))


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return histories.readmissions(_cleaned(spark, folder, "encounters"))


def condition_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return histories.condition_pairs(load_raw(spark, folder, "conditions"))


def distinct_counts_by_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct patients and medications of every calendar month and year, from stored daily summaries."""
    path = _out(spark, out, "daily_summaries")
    daily_sketches.store_daily_summaries(_cleaned(spark, folder, "medications"), path)
    summaries = daily_sketches.daily_summaries(spark, path)
    return daily_sketches.distinct_counts(summaries, daily_sketches.calendar_ranges(summaries))


# Ordering and sampling --------------------------------------------------

def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned medications numbered 0..n-1 by all their columns (checkpoints once)."""
    meds = _cleaned(spark, folder, "medications")
    return _row_index(meds, CLEAN_SCHEMAS["medications"].names)


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 earliest cleaned encounters by start date, then encounter id."""
    return _first_rows(_cleaned(spark, folder, "encounters"), 20, ["start_date", "encounter_id"])


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patients split 80/20 with seed 3 (runs a count and a checkpoint)."""
    return _split(_cleaned(spark, folder, "patients"), "patient_id", test_size=0.2, seed=3)


# Profiling of raw tables ------------------------------------------------

NATURAL_KEYS = {
    "patients": ["PATIENT_ID"],
    "patient_gender": ["Id"],
    "symptoms": ["PATIENT"],
    "encounters": ["Id"],
    "medications": ["PATIENT", "ENCOUNTER", "CODE", "START"],
    "conditions": ["PATIENT", "ENCOUNTER", "CODE"],
}

CLAMPED_COLUMNS = {
    "patients": ["INCOME"],
    "symptoms": ["NUM_SYMPTOMS"],
    "encounters": ["BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"],
    "medications": ["BASE_COST", "PAYER_COVERAGE", "DISPENSES", "TOTALCOST"],
}


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.tables_null_counts(load_all_raw(spark, folder))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    parts = [profiling.duplicate_row_count(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in load_all_raw(spark, folder).items()]
    return _union(*parts)


def cleaned_duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and whole-row repeats of each cleaned table: duplicates cleaning leaves in."""
    parts = [profiling.duplicate_row_count(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in _all_cleaned(spark, folder).items()]
    return _union(*parts)


def medications_conditions_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and whole-row repeats of the medication-condition join (first wide-table step)."""
    joined = combine.join_medications_conditions(_cleaned(spark, folder, "medications"),
                                                 _cleaned(spark, folder, "conditions"))
    return profiling.duplicate_row_count(joined)


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for name, df in load_all_raw(spark, folder).items():
        keys = NATURAL_KEYS[name]
        parts.append(profiling.duplicate_key_count(df, keys).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"))
    return _union(*parts)


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_key_rows(load_raw(spark, folder, "encounters"), ["Id"])


def negative_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = [profiling.negative_value_counts(load_raw(spark, folder, name), cols, name)
             for name, cols in CLAMPED_COLUMNS.items()]
    return _union(*parts)


def exact_median_income(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of raw income, with the value and negative counts."""
    patients = load_raw(spark, folder, "patients")
    median = exact_lower_quantile(patients, "INCOME", 0.5)
    return patients.agg(
        F.lit(median.value).cast("double").alias("median_income"),
        F.count("INCOME").alias("value_count"),
        F.count_if(F.col("INCOME") < 0).alias("negative_count"))


def approx_median_income(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median of raw income: rank error at most n/10000."""
    return approx_quantile(load_raw(spark, folder, "patients"), "INCOME", 0.5).select(
        F.col("value").alias("median_income"), "value_count")


# Profiling and reports on the wide table --------------------------------
#
# None of these looks at income values, only at whether a value is NULL, so
# they skip the income median's jobs (see ``_all_cleaned``).

def wide_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(_wide(spark, folder, income_values=False)).select("column_name", "null_count")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_profile(_wide(spark, folder, income_values=False))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of five wide-table columns, taken from the cleaned tables."""
    return reports.distinct_values_of_tables(_all_cleaned(spark, folder, income_values=False))


def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patient ids of the wide table, counted from the cleaned tables' ids."""
    return reports.distinct_patients_of_tables(_all_cleaned(spark, folder, income_values=False))


def medications_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct medications started per day, from cleaned medications (no joins needed)."""
    return reports.medications_over_time(_cleaned(spark, folder, "medications"))


def race_gender_share_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.race_gender_share_rows(_wide(spark, folder, income_values=False))


def race_gender_share_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Counted from the ids that the wide table's joins bring together, without building its rows."""
    return reports.race_gender_share_patients_of_tables(_all_cleaned(spark, folder, income_values=False))


def symptom_threshold_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.symptom_threshold_rate_rows(_wide(spark, folder, income_values=False))


def symptom_threshold_rate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Counted from the cleaned tables: every patient of the wide table keeps its symptom records."""
    return reports.symptom_threshold_rate_patients_of_tables(_all_cleaned(spark, folder, income_values=False))


def symptom_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.symptom_scores(_cleaned(spark, folder, "symptoms"))
