"""Every job over the raw tables equals its DuckDB restatement, row for row."""

import pytest

from clinark import runs
from clinark.plans import duckdb_sql as sql
from clinark.plans import history_sql

from .helpers import assert_same_rows, data_dir, duckdb_over

CASES = {
    "clean_patients": (runs.clean_patients, sql.CLEAN_PATIENTS_SQL),
    "clean_medications": (runs.clean_medications, sql.CLEAN_MEDICATIONS_SQL),
    "clean_symptoms": (runs.clean_symptoms, sql.CLEAN_SYMPTOMS_SQL),
    "clean_conditions": (runs.clean_conditions, sql.CLEAN_CONDITIONS_SQL),
    "clean_encounters": (runs.clean_encounters, sql.CLEAN_ENCOUNTERS_SQL),
    "clean_patient_gender": (runs.clean_patient_gender, sql.CLEAN_PATIENT_GENDER_SQL),
    "parquet_scan": (runs.parquet_scan, sql.PARQUET_SCAN_SQL),
    "combine_tables": (runs.combine_tables, sql.COMBINE_TABLES_SQL),
    "join_outcome_counts": (runs.join_outcome_counts, sql.JOIN_OUTCOME_COUNTS_SQL),
    "join_medications_conditions": (runs.join_medications_conditions,
                                    sql.JOIN_MEDICATIONS_CONDITIONS_SQL),
    "join_with_suffixes": (runs.join_with_suffixes, sql.JOIN_MEDICATIONS_ENCOUNTERS_SQL),
    "union_by_name": (runs.union_by_name, sql.UNION_BY_NAME_SQL),
    "row_index": (runs.row_index, sql.ROW_INDEX_SQL),
    "first_rows": (runs.first_rows, sql.FIRST_ROWS_SQL),
    "raw_null_counts": (runs.raw_null_counts, sql.RAW_NULL_COUNTS_SQL),
    "duplicate_row_count": (runs.duplicate_row_count, sql.DUPLICATE_ROW_COUNT_SQL),
    "duplicate_key_count": (runs.duplicate_key_count, sql.DUPLICATE_KEY_COUNT_SQL),
    "cleaned_duplicate_row_count": (runs.cleaned_duplicate_row_count,
                                    sql.CLEANED_DUPLICATE_ROW_COUNT_SQL),
    "medications_conditions_duplicate_rows": (runs.medications_conditions_duplicate_rows,
                                              sql.MEDICATIONS_CONDITIONS_DUPLICATE_ROWS_SQL),
    "duplicate_key_rows": (runs.duplicate_key_rows, sql.DUPLICATE_KEY_ROWS_SQL),
    "negative_value_counts": (runs.negative_value_counts, sql.NEGATIVE_VALUE_COUNTS_SQL),
    "exact_median_income": (runs.exact_median_income, sql.EXACT_MEDIAN_INCOME_SQL),
    "wide_null_counts": (runs.wide_null_counts, sql.WIDE_NULL_COUNTS_SQL),
    "table_profile": (runs.table_profile, sql.TABLE_PROFILE_SQL),
    "distinct_values": (runs.distinct_values, sql.DISTINCT_VALUES_SQL),
    "distinct_patients": (runs.distinct_patients, sql.DISTINCT_PATIENTS_SQL),
    "medications_over_time": (runs.medications_over_time, sql.MEDICATIONS_OVER_TIME_SQL),
    "race_gender_share_rows": (runs.race_gender_share_rows, sql.RACE_GENDER_SHARE_ROWS_SQL),
    "race_gender_share_patients": (runs.race_gender_share_patients,
                                   sql.RACE_GENDER_SHARE_PATIENTS_SQL),
    "symptom_threshold_rate_rows": (runs.symptom_threshold_rate_rows,
                                    sql.SYMPTOM_THRESHOLD_RATE_ROWS_SQL),
    "symptom_threshold_rate_patients": (runs.symptom_threshold_rate_patients,
                                        sql.SYMPTOM_THRESHOLD_RATE_PATIENTS_SQL),
    "symptom_scores": (runs.symptom_scores, sql.SYMPTOM_SCORES_SQL),
    "prescriptions_during_stay": (runs.prescriptions_during_stay, history_sql.PRESCRIPTIONS_DURING_STAY_SQL),
    "latest_visit_at_prescription": (runs.latest_visit_at_prescription, history_sql.LATEST_VISIT_AT_PRESCRIPTION_SQL),
    "treatment_periods": (runs.treatment_periods, history_sql.TREATMENT_PERIODS_SQL),
    "readmissions": (runs.readmissions, history_sql.READMISSIONS_SQL),
    "condition_pairs": (runs.condition_pairs, history_sql.CONDITION_PAIRS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, query = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duckdb_over(path), query)
