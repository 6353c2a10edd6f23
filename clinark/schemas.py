"""Declared schemas, rename maps and column orders of the clinical tables.

Raw tables arrive with upper-case column names and loosely typed values;
each cleaner maps them to the lower-case names below.  Declaring the
schemas (instead of inferring them) keeps identifiers such as ZIP codes
as text, saves an inference pass over the input, and makes every job's
output schema stable.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("patients", "patient_gender", "symptoms", "encounters", "medications", "conditions")


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from a compact ``name type, name type`` list."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct(
        "PATIENT_ID string, BIRTHDATE string, DEATHDATE string, SSN string, DRIVERS string, "
        "PASSPORT string, PREFIX string, FIRST string, LAST string, SUFFIX string, MAIDEN string, "
        "MARITAL string, RACE string, ETHNICITY string, GENDER string, BIRTHPLACE string, "
        "ADDRESS string, CITY string, STATE string, COUNTY string, FIPS string, ZIP string, "
        "LAT double, LON double, HEALTHCARE_EXPENSES double, HEALTHCARE_COVERAGE double, "
        "INCOME bigint"
    ),
    "patient_gender": _struct("Id string, GENDER string"),
    "symptoms": _struct(
        "PATIENT string, GENDER string, RACE string, ETHNICITY string, AGE_BEGIN int, "
        "AGE_END int, PATHOLOGY string, NUM_SYMPTOMS int, SYMPTOMS string"
    ),
    "encounters": _struct(
        "Id string, START timestamp, STOP timestamp, PATIENT string, ORGANIZATION string, "
        "PROVIDER string, PAYER string, ENCOUNTERCLASS string, CODE bigint, DESCRIPTION string, "
        "BASE_ENCOUNTER_COST double, TOTAL_CLAIM_COST double, PAYER_COVERAGE double, "
        "REASONCODE bigint, REASONDESCRIPTION string"
    ),
    "medications": _struct(
        "START string, STOP string, PATIENT string, PAYER string, ENCOUNTER string, CODE bigint, "
        "DESCRIPTION string, BASE_COST double, PAYER_COVERAGE double, DISPENSES int, "
        "TOTALCOST double, REASONCODE bigint, REASONDESCRIPTION string"
    ),
    "conditions": _struct(
        "START string, STOP string, PATIENT string, ENCOUNTER string, CODE bigint, DESCRIPTION string"
    ),
}

# Raw name -> cleaned name, per table.  Columns not listed keep their name.
RENAMES: dict[str, dict[str, str]] = {
    "patients": {
        "PATIENT_ID": "patient_id", "BIRTHDATE": "birth_date", "DEATHDATE": "death_date",
        "SSN": "ssn", "DRIVERS": "drivers_license", "PASSPORT": "passport_number",
        "PREFIX": "name_prefix", "FIRST": "first_name", "LAST": "last_name",
        "SUFFIX": "name_suffix", "MAIDEN": "maiden_name", "MARITAL": "marital_status",
        "RACE": "race", "ETHNICITY": "ethnicity", "GENDER": "gender", "BIRTHPLACE": "birthplace",
        "ADDRESS": "address", "CITY": "city", "STATE": "state", "COUNTY": "county",
        "FIPS": "fips_code", "ZIP": "zip_code", "LAT": "latitude", "LON": "longitude",
        "HEALTHCARE_EXPENSES": "healthcare_expenses", "HEALTHCARE_COVERAGE": "healthcare_coverage",
        "INCOME": "annual_income",
    },
    "patient_gender": {"Id": "patient_id", "GENDER": "gender"},
    "symptoms": {
        "PATIENT": "patient_id", "RACE": "race", "ETHNICITY": "ethnicity",
        "AGE_BEGIN": "age_begin", "PATHOLOGY": "pathology",
        "NUM_SYMPTOMS": "symptom_count", "SYMPTOMS": "symptoms",
    },
    "encounters": {
        "Id": "encounter_id", "START": "start_date", "STOP": "stop_date", "PATIENT": "patient_id",
        "ORGANIZATION": "organization", "PROVIDER": "provider", "PAYER": "payer",
        "ENCOUNTERCLASS": "encounter_class", "CODE": "encounter_code",
        "DESCRIPTION": "encounter_description", "BASE_ENCOUNTER_COST": "base_encounter_cost",
        "TOTAL_CLAIM_COST": "total_claim_cost", "PAYER_COVERAGE": "payer_coverage",
        "REASONCODE": "reasoncode", "REASONDESCRIPTION": "reasondescription",
    },
    "medications": {
        "START": "start_date", "STOP": "stop_date", "PATIENT": "patient_id", "PAYER": "payer",
        "ENCOUNTER": "encounter_id", "CODE": "medication_code", "DESCRIPTION": "medication_description",
        "BASE_COST": "base_cost", "PAYER_COVERAGE": "payer_coverage", "DISPENSES": "dispense_count",
        "TOTALCOST": "total_cost", "REASONCODE": "reason_code", "REASONDESCRIPTION": "reason_description",
    },
    "conditions": {
        "START": "start_date", "STOP": "stop_date", "PATIENT": "patient_id",
        "ENCOUNTER": "encounter_id", "CODE": "condition_code", "DESCRIPTION": "condition_description",
    },
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct(
        "patient_id string, birth_date date, ssn string, drivers_license string, "
        "passport_number string, name_prefix string, first_name string, last_name string, "
        "maiden_name string, marital_status string, race string, ethnicity string, "
        "birthplace string, address string, city string, state string, county string, "
        "fips_code string, zip_code string, latitude double, longitude double, "
        "healthcare_expenses double, healthcare_coverage double, annual_income double"
    ),
    "patient_gender": _struct("patient_id string, gender string"),
    "symptoms": _struct(
        "patient_id string, race string, ethnicity string, age_begin int, pathology string, "
        "symptom_count int, symptoms string"
    ),
    "encounters": _struct(
        "encounter_id string, start_date date, stop_date date, patient_id string, "
        "organization string, provider string, payer string, encounter_class string, "
        "encounter_code bigint, encounter_description string, base_encounter_cost double, "
        "total_claim_cost double, payer_coverage double"
    ),
    "medications": _struct(
        "start_date date, stop_date date, patient_id string, payer string, encounter_id string, "
        "medication_code bigint, medication_description string, base_cost double, "
        "payer_coverage double, dispense_count int, total_cost double, reason_code bigint, "
        "reason_description string"
    ),
    "conditions": _struct(
        "start_date date, patient_id string, encounter_id string, condition_code bigint, "
        "condition_description string"
    ),
}

# Column order of the combined (wide) table.
WIDE_COLUMNS: tuple[str, ...] = (
    "patient_id", "start_date", "stop_date", "encounter_id", "payer", "payer_coverage",
    "organization", "provider", "encounter_class", "encounter_code", "encounter_description",
    "base_encounter_cost", "total_claim_cost",
    "race", "ethnicity",
    "medication_code", "medication_description", "base_cost", "dispense_count", "total_cost",
    "reason_code", "reason_description",
    "condition_code", "condition_description",
    "gender",
    "birth_date", "ssn", "drivers_license", "passport_number", "name_prefix", "first_name",
    "last_name", "maiden_name", "marital_status", "birthplace", "address", "city", "state",
    "county", "fips_code", "zip_code", "latitude", "longitude", "healthcare_expenses",
    "healthcare_coverage", "annual_income",
    "age_begin", "pathology", "symptom_count", "symptoms",
)

# Names under which the cleaned tables are published to a database.
PUBLISHED_TABLE_NAMES: dict[str, str] = {
    "patients": "cleaned_patients_table",
    "patient_gender": "cleaned_patient_gender_table",
    "symptoms": "cleaned_symptoms_table",
    "encounters": "cleaned_encounters_table",
    "medications": "cleaned_medications_table",
    "conditions": "cleaned_conditions_table",
}
