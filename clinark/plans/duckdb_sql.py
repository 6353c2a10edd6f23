"""DuckDB SQL stating what each job returns, over the raw tables as views.

These are independent restatements of the jobs, written without Spark, and
the tests compare every Spark plan with them.  Each constant is a complete
query over views named ``patients``, ``patient_gender``, ``symptoms``,
``encounters``, ``medications`` and ``conditions``.
"""

from __future__ import annotations


def _lenient_date(col: str) -> str:
    """A date from a leading y[-m[-d]] part, followed by nothing, 'T...' or ' ...'."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = "^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([T ].*)?$"
    y = f"regexp_extract({trimmed}, '{pattern}', 1)"
    m = f"regexp_extract({trimmed}, '{pattern}', 3)"
    d = f"regexp_extract({trimmed}, '{pattern}', 5)"
    return (f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN "
            f"try_cast(printf('%s-%02d-%02d', {y}, "
            f"CAST(CASE WHEN {m} = '' THEN '1' ELSE {m} END AS INTEGER), "
            f"CAST(CASE WHEN {d} = '' THEN '1' ELSE {d} END AS INTEGER)) AS DATE) END")


def _is_nan(col: str) -> str:
    """NaN test that does not rely on isnan(), which DuckDB can fold away from Parquet statistics."""
    return f"(CAST({col} AS VARCHAR) ILIKE '%nan')"


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def _clamp(col: str, zero: str = "0") -> str:
    return f"CASE WHEN {col} < 0 THEN {zero} ELSE {col} END"


def _score(col: str, i: int) -> str:
    field = f"string_split(string_split({col}, ';')[{i}], ':')[2]"
    trimmed = f"regexp_replace({field}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"
    return f"try_cast(regexp_replace({trimmed}, '\\..*$', '') AS INTEGER)"


def _flag(col: str) -> str:
    return " AND ".join(f"({_score(col, i)} >= 30)" for i in range(1, 5))


CLEAN_PATIENTS_SQL = f"""
SELECT * FROM (
  SELECT PATIENT_ID AS patient_id, {_lenient_date('BIRTHDATE')} AS birth_date, SSN AS ssn,
    coalesce(DRIVERS, 'unknown') AS drivers_license, coalesce(PASSPORT, 'unknown') AS passport_number,
    coalesce(PREFIX, 'unknown') AS name_prefix, FIRST AS first_name, LAST AS last_name,
    coalesce(MAIDEN, 'unknown') AS maiden_name, coalesce(MARITAL, 'unknown') AS marital_status,
    RACE AS race, ETHNICITY AS ethnicity, BIRTHPLACE AS birthplace, ADDRESS AS address, CITY AS city,
    STATE AS state, COUNTY AS county, FIPS AS fips_code, ZIP AS zip_code, LAT AS latitude,
    LON AS longitude, HEALTHCARE_EXPENSES AS healthcare_expenses,
    HEALTHCARE_COVERAGE AS healthcare_coverage,
    CAST(CASE WHEN INCOME < 0 THEN (
        SELECT v FROM (SELECT INCOME AS v, row_number() OVER (ORDER BY INCOME) AS rn,
                              count(*) OVER () AS n
                       FROM patients WHERE INCOME IS NOT NULL) WHERE rn = (n + 1) // 2)
      ELSE INCOME END AS DOUBLE) AS annual_income
  FROM patients)
WHERE COLUMNS(*) IS NOT NULL
  AND NOT {_is_nan('latitude')} AND NOT {_is_nan('longitude')} AND NOT {_is_nan('healthcare_expenses')}
  AND NOT {_is_nan('healthcare_coverage')} AND NOT {_is_nan('annual_income')}
"""

_MEDICATION_ROWS = f"""(
  SELECT {_lenient_date('START')} AS start_date, {_lenient_date('STOP')} AS stop_date,
    lower(PATIENT) AS patient_id, PAYER AS payer, lower(ENCOUNTER) AS encounter_id,
    CODE AS medication_code, DESCRIPTION AS medication_description,
    {_clamp('BASE_COST', '0.0::DOUBLE')} AS base_cost,
    {_clamp('PAYER_COVERAGE', '0.0::DOUBLE')} AS payer_coverage,
    {_clamp('DISPENSES')} AS dispense_count, {_clamp('TOTALCOST', '0.0::DOUBLE')} AS total_cost,
    coalesce(REASONCODE, -1) AS reason_code,
    coalesce(REASONDESCRIPTION, 'No Reason Specified') AS reason_description
  FROM medications)"""

CLEAN_MEDICATIONS_SQL = f"""
SELECT * FROM {_MEDICATION_ROWS}
WHERE COLUMNS(*) IS NOT NULL
  AND NOT {_is_nan('base_cost')} AND NOT {_is_nan('payer_coverage')} AND NOT {_is_nan('total_cost')}
"""

#: Ongoing prescriptions and incomplete ones stay.
PLACED_MEDICATIONS_SQL = f"""
SELECT * FROM {_MEDICATION_ROWS}
WHERE patient_id IS NOT NULL AND start_date IS NOT NULL
"""

CLEAN_SYMPTOMS_SQL = f"""
SELECT * FROM (
  SELECT PATIENT AS patient_id, RACE AS race, ETHNICITY AS ethnicity, AGE_BEGIN AS age_begin,
    PATHOLOGY AS pathology, {_clamp('NUM_SYMPTOMS')} AS symptom_count, SYMPTOMS AS symptoms
  FROM symptoms)
WHERE COLUMNS(*) IS NOT NULL
"""

_TITLE_CASE = ("array_to_string(list_transform(string_split(trim(lower(DESCRIPTION), ' '), ' '), "
               "lambda w: upper(w[1]) || w[2:]), ' ')")

CLEAN_CONDITIONS_SQL = f"""
SELECT * FROM (
  SELECT {_lenient_date('START')} AS start_date, lower(PATIENT) AS patient_id,
    lower(ENCOUNTER) AS encounter_id, CODE AS condition_code,
    regexp_replace({_TITLE_CASE}, '[ \\t\\n\\v\\f\\r]+', ' ', 'g') AS condition_description
  FROM conditions)
WHERE COLUMNS(*) IS NOT NULL
"""

CLEAN_ENCOUNTERS_SQL = f"""
SELECT lower(Id) AS encounter_id, {_utc_date('START')} AS start_date,
  {_utc_date('STOP')} AS stop_date, lower(PATIENT) AS patient_id, ORGANIZATION AS organization,
  PROVIDER AS provider, PAYER AS payer, ENCOUNTERCLASS AS encounter_class,
  CODE AS encounter_code, DESCRIPTION AS encounter_description,
  {_clamp('BASE_ENCOUNTER_COST', '0.0::DOUBLE')} AS base_encounter_cost,
  {_clamp('TOTAL_CLAIM_COST', '0.0::DOUBLE')} AS total_claim_cost,
  {_clamp('PAYER_COVERAGE', '0.0::DOUBLE')} AS payer_coverage
FROM encounters
WHERE Id IS NOT NULL AND PATIENT IS NOT NULL
"""

CLEAN_PATIENT_GENDER_SQL = "SELECT Id AS patient_id, GENDER AS gender FROM patient_gender"

CLEANED_TABLES_CTE = f"""
clean_patients AS ({CLEAN_PATIENTS_SQL}),
clean_patient_gender AS ({CLEAN_PATIENT_GENDER_SQL}),
clean_symptoms AS ({CLEAN_SYMPTOMS_SQL}),
clean_encounters AS ({CLEAN_ENCOUNTERS_SQL}),
clean_medications AS ({CLEAN_MEDICATIONS_SQL}),
clean_conditions AS ({CLEAN_CONDITIONS_SQL})
"""

_WIDE_JOINS = """
step_a AS (
  SELECT coalesce(m.patient_id, c.patient_id) AS patient_id,
         coalesce(m.encounter_id, c.encounter_id) AS encounter_id,
         coalesce(m.start_date, c.start_date) AS start_date,
         m.stop_date, m.payer, m.medication_code, m.medication_description, m.base_cost,
         m.payer_coverage, m.dispense_count, m.total_cost, m.reason_code, m.reason_description,
         c.condition_code, c.condition_description
  FROM clean_medications m FULL OUTER JOIN clean_conditions c
    ON m.patient_id = c.patient_id AND m.encounter_id = c.encounter_id
   AND m.start_date = c.start_date),
step_b AS (
  SELECT coalesce(a.patient_id, g.patient_id) AS patient_id, a.* EXCLUDE (patient_id), g.gender
  FROM step_a a FULL OUTER JOIN clean_patient_gender g ON a.patient_id = g.patient_id),
step_c AS (
  SELECT coalesce(b.patient_id, p.patient_id) AS patient_id, b.* EXCLUDE (patient_id),
         p.* EXCLUDE (patient_id)
  FROM step_b b FULL OUTER JOIN clean_patients p ON b.patient_id = p.patient_id),
step_d AS (
  SELECT coalesce(c.patient_id, s.patient_id) AS patient_id, coalesce(c.race, s.race) AS race,
         coalesce(c.ethnicity, s.ethnicity) AS ethnicity,
         c.* EXCLUDE (patient_id, race, ethnicity), s.* EXCLUDE (patient_id, race, ethnicity)
  FROM step_c c FULL OUTER JOIN clean_symptoms s
    ON c.patient_id = s.patient_id AND c.race = s.race AND c.ethnicity = s.ethnicity),
wide AS (
  SELECT coalesce(e.patient_id, d.patient_id) AS patient_id,
         coalesce(e.start_date, d.start_date) AS start_date,
         coalesce(e.stop_date, d.stop_date) AS stop_date,
         coalesce(e.encounter_id, d.encounter_id) AS encounter_id,
         coalesce(e.payer, d.payer) AS payer,
         coalesce(e.payer_coverage, d.payer_coverage) AS payer_coverage,
         e.organization, e.provider, e.encounter_class, e.encounter_code, e.encounter_description,
         e.base_encounter_cost, e.total_claim_cost, d.race, d.ethnicity,
         d.medication_code, d.medication_description, d.base_cost, d.dispense_count, d.total_cost,
         d.reason_code, d.reason_description, d.condition_code, d.condition_description, d.gender,
         d.birth_date, d.ssn, d.drivers_license, d.passport_number, d.name_prefix, d.first_name,
         d.last_name, d.maiden_name, d.marital_status, d.birthplace, d.address, d.city, d.state,
         d.county, d.fips_code, d.zip_code, d.latitude, d.longitude, d.healthcare_expenses,
         d.healthcare_coverage, d.annual_income, d.age_begin, d.pathology, d.symptom_count,
         d.symptoms
  FROM clean_encounters e FULL OUTER JOIN step_d d
    ON e.patient_id = d.patient_id AND e.start_date = d.start_date AND e.stop_date = d.stop_date
   AND e.encounter_id = d.encounter_id AND e.payer = d.payer
   AND e.payer_coverage = d.payer_coverage)
"""

WIDE_TABLE_CTE = CLEANED_TABLES_CTE + "," + _WIDE_JOINS


def _with_cleaned(body: str) -> str:
    return f"WITH {CLEANED_TABLES_CTE}\n{body}"


def _with_wide(body: str) -> str:
    return f"WITH {WIDE_TABLE_CTE}\n{body}"


COMBINE_TABLES_SQL = _with_wide("SELECT * FROM wide")

JOIN_MEDICATIONS_CONDITIONS_SQL = _with_wide("SELECT * FROM step_a")

UNION_BY_NAME_SQL = _with_cleaned("""
SELECT * FROM clean_medications
UNION ALL BY NAME
SELECT * FROM clean_conditions""")

JOIN_MEDICATIONS_ENCOUNTERS_SQL = _with_cleaned("""
SELECT m.patient_id, m.encounter_id, m.start_date AS start_date_x, m.stop_date AS stop_date_x,
       m.payer AS payer_x, m.medication_code, m.medication_description, m.base_cost,
       m.payer_coverage AS payer_coverage_x, m.dispense_count, m.total_cost, m.reason_code,
       m.reason_description, e.start_date AS start_date_y, e.stop_date AS stop_date_y,
       e.organization, e.provider, e.payer AS payer_y, e.encounter_class, e.encounter_code,
       e.encounter_description, e.base_encounter_cost, e.total_claim_cost,
       e.payer_coverage AS payer_coverage_y
FROM clean_medications m LEFT JOIN clean_encounters e
  ON m.patient_id IS NOT DISTINCT FROM e.patient_id
 AND m.encounter_id IS NOT DISTINCT FROM e.encounter_id""")

FIRST_ROWS_SQL = _with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY start_date, encounter_id) AS INTEGER) AS rank, *
FROM clean_encounters
ORDER BY start_date, encounter_id
LIMIT 20""")

ROW_INDEX_SQL = _with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY start_date, stop_date, patient_id, payer, encounter_id,
         medication_code, medication_description, base_cost, payer_coverage, dispense_count,
         total_cost, reason_code, reason_description) - 1 AS BIGINT) AS row_index, *
FROM clean_medications""")

SYMPTOM_SCORES_SQL = _with_cleaned(f"""
SELECT patient_id, symptoms, {_score('symptoms', 1)} AS rash, {_score('symptoms', 2)} AS joint_pain,
       {_score('symptoms', 3)} AS fatigue, {_score('symptoms', 4)} AS fever,
       {_flag('symptoms')} AS all_at_least_30
FROM clean_symptoms""")

DISTINCT_PATIENTS_SQL = _with_wide(
    "SELECT CAST(count(*) AS BIGINT) AS distinct_patients FROM (SELECT DISTINCT patient_id FROM wide)")

MEDICATIONS_OVER_TIME_SQL = _with_wide("""
SELECT start_date, CAST(count(DISTINCT medication_code) AS BIGINT) AS distinct_medications
FROM wide WHERE start_date IS NOT NULL AND medication_code IS NOT NULL
GROUP BY start_date ORDER BY start_date""")

_SHARE = """
SELECT race, gender, {count},
       race || ' - ' || gender AS label,
       CAST({count} AS DOUBLE) * 100.0::DOUBLE / CAST(sum({count}) OVER () AS DOUBLE) AS percent,
       CASE WHEN CAST({count} AS DOUBLE) * 100.0::DOUBLE / CAST(sum({count}) OVER () AS DOUBLE) > 1
            THEN printf('%.1f%%', round_even(CAST({count} AS DOUBLE) * 100.0::DOUBLE
                                             / CAST(sum({count}) OVER () AS DOUBLE), 1))
            ELSE CAST({count} AS VARCHAR) END AS share
FROM counts"""

def _share_sql(count: str, counts_query: str) -> str:
    return (f"WITH {WIDE_TABLE_CTE}, counts AS ({counts_query})\n"
            + _SHARE.format(count=count).replace(
                "sum(" + count + ") OVER ()",
                "nullif(sum(" + count + ") OVER (), 0)"))


RACE_GENDER_SHARE_ROWS_SQL = _share_sql("row_count", """
  SELECT race, gender, CAST(count(*) AS BIGINT) AS row_count FROM wide
  WHERE start_date IS NOT NULL AND medication_code IS NOT NULL GROUP BY race, gender""")

RACE_GENDER_SHARE_PATIENTS_SQL = _share_sql("patient_count", """
  SELECT race, gender, CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count FROM wide
  GROUP BY race, gender""")

_RATE = """
SELECT passing, total, percent, printf('%.2f%%', round_even(percent, 2)) AS percent_text FROM (
  SELECT passing, total,
         CASE WHEN total = 0 THEN NULL
              ELSE CAST(passing AS DOUBLE) * 100.0::DOUBLE / CAST(total AS DOUBLE) END AS percent
  FROM ({counts}))"""

SYMPTOM_THRESHOLD_RATE_ROWS_SQL = _with_wide(_RATE.format(counts=f"""
  SELECT CAST(count(*) FILTER (WHERE {_flag('symptoms')}) AS BIGINT) AS passing,
         CAST(count(*) AS BIGINT) AS total
  FROM wide WHERE start_date IS NOT NULL AND medication_code IS NOT NULL"""))

SYMPTOM_THRESHOLD_RATE_PATIENTS_SQL = _with_wide(_RATE.format(counts=f"""
  SELECT CAST(count(*) FILTER (WHERE passes) AS BIGINT) AS passing,
         CAST(count(*) AS BIGINT) AS total
  FROM (SELECT patient_id, coalesce(bool_or({_flag('symptoms')}), false) AS passes
        FROM wide GROUP BY patient_id)"""))

_WIDE_COLUMN_LIST = (
    "patient_id start_date stop_date encounter_id payer payer_coverage organization provider "
    "encounter_class encounter_code encounter_description base_encounter_cost total_claim_cost "
    "race ethnicity medication_code medication_description base_cost dispense_count total_cost "
    "reason_code reason_description condition_code condition_description gender birth_date ssn "
    "drivers_license passport_number name_prefix first_name last_name maiden_name marital_status "
    "birthplace address city state county fips_code zip_code latitude longitude "
    "healthcare_expenses healthcare_coverage annual_income age_begin pathology symptom_count "
    "symptoms").split()

WIDE_NULL_COUNTS_SQL = _with_wide("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM wide" for c in _WIDE_COLUMN_LIST))

_DISTINCT_VALUE_COLUMNS = ["medication_description", "medication_code", "symptoms",
                           "symptom_count", "ethnicity"]

DISTINCT_VALUES_SQL = _with_wide("\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM wide"
    for c in _DISTINCT_VALUE_COLUMNS))

EXACT_MEDIAN_INCOME_SQL = """
SELECT CAST((SELECT v FROM (SELECT INCOME AS v, row_number() OVER (ORDER BY INCOME) AS rn,
                                   count(*) OVER () AS n
                            FROM patients WHERE INCOME IS NOT NULL) WHERE rn = (n + 1) // 2)
            AS DOUBLE) AS median_income,
       CAST(count(INCOME) AS BIGINT) AS value_count,
       CAST(count(*) FILTER (WHERE INCOME < 0) AS BIGINT) AS negative_count
FROM patients"""

_RAW_COLUMNS = {
    "patients": ("PATIENT_ID BIRTHDATE DEATHDATE SSN DRIVERS PASSPORT PREFIX FIRST LAST SUFFIX "
                 "MAIDEN MARITAL RACE ETHNICITY GENDER BIRTHPLACE ADDRESS CITY STATE COUNTY FIPS "
                 "ZIP LAT LON HEALTHCARE_EXPENSES HEALTHCARE_COVERAGE INCOME").split(),
    "patient_gender": ["Id", "GENDER"],
    "symptoms": ("PATIENT GENDER RACE ETHNICITY AGE_BEGIN AGE_END PATHOLOGY NUM_SYMPTOMS "
                 "SYMPTOMS").split(),
    "encounters": ("Id START STOP PATIENT ORGANIZATION PROVIDER PAYER ENCOUNTERCLASS CODE "
                   "DESCRIPTION BASE_ENCOUNTER_COST TOTAL_CLAIM_COST PAYER_COVERAGE REASONCODE "
                   "REASONDESCRIPTION").split(),
    "medications": ("START STOP PATIENT PAYER ENCOUNTER CODE DESCRIPTION BASE_COST PAYER_COVERAGE "
                    "DISPENSES TOTALCOST REASONCODE REASONDESCRIPTION").split(),
    "conditions": "START STOP PATIENT ENCOUNTER CODE DESCRIPTION".split(),
}

_FLOAT_COLUMNS = {"LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "BASE_ENCOUNTER_COST",
                  "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "BASE_COST", "TOTALCOST"}

RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE {_is_nan(c)}) AS BIGINT)" if c in _FLOAT_COLUMNS
       else "CAST(0 AS BIGINT)")
    + f" AS nan_count, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols)

DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)"
    f" AS duplicate_rows" for t in _RAW_COLUMNS)

_NATURAL_KEYS = {
    "patients": ["PATIENT_ID"], "patient_gender": ["Id"], "symptoms": ["PATIENT"],
    "encounters": ["Id"], "medications": ["PATIENT", "ENCOUNTER", "CODE", "START"],
    "conditions": ["PATIENT", "ENCOUNTER", "CODE"],
}

DUPLICATE_KEY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS duplicate_keys, "
    f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_key_values "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(k)})"
    for t, k in _NATURAL_KEYS.items())

DUPLICATE_KEY_ROWS_SQL = """
SELECT e.*, CAST(c.n AS BIGINT) AS occurrences
FROM encounters e JOIN (SELECT Id, count(*) AS n FROM encounters GROUP BY Id HAVING count(*) > 1) c
  ON e.Id = c.Id"""

_NEGATIVE_COLUMNS = {
    "patients": ["INCOME"], "symptoms": ["NUM_SYMPTOMS"],
    "encounters": ["BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"],
    "medications": ["BASE_COST", "PAYER_COVERAGE", "DISPENSES", "TOTALCOST"],
}

NEGATIVE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS negative_count, "
    + (f"CAST(min({c}) FILTER (WHERE NOT {_is_nan(c)}) AS DOUBLE)" if c in _FLOAT_COLUMNS
       else f"CAST(min({c}) AS DOUBLE)")
    + f" AS min_value FROM {t}"
    for t, cols in _NEGATIVE_COLUMNS.items() for c in cols)

PARQUET_SCAN_SQL = "SELECT * FROM encounters"

_WIDE_TYPES = {
    "start_date": "date", "stop_date": "date", "birth_date": "date", "payer_coverage": "double",
    "base_encounter_cost": "double", "total_claim_cost": "double", "base_cost": "double",
    "total_cost": "double", "latitude": "double", "longitude": "double",
    "healthcare_expenses": "double", "healthcare_coverage": "double", "annual_income": "double",
    "encounter_code": "bigint", "medication_code": "bigint", "reason_code": "bigint",
    "condition_code": "bigint", "dispense_count": "int", "age_begin": "int", "symptom_count": "int",
}

TABLE_PROFILE_SQL = _with_wide("\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'{_WIDE_TYPES.get(c, 'string')}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null_count "
    f"FROM wide" for i, c in enumerate(_WIDE_COLUMN_LIST)))

JOIN_OUTCOME_COUNTS_SQL = _with_wide("""
, a AS (
  SELECT m.k IS NOT NULL AS l, c.k IS NOT NULL AS r
  FROM (SELECT *, 1 AS k FROM clean_medications) m
  FULL OUTER JOIN (SELECT *, 1 AS k FROM clean_conditions) c
    ON m.patient_id = c.patient_id AND m.encounter_id = c.encounter_id
   AND m.start_date = c.start_date),
b AS (
  SELECT x.k IS NOT NULL AS l, g.k IS NOT NULL AS r
  FROM (SELECT *, 1 AS k FROM step_a) x FULL OUTER JOIN (SELECT *, 1 AS k FROM clean_patient_gender) g
    ON x.patient_id = g.patient_id),
c AS (
  SELECT x.k IS NOT NULL AS l, p.k IS NOT NULL AS r
  FROM (SELECT *, 1 AS k FROM step_b) x
  FULL OUTER JOIN (SELECT *, 1 AS k FROM clean_patients) p
    ON x.patient_id = p.patient_id),
d AS (
  SELECT x.k IS NOT NULL AS l, s.k IS NOT NULL AS r
  FROM (SELECT *, 1 AS k FROM step_c) x
  FULL OUTER JOIN (SELECT *, 1 AS k FROM clean_symptoms) s
    ON x.patient_id = s.patient_id AND x.race = s.race AND x.ethnicity = s.ethnicity),
f AS (
  SELECT e.k IS NOT NULL AS l, x.k IS NOT NULL AS r
  FROM (SELECT *, 1 AS k FROM clean_encounters) e
  FULL OUTER JOIN (SELECT *, 1 AS k FROM step_d) x
    ON e.patient_id = x.patient_id AND e.start_date = x.start_date AND e.stop_date = x.stop_date
   AND e.encounter_id = x.encounter_id AND e.payer = x.payer
   AND e.payer_coverage = x.payer_coverage)
""".lstrip() + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS join_name, CAST(count(*) AS BIGINT) AS output_rows, "
    f"CAST(count(*) FILTER (WHERE l AND r) AS BIGINT) AS matched, "
    f"CAST(count(*) FILTER (WHERE l AND NOT r) AS BIGINT) AS left_only, "
    f"CAST(count(*) FILTER (WHERE r AND NOT l) AS BIGINT) AS right_only FROM {t}"
    for name, t in [("medications_conditions", "a"), ("gender", "b"), ("patients", "c"),
                    ("symptoms", "d"), ("encounters", "f")]))

# Sinks read back equal their inputs.
CSV_SINK_SQL = CLEAN_PATIENTS_SQL

PARQUET_SINK_SQL = COMBINE_TABLES_SQL

CLEANED_DUPLICATE_ROW_COUNT_SQL = f"WITH {CLEANED_TABLES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM clean_{t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM clean_{t}) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM clean_{t})) AS BIGINT) AS duplicate_rows"
    for t in _RAW_COLUMNS)

MEDICATIONS_CONDITIONS_DUPLICATE_ROWS_SQL = _with_wide("""
SELECT CAST((SELECT count(*) FROM step_a) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM step_a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM step_a))
            AS BIGINT) AS duplicate_rows""")
