"""DuckDB SQL stating what the jobs on patient histories return, over the raw tables as views."""

from __future__ import annotations

from .duckdb_sql import CLEAN_ENCOUNTERS_SQL, PLACED_MEDICATIONS_SQL

_TABLES = f"WITH m AS ({PLACED_MEDICATIONS_SQL}), v AS ({CLEAN_ENCOUNTERS_SQL})"

PRESCRIPTIONS_DURING_STAY_SQL = f"""{_TABLES}
SELECT m.patient_id, m.encounter_id, m.start_date, m.medication_code, m.total_cost, v.encounter_id AS visit_id,
  v.start_date AS visit_start, v.stop_date AS visit_stop, v.encounter_class
FROM m LEFT JOIN v ON m.patient_id = v.patient_id
  AND m.start_date BETWEEN v.start_date AND coalesce(v.stop_date, v.start_date)"""

LATEST_VISIT_AT_PRESCRIPTION_SQL = f"""{_TABLES},
days AS (SELECT patient_id, start_date AS visit_date, min(encounter_id) AS visit_id FROM v GROUP BY ALL),
visits AS (
  SELECT d.*, min(v.encounter_class) AS encounter_class
  FROM days d JOIN v ON v.patient_id = d.patient_id AND v.start_date = d.visit_date AND v.encounter_id = d.visit_id GROUP BY ALL)
SELECT m.patient_id, m.encounter_id, m.start_date, m.medication_code, visit_id, visit_date, encounter_class,
  CAST(m.start_date - visit_date AS INTEGER) AS days_since_visit
FROM m ASOF LEFT JOIN visits ON m.patient_id = visits.patient_id AND m.start_date >= visits.visit_date"""

TREATMENT_PERIODS_SQL = f"""{_TABLES},
p AS (
  SELECT patient_id, medication_code, start_date, coalesce(stop_date, DATE '9999-12-31') AS stop_date
  FROM (SELECT DISTINCT * FROM m) WHERE stop_date IS NULL OR stop_date >= start_date),
-- A period starts on the start days that no other prescription reaches from before.
heads AS (
  SELECT DISTINCT patient_id, medication_code, start_date FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.patient_id = p.patient_id AND q.medication_code = p.medication_code
                    AND q.start_date < p.start_date AND q.stop_date >= p.start_date - 1))
SELECT p.patient_id, p.medication_code, h.start_date AS period_start,
  nullif(max(p.stop_date), DATE '9999-12-31') AS period_end, count(*) AS prescriptions
FROM p ASOF JOIN heads h ON p.patient_id = h.patient_id AND p.medication_code = h.medication_code AND p.start_date >= h.start_date
GROUP BY ALL"""

READMISSIONS_SQL = f"""{_TABLES},
a AS (SELECT DISTINCT * FROM v WHERE encounter_class = 'inpatient'),
s AS (
  SELECT organization, EXISTS (SELECT 1 FROM a b WHERE b.patient_id = a.patient_id
    AND b.start_date BETWEEN a.stop_date + 1 AND a.stop_date + 30) AS back
  FROM a WHERE stop_date >= start_date)
SELECT organization, count(*) AS stays, count(*) FILTER (back) AS readmitted, 100 * readmitted / stays AS percent
FROM s GROUP BY organization"""

CONDITION_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT lower(PATIENT) AS patient_id, CODE AS code FROM conditions),
s AS (SELECT code, count(*) AS n FROM c GROUP BY code),
p AS (
  SELECT a.code AS condition_a, b.code AS condition_b, count(*) AS patients
  FROM c a JOIN c b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY ALL)
SELECT condition_a, condition_b, patients, x.n AS patients_a, y.n AS patients_b,
  patients * (SELECT count(DISTINCT patient_id) FROM c) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN s x ON x.code = condition_a JOIN s y ON y.code = condition_b"""
