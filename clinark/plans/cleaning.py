"""Cleaners for the six raw clinical tables.

Each cleaner maps one raw table to one cleaned table with a fixed schema
(``schemas.CLEAN_SCHEMAS``): a single projection (renames, drops, parsed
dates, lower-cased ids, fills, clamps) followed by a single completeness
filter, so Catalyst sees one narrow stage per table, pushes the NULL tests
into the Parquet reader, and a cleaner never shuffles.  Only the patient
cleaner runs a job up front, to find the exact income median it imputes.

Renames match raw column names exactly (case included); columns that are
not renamed keep their names, and a cleaned column missing from the input
is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.dates import lenient_date, utc_date
from ..functions.text import collapse_whitespace, lower_id, title_case_spaces
from ..operators.columns import clamp_expr, fill_expr, present_expr
from ..operators.quantiles import exact_lower_quantile
from ..schemas import CLEAN_SCHEMAS, RENAMES

UNKNOWN = "unknown"
NO_REASON = "No Reason Specified"
NO_REASON_CODE = -1


Steps = Mapping[str, Callable[[Column], Column]]


def _cleaned_columns(raw: DataFrame, table: str, steps: Steps) -> dict[str, Column]:
    """Each cleaned column, in order, as an expression over the raw ones."""
    renames = RENAMES[table]
    exprs = {renames.get(c, c): F.col("`" + c + "`") for c in raw.columns}
    schema = CLEAN_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in exprs]
    if missing:
        raise ValueError(f"raw {table} lacks columns for {missing}")
    return {f.name: steps[f.name](exprs[f.name]) if f.name in steps else exprs[f.name] for f in schema.fields}


def _project(raw: DataFrame, table: str, steps: Steps) -> DataFrame:
    """Rename raw columns, apply per-column steps, and keep the cleaned columns in order."""
    return raw.select([c.alias(name) for name, c in _cleaned_columns(raw, table, steps).items()])


def _clean(raw: DataFrame, table: str, steps: Steps, required: Sequence[str] | None = None) -> DataFrame:
    """The cleaned columns of the rows where no required one (all if None) is NULL or NaN."""
    fields = [f for f in CLEAN_SCHEMAS[table].fields if required is None or f.name in required]
    # A missing date stays missing; asking for the raw one lets the reader skip such rows.
    dated = {f.name for f in fields if steps.get(f.name) is lenient_date}
    for c in raw.columns:
        if RENAMES[table].get(c, c) in dated:
            raw = raw.where(F.col("`" + c + "`").isNotNull())
    return _project(raw, table, steps).where(present_expr(fields))


def _types(table: str) -> dict:
    return {f.name: f.dataType for f in CLEAN_SCHEMAS[table].fields}


def income_median(raw_patients: DataFrame) -> object | None:
    """Exact lower median of raw INCOME over all rows (negatives included)."""
    return exact_lower_quantile(raw_patients, "INCOME", 0.5).value


def _patient_steps(median: object | None) -> Steps:
    t = _types("patients")
    steps: dict[str, Callable[[Column], Column]] = {
        c: (lambda col, c=c: fill_expr(col, UNKNOWN, t[c]))
        for c in ("drivers_license", "passport_number", "maiden_name", "marital_status",
                  "name_prefix")}
    steps["birth_date"] = lenient_date
    steps["annual_income"] = lambda col: F.when(col < 0, F.lit(median).cast("double")).otherwise(
        col.cast("double"))
    return steps


def _medication_steps() -> Steps:
    t = _types("medications")
    steps: dict[str, Callable[[Column], Column]] = {
        "patient_id": lower_id, "encounter_id": lower_id,
        "start_date": lenient_date, "stop_date": lenient_date,
        "reason_code": lambda col: fill_expr(col, NO_REASON_CODE, t["reason_code"]),
        "reason_description": lambda col: fill_expr(col, NO_REASON, t["reason_description"]),
    }
    for c in ("base_cost", "payer_coverage", "dispense_count", "total_cost"):
        steps[c] = lambda col, c=c: clamp_expr(col, t[c])
    return steps


def _symptom_steps() -> Steps:
    t = _types("symptoms")
    return {"symptom_count": lambda col: clamp_expr(col, t["symptom_count"])}


def _condition_steps() -> Steps:
    return {"patient_id": lower_id, "encounter_id": lower_id, "start_date": lenient_date,
            "condition_description": lambda col: collapse_whitespace(title_case_spaces(col))}


def _encounter_steps() -> Steps:
    t = _types("encounters")
    steps: dict[str, Callable[[Column], Column]] = {
        "start_date": utc_date, "stop_date": utc_date,
        "encounter_id": lower_id, "patient_id": lower_id}
    for c in ("base_encounter_cost", "total_claim_cost", "payer_coverage"):
        steps[c] = lambda col, c=c: clamp_expr(col, t[c])
    return steps


def clean_patients(raw: DataFrame, median: object | None = None,
                   compute_median: bool = True, required: Sequence[str] | None = None) -> DataFrame:
    """Rename, drop sparse columns, fill unknowns, parse birth dates, impute incomes.

    GENDER, SUFFIX and DEATHDATE are dropped.  Negative incomes become the
    exact lower median of all raw incomes (taken before any row is dropped;
    it may itself be negative), as a double.  Rows with any NULL or NaN
    left are dropped.  Pass ``median`` to reuse a known value.
    """
    if median is None and compute_median:
        median = income_median(raw)
    return _clean(raw, "patients", _patient_steps(median), required)


def clean_medications(raw: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Lower-case ids, parse dates, fill missing reasons, clamp negatives, drop incomplete rows.

    Every row with a NULL or NaN left is dropped, so ongoing prescriptions
    (no stop date) and unparseable start dates do not survive, unless
    ``required`` names the columns that must not be missing.
    """
    return _clean(raw, "medications", _medication_steps(), required)


def clean_symptoms(raw: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop gender and end age, clamp negative symptom counts, drop incomplete rows.

    The dropped columns never enter the completeness check, so a NULL end
    age never removes a row.  Ids keep their case and the packed symptom
    text is unchanged.
    """
    return _clean(raw, "symptoms", _symptom_steps(), required)


def clean_conditions(raw: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop the stop date, lower-case ids, normalise descriptions, parse the start date.

    Descriptions are lower-cased, stripped of U+0020 at both ends, capitalised
    after each U+0020, and then each white-space run becomes one space.
    Rows with any NULL left are dropped.
    """
    return _clean(raw, "conditions", _condition_steps(), required)


#: What an encounter can't do without.
ENCOUNTER_IDS = ("encounter_id", "patient_id")


def clean_encounters(raw: DataFrame, required: Sequence[str] | None = ENCOUNTER_IDS) -> DataFrame:
    """Drop reasons, take UTC dates, lower-case ids, clamp negative costs.

    Only rows without an encounter or patient id are dropped; open visits
    (no stop) and NULL or NaN costs stay.
    """
    return _clean(raw, "encounters", _encounter_steps(), required)


def clean_patient_gender(raw: DataFrame, required: Sequence[str] | None = ()) -> DataFrame:
    """Rename only: ids keep their case, NULL genders and repeated rows stay."""
    return _clean(raw, "patient_gender", {}, required)


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "patients": clean_patients,
    "patient_gender": clean_patient_gender,
    "symptoms": clean_symptoms,
    "encounters": clean_encounters,
    "medications": clean_medications,
    "conditions": clean_conditions,
}


#: Ids without which a row can't be placed; passed as ``required``, they keep ongoing prescriptions and partial records.
REQUIRED_IDS = {
    "patients": ("patient_id",),
    "patient_gender": (),
    "symptoms": ("patient_id",),
    "encounters": ENCOUNTER_IDS,
    "medications": ENCOUNTER_IDS,
    "conditions": ("patient_id",),
}


def clean_all(raw: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Clean every raw table present in ``raw``.

    ``required`` names, for each table, the columns without which a row is
    dropped; by default each cleaner's own rule holds.
    """
    return {name: CLEANERS[name](df) if required is None else CLEANERS[name](df, required=required[name])
            for name, df in raw.items()}


#: Tables whose cleaners drop rows, and the columns that they check.
CHECKED_COLUMNS = {name: ENCOUNTER_IDS if name == "encounters" else tuple(CLEAN_SCHEMAS[name].names)
                   for name in ("patients", "symptoms", "encounters", "medications", "conditions")}


def missing_columns(raw: DataFrame, table: str) -> Column:
    """For each raw row, the checked columns that are NULL or NaN once cleaned: the cleaner drops rows that have any.

    A negative income counts as present, since a median to replace it exists
    wherever there is one.
    """
    steps = {"patients": lambda: _patient_steps(0.0), "symptoms": _symptom_steps, "encounters": _encounter_steps,
             "medications": _medication_steps, "conditions": _condition_steps}[table]()
    columns, types = _cleaned_columns(raw, table, steps), _types(table)
    gone = {c: columns[c].isNull() | F.isnan(columns[c]) if isinstance(types[c], DoubleType) else columns[c].isNull()
            for c in CHECKED_COLUMNS[table]}
    return F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in gone.items()]))
