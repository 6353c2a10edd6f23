"""The wide table: five full outer joins of the six cleaned tables.

Join semantics (each key appears once, holding whichever side is present;
NULL keys never match; NaN matches NaN; text compares exactly):

1. medications with conditions on (patient_id, encounter_id, start_date)
2. that with gender on patient_id
3. that with patients on patient_id
4. that with symptoms on (patient_id, race, ethnicity)
5. encounters with that on (patient_id, start_date, stop_date, encounter_id,
   payer, payer_coverage)

Physical plan choices, which give exactly the same rows:

* Only prescription rows carry all six keys of step 5, so encounters are
  joined to prescriptions and conditions before the patients' many columns
  are there, and the rows of visits are shuffled by patient_id once, while
  still narrow.
* Conditions and encounters meet prescriptions by the keys of a visit, and
  gender, patients and symptoms meet by patient_id.  Further keys are only
  compared, so joins that follow each other need no new shuffle.
* Rows with a NULL key stay out of the joins.  A table's other rows are then
  the same for its join and its anti join, and are shuffled once for both.
* Identifiers are packed into bytes until the joins are done.
* One patient, or even one visit, can own a large share of all
  prescriptions.  Spark's adaptive execution splits a skewed partition of
  a left outer join but not of a full outer join, and a left outer join
  never holds all left rows of a key in memory.  So every join of visits
  runs as a left outer join with the large side on the left, plus an anti
  join for the unmatched right rows.  The anti joins probe key sets taken
  straight from the cleaned inputs, never from the large intermediate join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import pack_id, unpack_id
from ..operators.joins import full_outer_join, full_outer_join_split, split_by_keys
from ..schemas import WIDE_COLUMNS

MEDICATION_CONDITION_KEYS = ["patient_id", "encounter_id", "start_date"]
PATIENT_KEYS = ["patient_id"]
SYMPTOM_KEYS = ["patient_id", "race", "ethnicity"]
ENCOUNTER_KEYS = ["patient_id", "start_date", "stop_date", "encounter_id", "payer", "payer_coverage"]
IDS = ["patient_id", "encounter_id", "payer", "organization", "provider"]


def _stacked(*parts: DataFrame) -> DataFrame:
    """All rows, with NULL in columns that a part lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _same(keys: list[str], shuffled_by: list[str]) -> Column:
    """Whether a row has the other side's (renamed) keys.

    Keys outside ``shuffled_by`` are compared as a range of one value: Spark
    would also shuffle by them if they were tested with ``=``.
    """
    compared = [F.col(f"__{k}").between(F.col(k), F.col(k)) for k in keys if k not in shuffled_by]
    return reduce(Column.__and__, [*[F.col(f"__{k}") == F.col(k) for k in shuffled_by], *compared])


def _left_join(left: DataFrame, right: DataFrame, keys: list[str], shuffled_by: list[str]) -> DataFrame:
    """Left outer join on all keys for which both sides are shuffled by some of them only."""
    joined = left.withColumnsRenamed({k: f"__{k}" for k in keys}).join(right, _same(keys, shuffled_by), "left")
    return joined.drop(*keys).withColumnsRenamed({f"__{k}": k for k in keys})


def _unmatched(right: DataFrame, left: DataFrame, keys: list[str], shuffled_by: list[str]) -> DataFrame:
    """The right rows of :func:`_left_join` that no left row matches."""
    probe = left.select(*[F.col(k).alias(f"__{k}") for k in keys])
    return right.join(probe, _same(keys, shuffled_by), "left_anti")


def _ids(*tables: DataFrame) -> DataFrame:
    """Patient ids of the given tables, stacked (a probe for the split joins)."""
    return reduce(DataFrame.unionByName, [t.select(*PATIENT_KEYS) for t in tables])


def join_medications_conditions(medications: DataFrame, conditions: DataFrame,
                                medication_keys: DataFrame | None = None) -> DataFrame:
    """Step 1: many-to-many full outer join on (patient_id, encounter_id, start_date).

    ``medication_keys`` may hold the medications' key values (any frame
    with those columns, e.g. their distinct visit keys) to probe instead
    of the medications themselves.
    """
    probe = medications if medication_keys is None else medication_keys
    return full_outer_join_split(medications, conditions, MEDICATION_CONDITION_KEYS,
                                 left_keys=probe.select(*MEDICATION_CONDITION_KEYS))


def join_gender(step1: DataFrame, gender: DataFrame, step1_ids: DataFrame | None = None) -> DataFrame:
    """Step 2: full outer join with gender on patient_id (skew-splittable form)."""
    return full_outer_join_split(step1, gender, PATIENT_KEYS, left_keys=step1_ids)


def join_patients(step2: DataFrame, patients: DataFrame,
                  step2_ids: DataFrame | None = None) -> DataFrame:
    """Step 3: full outer join with patients on patient_id (skew-splittable form)."""
    return full_outer_join_split(step2, patients, PATIENT_KEYS, left_keys=step2_ids)


def join_symptoms(step3: DataFrame, symptoms: DataFrame, patients: DataFrame) -> DataFrame:
    """Step 4: full outer join with symptoms on (patient_id, race, ethnicity).

    Only rows that came from ``patients`` carry race and ethnicity, so the
    patients table holds every left key a symptom row can match and serves
    as the probe for the unmatched symptom rows.
    """
    return full_outer_join_split(step3, symptoms, SYMPTOM_KEYS,
                                 left_keys=patients.select(*SYMPTOM_KEYS))


def join_encounters(encounters: DataFrame, step4: DataFrame,
                    medication_keys: DataFrame | None = None) -> DataFrame:
    """Step 5: encounters full outer joined with the rest on the six visit keys.

    Columns come as keys, encounter columns, then the others.  Given the
    cleaned medications' visit keys (their rows are the only ones in
    ``step4`` with all six keys), the large side runs on the left of a
    skew-splittable join.
    """
    if medication_keys is None:
        return full_outer_join(encounters, step4, ENCOUNTER_KEYS)
    joined = full_outer_join_split(step4, encounters, ENCOUNTER_KEYS,
                                   left_keys=medication_keys.select(*ENCOUNTER_KEYS))
    first = [c for c in encounters.columns if c not in ENCOUNTER_KEYS]
    rest = [c for c in step4.columns if c not in ENCOUNTER_KEYS]
    return joined.select(*ENCOUNTER_KEYS, *first, *rest)


def with_ids(df: DataFrame, change: Callable[[str], Column]) -> DataFrame:
    """The table with each of its identifiers changed, for instance packed."""
    return df.withColumns({c: change(c) for c in IDS if c in df.columns})


def combine_tables(medications: DataFrame, conditions: DataFrame, gender: DataFrame,
                   patients: DataFrame, symptoms: DataFrame, encounters: DataFrame) -> DataFrame:
    """The 50-column wide table of the six cleaned tables (lazy)."""
    m, c, g, p, s, e = (with_ids(df, pack_id) for df in (medications, conditions, gender, patients, symptoms, encounters))
    (c, c_rest), (e, e_rest), (s, s_rest) = (split_by_keys(df, keys) for df, keys in (
        (c, MEDICATION_CONDITION_KEYS), (e, ENCOUNTER_KEYS), (s, SYMPTOM_KEYS)))
    (g, g_rest), (p, p_rest) = (split_by_keys(df, PATIENT_KEYS) for df in (g, p))
    visit, patient = MEDICATION_CONDITION_KEYS, PATIENT_KEYS
    prescribed = _left_join(m.join(c, visit, "left"), e, ENCOUNTER_KEYS, visit)
    visits = _stacked(prescribed, c.join(m.select(*visit), visit, "left_anti"), c_rest)
    people = full_outer_join(g, _left_join(p, s, SYMPTOM_KEYS, patient), patient).where(F.col("patient_id").isNotNull())
    parts = [
        visits.join(people, patient, "left"),
        people.join(_ids(m, c, c_rest), patient, "left_anti"),
        _unmatched(s, p, SYMPTOM_KEYS, patient),
        _unmatched(e, m, ENCOUNTER_KEYS, visit),
        g_rest, p_rest, s_rest, e_rest,
    ]
    return with_ids(_stacked(*parts).select(*WIDE_COLUMNS), unpack_id)


def combine_cleaned(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    return combine_tables(cleaned["medications"], cleaned["conditions"], cleaned["patient_gender"],
                          cleaned["patients"], cleaned["symptoms"], cleaned["encounters"])


def join_steps(cleaned: Mapping[str, DataFrame],
               keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> dict[str, DataFrame]:
    """The result of each of the five joins, in order.

    ``keep`` gets the name and result of a step and returns what the next one
    builds on, for instance the result stored and read back.
    """
    m, c, g, p, s, e = (cleaned[n] for n in ("medications", "conditions", "patient_gender",
                                             "patients", "symptoms", "encounters"))
    steps = {"medications_conditions": keep("medications_conditions", join_medications_conditions(m, c))}
    steps["gender"] = keep("gender", join_gender(steps["medications_conditions"], g, _ids(m, c)))
    steps["patients"] = keep("patients", join_patients(steps["gender"], p, _ids(m, c, g)))
    steps["symptoms"] = keep("symptoms", join_symptoms(steps["patients"], s, p))
    steps["encounters"] = keep("encounters", join_encounters(e, steps["symptoms"], m))
    return steps


def _key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _rows(left: str = "nl", right: str = "nr") -> Column:
    """Output rows of one key group of a full outer join, from its two side counts."""
    l, r = F.col(left), F.col(right)
    return F.when(l.isNotNull() & r.isNotNull(), l * r).otherwise(F.coalesce(l, r))


def _outcomes(sides: DataFrame, name: str) -> DataFrame:
    l, r = F.col("nl"), F.col("nr")
    zero = F.lit(0).cast("bigint")
    counted = sides.agg(
        F.coalesce(F.sum(F.when(l.isNotNull() & r.isNotNull(), l * r)), zero).alias("matched"),
        F.coalesce(F.sum(F.when(r.isNull(), l)), zero).alias("left_only"),
        F.coalesce(F.sum(F.when(l.isNull(), r)), zero).alias("right_only"))
    return counted.select(
        F.lit(name).alias("join_name"),
        (F.col("matched") + F.col("left_only") + F.col("right_only")).alias("output_rows"),
        "matched", "left_only", "right_only")


def join_outcome_counts(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Output, matched, left-only and right-only row counts of each join step, in order.

    Counts describe the five joins in their defined order.  They are derived
    from key-count tables only: each input is first aggregated by its join
    keys (map-side partial aggregation, so a patient with many rows costs one
    row per task), and each step's output row count per key of the next
    step follows from the side counts -- a key with ``l`` left and ``r``
    right rows gives ``l*r`` matched rows, otherwise its unmatched rows.
    No step re-runs the joins before it over full rows.
    """
    m, c, g, p, s, e = (cleaned[n] for n in ("medications", "conditions", "patient_gender",
                                             "patients", "symptoms", "encounters"))
    k1, pid, k4, k5 = MEDICATION_CONDITION_KEYS, PATIENT_KEYS, SYMPTOM_KEYS, ENCOUNTER_KEYS

    # One aggregation per input table; coarser key counts are sums of it.
    meds_fine = _key_counts(m, [*k1, "stop_date", "payer", "payer_coverage"], "nm")
    patients_k4 = _key_counts(p, k4, "pk")
    cond_k1 = _key_counts(c, k1, "nr")
    # Step 1: medications with conditions.
    meds_k1 = meds_fine.groupBy(*k1).agg(F.sum("nm").alias("nl"))
    step1 = meds_k1.join(cond_k1, k1, "full")
    # Step 2: step 1 rows per patient, with gender.
    a_pid = step1.groupBy(*pid).agg(F.sum(_rows()).alias("nl"))
    gender_pid = _key_counts(g, pid, "nr")
    step2 = a_pid.join(gender_pid, pid, "full")
    # Step 3: step 2 rows per patient, with patients.
    b_pid = step2.groupBy(*pid).agg(F.sum(_rows()).alias("nb"))
    patients_pid = patients_k4.groupBy(*pid).agg(F.sum("pk").alias("nr"))
    step3 = b_pid.withColumnRenamed("nb", "nl").join(patients_pid, pid, "full")
    # Step 4: step 3 rows per (patient, race, ethnicity).  Race and ethnicity
    # come from the patient row; rows without one have NULL keys.
    with_race = (patients_k4.join(b_pid, pid, "left")
                 .select(*k4, (F.col("pk") * F.greatest(F.coalesce("nb", F.lit(0)), F.lit(1)))
                         .alias("nl")))
    without_race = (b_pid.join(patients_pid, pid, "left_anti")
                    .select(*pid, F.lit(None).cast("string").alias("race"),
                            F.lit(None).cast("string").alias("ethnicity"), F.col("nb").alias("nl")))
    symptoms_k4 = _key_counts(s, k4, "nr")
    step4 = with_race.unionByName(without_race).join(symptoms_k4, k4, "full")
    # Step 5: rows per visit key.  Only prescription rows carry all six keys;
    # each becomes (conditions matched) x (gender rows) x (patient rows times
    # their symptom matches) rows, every other row has a NULL key.
    symptom_factor = (patients_k4.join(symptoms_k4, k4, "left")
                      .groupBy(*pid).agg(F.sum(F.col("pk") * F.greatest(
                          F.coalesce("nr", F.lit(0)), F.lit(1))).alias("f_ps")))
    gender_factor = gender_pid.select(*pid, F.col("nr").alias("f_g"))
    meds_k5 = (meds_fine.join(cond_k1, k1, "left")
               .join(gender_factor, pid, "left")
               .join(symptom_factor, pid, "left"))
    d_rows = (F.col("nm") * F.greatest(F.coalesce("nr", F.lit(0)), F.lit(1))
              * F.greatest(F.coalesce("f_g", F.lit(0)), F.lit(1)) * F.coalesce("f_ps", F.lit(1)))
    step4_k5 = meds_k5.groupBy(*k5).agg(F.sum(d_rows).alias("nr"))
    step5 = _key_counts(e, k5, "nl").join(step4_k5, k5, "full")
    # The remaining step 4 rows (all step 4 rows minus the keyed ones) have a
    # NULL visit key, so they join nothing: one extra right-only group.
    signed = (step4.select(_rows().alias("v"))
              .unionByName(step4_k5.select((-F.col("nr")).alias("v"))))
    types = {f.name: f.dataType for f in step5.schema.fields}
    unkeyed = signed.agg(F.coalesce(F.sum("v"), F.lit(0)).alias("nr")).select(
        *[F.lit(None).cast(types[k]).alias(k) for k in k5],
        F.lit(None).cast("bigint").alias("nl"), "nr")
    return reduce(DataFrame.unionByName, [
        _outcomes(step1, "medications_conditions"), _outcomes(step2, "gender"),
        _outcomes(step3, "patients"), _outcomes(step4, "symptoms"),
        _outcomes(step5.unionByName(unkeyed), "encounters")])
