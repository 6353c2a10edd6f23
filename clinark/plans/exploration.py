"""Alternative joins explored while designing the wide table.

* ``join_medications_conditions`` -- the first wide-table step on its own.
* ``join_medications_encounters`` -- medications left-joined to encounters,
  both copies of clashing columns kept with ``_x``/``_y`` suffixes.
* ``left_join_chain_sizes`` -- how many rows medications left-joined to every
  other table on patient id alone would give for each patient.  The chain
  itself is a product (prescriptions x diagnoses x visits ...) and not built.
* ``null_safe_outer_chain`` -- a draft of the wide table where NULL keys
  match each other, symptoms join on patient id alone and the encounter
  join leaves coverage out of its keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pack_id, unpack_id
from ..operators.joins import join_with_suffixes
from .combine import MEDICATION_CONDITION_KEYS
from .combine import join_medications_conditions as _step1
from .combine import with_ids

DRAFT_ENCOUNTER_KEYS = ["patient_id", "start_date", "stop_date", "encounter_id", "payer"]


def join_medications_conditions(medications: DataFrame, conditions: DataFrame) -> DataFrame:
    """Many-to-many full outer join on (patient_id, encounter_id, start_date)."""
    return _step1(medications, conditions)


def join_medications_encounters(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Left join on (patient_id, encounter_id), NULL matching NULL, suffixing clashes."""
    return join_with_suffixes(medications, encounters, ["patient_id", "encounter_id"], how="left")


CHAIN = {"medications": "medication_rows", "conditions": "condition_rows", "patient_gender": "gender_rows",
         "patients": "patient_rows", "symptoms": "symptom_rows", "encounters": "encounter_rows"}


def left_join_chain_sizes(cleaned: Mapping[str, DataFrame], cohort: DataFrame) -> DataFrame:
    """Rows of each table, and of their left-join chain from medications, for each patient of ``cohort``.

    ``cohort`` has a patient_id column; ids may repeat, NULL is left out.  A
    table without the patient leaves the number of chain rows as it is.
    """
    rows = cohort.select("patient_id", F.lit(None).cast("string").alias("table"))
    for name in CHAIN:
        rows = rows.union(cleaned[name].select("patient_id", F.lit(name)))
    counts = (rows.where("patient_id is not null").groupBy("patient_id")
              .agg(F.count_if(F.col("table").isNull()).alias("wanted"),
                   *[F.count_if(F.col("table") == name).alias(column) for name, column in CHAIN.items()])
              .where("wanted > 0").drop("wanted"))
    size = F.col("medication_rows").cast("decimal(38,0)")
    for column in list(CHAIN.values())[1:]:
        size = (size * F.greatest(F.col(column), F.lit(1)).cast("decimal(19,0)")).cast("decimal(38,0)")
    return counts.withColumn("chain_rows", size)


def null_safe_outer_chain(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Draft wide table with null-safe full joins and suffixed clashing columns.

    All joins but the last can split a patient or visit with very many
    prescriptions.  The last matches NULL keys too, and which of those the
    chain holds is only known once it is built.  Identifiers are packed until
    the joins are done.
    """
    cleaned = {name: with_ids(df, pack_id) for name, df in cleaned.items()}
    step = join_with_suffixes(cleaned["medications"], cleaned["conditions"],
                              MEDICATION_CONDITION_KEYS, how="full", split=True)
    # Patient-keyed steps use the skew-splittable form: one patient may own
    # a large share of all prescriptions.  Full joins keep every input row's
    # id, so the ids of the tables joined so far (NULL included) are exactly
    # the left keys the anti joins need.
    ids = cleaned["medications"].select("patient_id").unionByName(
        cleaned["conditions"].select("patient_id"))
    for name in ("patient_gender", "patients", "symptoms"):
        step = join_with_suffixes(step, cleaned[name], ["patient_id"], how="full", split=True,
                                  left_keys=ids)
        ids = ids.unionByName(cleaned[name].select("patient_id"))
    return with_ids(join_with_suffixes(cleaned["encounters"], step, DRAFT_ENCOUNTER_KEYS, how="full"), unpack_id)
