"""Find patients who are recorded under several ids.

Records that share a strong detail (a number, or a birth date with a name or
an address) form a block.  Records of a block are compared field by field; each
agreement or difference adds to or takes from a score, and records that reach
``SAME_PERSON`` are linked.  All records linked directly or through others are
one person.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.parquet import stored

#: Records of a block that are all compared with each other.  A larger block is parted by name and birth date.
BLOCK_ROWS = 50
#: Each set of columns whose values two records must share to be compared.
BLOCKS = (("SSN",), ("PASSPORT",), ("DRIVERS",), ("BIRTHDATE", "ADDRESS"), ("BIRTHDATE", "FIRST", "LAST"))
FINER = ("BIRTHDATE", "FIRST", "LAST")
#: What a field adds to the score where it is equal and where it differs; a missing value says nothing.
WEIGHTS = {"SSN": (6.0, -2.0), "PASSPORT": (6.0, -1.0), "DRIVERS": (6.0, -1.0), "BIRTHDATE": (4.0, -4.0),
           "ADDRESS": (3.0, -0.5), "ZIP": (1.0, 0.0), "BIRTHPLACE": (1.0, -1.0), "GENDER": (0.0, -2.0)}
#: Two digits exchanged or mistyped in a social security number.
NEAR_SSN = 3.0
#: Equal first and last names add 2 * NAME + NO_NAME.
NAME, NO_NAME = 3.0, -1.5
SAME_PERSON = 10.0
FIELDS = ("FIRST", "LAST", *WEIGHTS)


def _name_likeness(a: Column, b: Column) -> Column:
    """1 for equal names, less for a slip of the pen or a first letter, 0 for other or missing ones."""
    initial = (F.least(F.length(a), F.length(b)) == 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1))
    return (F.when(a == b, 1.0).when((F.levenshtein(a, b) <= 2) & (F.least(F.length(a), F.length(b)) > 4), 0.8)
            .when(initial, 0.5).otherwise(0.0))


def likeness(a: str, b: str) -> Column:
    """The score of two records, given the names of the structs that hold them."""
    x, y = ((lambda field, side=side: F.col(f"{side}.{field}")) for side in (a, b))
    parts = []
    for field, (equal, differs) in WEIGHTS.items():
        score = F.when(x(field) == y(field), equal)
        if field == "SSN":
            score = score.when(F.levenshtein(x(field), y(field)) <= 2, NEAR_SSN)
        parts.append(score.when(x(field) != y(field), differs).otherwise(0.0))
    straight = _name_likeness(x("FIRST"), y("FIRST")) + _name_likeness(x("LAST"), y("LAST"))
    swapped = _name_likeness(x("FIRST"), y("LAST")) + _name_likeness(x("LAST"), y("FIRST"))
    return reduce(add, parts) + NAME * F.greatest(straight, swapped) + NO_NAME


def _pairs(places: DataFrame) -> DataFrame:
    """Pairs of records (a before b) within each block of bounded size; ``places`` has id, block and finer."""
    def sized(df: DataFrame, block: str) -> DataFrame:
        # Stored, so that the join can split a block that very many records share.
        counts = df.groupBy(block).agg(F.count("*").alias("n"), F.min("id").alias("head")).where("n > 1")
        return df.join(stored(counts, "person-links"), block)

    def met(df: DataFrame, block: str) -> DataFrame:
        small = df.where(F.col("n") <= BLOCK_ROWS).select(block, "id")
        return small.toDF(block, "a").join(small.toDF(block, "b"), block).where("a < b").select("a", "b")

    blocks = stored(sized(places, "block"), "person-links")
    parted = stored(sized(blocks.where(F.col("n") > BLOCK_ROWS).select("id", "finer"), "finer"), "person-links")
    # Records that still share a block by the thousand agree in every part of it: one of them stands for all.
    alike = parted.where((F.col("n") > BLOCK_ROWS) & (F.col("id") != F.col("head"))).select(F.col("head").alias("a"), F.col("id").alias("b"))
    return met(blocks, "block").union(met(parted, "finer")).union(alike).distinct()


def link_patient_records(patients: DataFrame) -> DataFrame:
    """The person behind each raw patient record: patient_id and person_id, the smallest id of the person's records.

    Ids play no part in finding duplicates.  Case and outer spaces of details
    don't matter; empty ones count as missing.  A record that shares no block
    with another one is its own person.
    """
    tidy = lambda c: F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit(""))
    records = stored(patients.select(F.col("PATIENT_ID").alias("id"), *[tidy(c).alias(c) for c in FIELDS]), "person-links")
    shared = lambda k, fields: F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields]),
                                      F.concat_ws("\x1f", F.lit(str(k)), *fields))
    places = (records.select("id", *FINER, F.explode(F.array(*[shared(k, f) for k, f in enumerate(BLOCKS)])).alias("block"))
              .where("block is not null")
              .select("id", "block", F.concat_ws("\x1f", "block", *[F.coalesce(c, F.lit("")) for c in FINER]).alias("finer")))
    side = lambda name: records.select(F.col("id").alias(name), F.struct(*FIELDS).alias(f"{name}_record"))
    links = (_pairs(places).join(side("a"), "a").join(side("b"), "b")
             .where(likeness("a_record", "b_record") >= SAME_PERSON).select("a", "b"))
    people = components(links)
    return records.select("id").join(people, "id", "left").select(
        F.col("id").alias("patient_id"), F.coalesce("component", "id").alias("person_id"))
