"""Jobs on stored tables: reports, refreshes, quarantine, and the patient summary."""

import math
import os
from functools import reduce

import pytest

from clinark import runs
from clinark.operators.joins import full_outer_join
from clinark.operators.profiling import duplicate_row_count, wide_duplicate_row_count
from clinark.plans import cleaning, combine, refresh
from clinark.schemas import WIDE_COLUMNS
from clinark.tables import load_all_raw

from .factories import condition, encounter, medication, patient, raw
from .helpers import data_dir, normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def small(spark, **tables):
    names = ("patients", "patient_gender", "symptoms", "encounters", "medications", "conditions")
    return {name: raw(spark, name, tables.get(name, [])) for name in names}


@pytest.mark.parametrize("day", ["2015-01-01", "2026-11-01"])
def test_refreshed_wide_table_equals_one_built_at_once(spark, scratch, day):
    tables = load_all_raw(spark, data_dir("odd"))
    early = {name: tables[name].where(f"coalesce(cast(START as string) < '{day}', false)") for name in ("encounters", "medications", "conditions")}
    late = {name: tables[name].where(f"not coalesce(cast(START as string) < '{day}', false)") for name in early}
    whole = rows(combine.combine_cleaned(cleaning.clean_all(tables)))
    refresh.start_wide_table(spark, tables | early, scratch)
    assert rows(refresh.refresh_wide_table(spark, late, scratch, 1)) == whole
    assert rows(refresh.refresh_wide_table(spark, late, scratch, 1)) == whole


def test_a_stopped_refresh_is_not_seen_and_batches_follow_each_other(spark, scratch):
    start = small(spark, patients=[patient("p1"), patient("p2")], encounters=[encounter("e1", "p1"), encounter("e2", "p2")])
    before = rows(refresh.start_wide_table(spark, start, scratch))
    first = {"medications": raw(spark, "medications", [medication("p1", "e1")] * 2)}
    after = rows(refresh.refresh_wide_table(spark, first, scratch, 1))
    assert after != before and sum(after.values()) == 4  # p1's visit with both prescriptions, p1 itself never alone
    # Rows of a batch whose list of patients wasn't written yet.
    spark.read.parquet(os.path.join(scratch, "wide", "batch=1")).write.parquet(os.path.join(scratch, "wide", "batch=2"))
    assert rows(refresh.current_wide_table(spark, scratch)) == after
    second = {"conditions": raw(spark, "conditions", [condition("p2", "e2")])}
    whole = start | first | second
    assert rows(refresh.refresh_wide_table(spark, second, scratch, 2)) == rows(combine.combine_cleaned(cleaning.clean_all(whole)))
    with pytest.raises(ValueError):
        refresh.refresh_wide_table(spark, {"patients": start["patients"]}, scratch, 3)


def test_rows_of_patients_outside_the_batches_are_not_shuffled(spark, scratch):
    # Made-up patients, two of them with a later prescription.
    ids = [f"p{i}" for i in range(300)]
    start = small(spark, patients=[patient(i) for i in ids], encounters=[encounter(f"e{i}", i) for i in ids])
    refresh.start_wide_table(spark, start, scratch)
    late = {"medications": raw(spark, "medications", [medication(i, f"e{i}") for i in ids[:2]])}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for many patients
    try:
        table = refresh.refresh_wide_table(spark, late, scratch, 1)
        assert rows(table) == rows(combine.combine_cleaned(cleaning.clean_all(start | late)))
        marked = refresh._with_filter(spark.read.parquet(os.path.join(scratch, "wide")), spark.createDataFrame([("p0",), ("p1",)], refresh.PATIENTS))
        listed = {r.patient_id for r in marked.where("listed").select("patient_id").distinct().collect()}
        assert {"p0", "p1"} <= listed and len(listed) < 10
        kept = table._jdf.queryExecution().optimizedPlan().toString()
        assert kept.count("Union") == 1 and "strategy=broadcast" in kept
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_required_ids_keep_ongoing_prescriptions(spark, scratch):
    tables = load_all_raw(spark, data_dir("odd"))
    c = cleaning.clean_all(tables, cleaning.REQUIRED_IDS)
    assert c["medications"].where("stop_date is null").count() > 0
    step = full_outer_join(c["medications"], c["conditions"], combine.MEDICATION_CONDITION_KEYS)
    step = reduce(lambda a, name: full_outer_join(a, c[name], ["patient_id"]), ("patient_gender", "patients"), step)
    step = full_outer_join(step, c["symptoms"], combine.SYMPTOM_KEYS)
    plain = full_outer_join(c["encounters"], step, combine.ENCOUNTER_KEYS).select(*WIDE_COLUMNS)
    assert rows(runs.wide_table_required_ids(spark, data_dir("odd"), scratch)) == rows(plain)


def test_patient_summary_counts_repeats_once(spark):
    tables = small(spark, patients=[patient("only")], encounters=[encounter("e1", "P")] * 2 + [encounter("e2", "p", TOTAL_CLAIM_COST=math.nan)],
                   medications=[medication("p", "e1", STOP=None, TOTALCOST=4.0)] * 3 + [medication("p", "e1", TOTALCOST=2.0)],
                   conditions=[condition("q", "e9"), condition("q", "e9", CODE=5)])
    c = cleaning.clean_all(tables, cleaning.REQUIRED_IDS)
    found = {r.patient_id: r for r in runs._patient_summary(c["patients"], c["encounters"], c["medications"], c["conditions"]).collect()}
    day = found["p"].first_visit
    assert found["p"][1:] == (2, day, day, 1, 0, 3.0, 6.0) and str(day) == "2020-01-02"
    assert found["q"][1:] == (0, None, None, 0, 2, 0.0, 0.0)
    assert found["only"][1:] == (0, None, None, 0, 0, 0.0, 0.0)


def test_wide_duplicates_equal_the_plain_count(spark, scratch):
    found = {r.table_name: r for r in runs.join_duplicate_rows(spark, data_dir("odd"), scratch).collect()}
    assert [found[n].column_count for n in ("medications_conditions", "gender", "patients", "symptoms", "encounters")] == [15, 16, 39, 43, 50]
    plain = duplicate_row_count(runs.wide_table(spark, data_dir("odd"))).first()
    assert (found["encounters"].row_count, found["encounters"].duplicate_rows) == tuple(plain)
    zeros = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (math.nan, None), (math.nan, None), (None, "A"), (None, "a")], "x double, y string")
    assert tuple(wide_duplicate_row_count(zeros).first()) == (2, 6, 4, 2)
    assert tuple(wide_duplicate_row_count(zeros.limit(0)).first()) == (2, 0, 0, 0)


def test_command_line_writes_reports_of_the_stored_table(spark, scratch, capsys):
    from clinark.__main__ import main

    assert main(["all", "--raw", data_dir("odd"), "--out", scratch, "--no-csv"]) == 0
    assert main(["reports", "--out", scratch]) == 0
    assert "distinct_patients\t1\n" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["clean", "--out", scratch])


def test_wide_duplicates_shuffle_digests_only(spark):
    # Made-up rows that differ only in where a value stands, or in NULL against text.
    rows = [("a", None), (None, "a"), ("a", ""), ("a", "null"), ("", "a"), ("a", None), ('a","c1":"', None)]
    counted = wide_duplicate_row_count(spark.createDataFrame(rows, "x string, y string"))
    assert tuple(counted.first()) == (2, 7, 6, 1)
    assert "Join" not in counted._jdf.queryExecution().executedPlan().toString()
