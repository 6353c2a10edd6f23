"""Cleaners, the wide table and reports on hand-built rows (all data made up)."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from clinark.plans import cleaning, combine, reports
from clinark.schemas import CLEAN_SCHEMAS, RAW_TABLES, WIDE_COLUMNS

from .factories import condition, encounter, medication, patient, raw, symptom


def _cleaned(spark, **tables):
    out = {}
    for name in RAW_TABLES:
        out[name] = cleaning.CLEANERS[name](raw(spark, name, tables.get(name, [])))
    return out


def test_cleaned_schemas(spark):
    for name, df in _cleaned(spark).items():
        got = [(f.name, f.dataType) for f in df.schema.fields]
        assert got == [(f.name, f.dataType) for f in CLEAN_SCHEMAS[name].fields], name


def test_null_stop_drops_a_medication_but_not_an_encounter(spark):
    meds = cleaning.clean_medications(raw(spark, "medications", [medication("p", "e", STOP=None)]))
    encs = cleaning.clean_encounters(raw(spark, "encounters", [encounter("E", "P", STOP=None),
                                                               encounter("E2", None),
                                                               encounter(None, "P")]))
    assert meds.count() == 0
    assert [(r.encounter_id, r.patient_id, r.stop_date) for r in encs.collect()] == [("e", "p", None)]


def test_medication_cleaning(spark):
    rows = [medication("P-AB", "E-CD", BASE_COST=-1.0, DISPENSES=-3, TOTALCOST=float("nan")),
            medication("p", "e", start="01/02/2020"),
            medication("p", "e", start=" 2020-03-04 08:00 ", REASONCODE=5, REASONDESCRIPTION="r"),
            medication("p", "e", PAYER_COVERAGE=-0.0)]
    got = [tuple(r) for r in cleaning.clean_medications(raw(spark, "medications", rows)).collect()]
    assert got == [
        (dt.date(2020, 3, 4), dt.date(2020, 2, 2), "p", "pay1", "e", 111, "drug", 1.0, 0.5, 1, 1.0,
         5, "r"),
        (dt.date(2020, 1, 2), dt.date(2020, 2, 2), "p", "pay1", "e", 111, "drug", 1.0, -0.0, 1, 1.0,
         -1, "No Reason Specified"),
    ]


def test_patient_median_includes_negatives_and_dropped_rows(spark):
    rows = [patient("a", INCOME=-5), patient("b", INCOME=10), patient("c", INCOME=20),
            patient("d", INCOME=30), patient("e", INCOME=None), patient("f", INCOME=-7, ZIP=None)]
    out = cleaning.clean_patients(raw(spark, "patients", rows))
    # sorted incomes -7, -5, 10, 20, 30 -> lower median is the 3rd value, 10
    assert dict((r.patient_id, r.annual_income) for r in out.collect()) == {
        "a": 10.0, "b": 10.0, "c": 20.0, "d": 30.0}


def test_patient_fills_and_dates(spark):
    rows = [patient("x", DRIVERS=None, PASSPORT=None, PREFIX=None, MAIDEN=None, MARITAL=None,
                    BIRTHDATE="junk"),
            patient("y", DRIVERS=None, BIRTHDATE="2001-2-3T00:00", FIPS="00012")]
    out = {r.patient_id: r for r in cleaning.clean_patients(raw(spark, "patients", rows)).collect()}
    assert list(out) == ["y"]
    assert (out["y"].drivers_license, out["y"].birth_date, out["y"].fips_code) == (
        "unknown", dt.date(2001, 2, 3), "00012")


def test_symptoms_keep_case_and_ignore_end_age(spark):
    rows = [symptom("AB", NUM_SYMPTOMS=-2, AGE_END=None), symptom("c", PATHOLOGY=None)]
    out = cleaning.clean_symptoms(raw(spark, "symptoms", rows)).collect()
    assert [(r.patient_id, r.symptom_count) for r in out] == [("AB", 0)]


def test_conditions_description(spark):
    rows = [condition("P", "E ", DESCRIPTION="\tACUTE  viral\tfever (DISORDER) x-ray "),
            condition("p", "e", DESCRIPTION=None)]
    out = cleaning.clean_conditions(raw(spark, "conditions", rows)).collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2020, 1, 2), "p", "e ", 222, " acute Viral fever (disorder) X-ray")]


def test_gender_is_only_renamed(spark):
    rows = [{"Id": "AB", "GENDER": None}, {"Id": "AB", "GENDER": None}, {"Id": None, "GENDER": "F"}]
    out = cleaning.clean_patient_gender(raw(spark, "patient_gender", rows))
    assert out.columns == ["patient_id", "gender"] and out.count() == 3


def _wide(spark, **tables):
    return combine.combine_cleaned(_cleaned(spark, **tables))


def test_upper_case_id_gives_two_wide_rows(spark):
    wide = _wide(spark, patient_gender=[{"Id": "AB", "GENDER": "M"}],
                 medications=[medication("AB", "e")])
    assert wide.columns == list(WIDE_COLUMNS)
    assert sorted(r.patient_id for r in wide.collect()) == ["AB", "ab"]
    assert reports.distinct_patients(wide).first()[0] == 2


def test_many_to_many_and_coverage_mismatch(spark):
    wide = _wide(spark,
                 medications=[medication("p", "e"), medication("p", "e", CODE=112)],
                 conditions=[condition("p", "e", CODE=c) for c in (1, 2, 3)],
                 encounters=[encounter("e", "p", PAYER_COVERAGE=0.75)])
    assert wide.count() == 6 + 1
    assert wide.where(F.col("encounter_class").isNotNull() & F.col("medication_code").isNotNull()
                      ).count() == 0


def test_no_input_row_is_lost(spark):
    tables = dict(
        patients=[patient("p1"), patient("p2", RACE="asian")],
        patient_gender=[{"Id": "p1", "GENDER": "F"}, {"Id": "zz", "GENDER": "M"},
                        {"Id": None, "GENDER": "M"}],
        symptoms=[symptom("p1"), symptom("p1", RACE="other"), symptom("p9")],
        medications=[medication("p1", "e1"), medication("p3", "e3")],
        conditions=[condition("p1", "e1"), condition("p4", "e4")],
        encounters=[encounter("e1", "p1"), encounter("e5", "p5")])
    wide = _wide(spark, **tables)
    ids = Counter(r.patient_id for r in wide.collect())
    for pid in ("p1", "p2", "p3", "p4", "p5", "p9", "zz", None):
        assert ids[pid] >= 1, pid
    counts = {r.join_name: tuple(r)[1:] for r in
              combine.join_outcome_counts(_cleaned(spark, **tables)).collect()}
    # Of the first step, counted by hand: one prescription meets its diagnosis, one of each is left.
    assert counts["medications_conditions"] == (3, 1, 1, 1)


def test_threshold_rate_by_rows_and_patients(spark):
    tables = dict(
        patients=[patient("pa"), patient("pb")],
        symptoms=[symptom("pa"), symptom("pb", "Rash:10;Joint Pain:40;Fatigue:40;Fever:40")],
        medications=[medication("pa", "e1", CODE=c) for c in (1, 2, 3)] + [medication("pb", "e2")])
    wide = _wide(spark, **tables)
    by_rows = reports.symptom_threshold_rate_rows(wide).first()
    by_patients = reports.symptom_threshold_rate_patients(wide).first()
    assert (by_rows.passing, by_rows.total, by_rows.percent, by_rows.percent_text) == (
        3, 4, 75.0, "75.00%")
    assert (by_patients.passing, by_patients.total, by_patients.percent) == (1, 2, 50.0)
    assert reports.symptom_threshold_rate_patients_of_tables(_cleaned(spark, **tables)).first() == by_patients


def test_ongoing_prescriptions_stay_if_only_ids_are_required(spark):
    meds = raw(spark, "medications", [medication("p1", "e1", STOP=None), medication("p1", None)])
    assert cleaning.clean_medications(meds).count() == 0
    assert cleaning.clean_medications(meds, ["patient_id", "encounter_id"]).count() == 1


def test_reports_of_empty_tables(spark):
    wide = _wide(spark)
    assert wide.count() == 0
    assert reports.distinct_patients(wide).first()[0] == 0
    rate = reports.symptom_threshold_rate_rows(wide).first()
    assert (rate.passing, rate.total, rate.percent, rate.percent_text) == (0, 0, None, None)
    assert reports.race_gender_share_rows(wide).count() == 0
    assert reports.medications_over_time(wide).count() == 0


def test_shares(spark):
    tables = dict(patients=[patient("a"), patient("b", RACE="asian"), patient("c", RACE="asian")],
                  patient_gender=[{"Id": "a", "GENDER": "F"}, {"Id": "b", "GENDER": "M"}],
                  medications=[medication(p, "e") for p in ("a", "a", "a", "b")])
    wide = _wide(spark, **tables)
    rows = {(r.race, r.gender): tuple(r)[2:] for r in reports.race_gender_share_rows(wide).collect()}
    assert rows == {("white", "F"): (3, "white - F", 75.0, "75.0%"),
                    ("asian", "M"): (1, "asian - M", 25.0, "25.0%")}
    pats = {(r.race, r.gender): r.patient_count
            for r in reports.race_gender_share_patients(wide).collect()}
    assert pats == {("white", "F"): 1, ("asian", "M"): 1, ("asian", None): 1}


def test_medications_over_time_same_from_wide_and_cleaned(spark):
    tables = dict(medications=[medication("a", "e", CODE=1), medication("a", "e", CODE=1),
                               medication("b", "f", CODE=2),
                               medication("b", "f", start="2020-01-03", CODE=2)],
                  conditions=[condition("a", "e"), condition("a", "e", CODE=9)])
    cleaned = _cleaned(spark, **tables)
    from_wide = reports.medications_over_time(combine.combine_cleaned(cleaned)).collect()
    direct = reports.medications_over_time(cleaned["medications"]).collect()
    assert from_wide == direct == [(dt.date(2020, 1, 2), 2), (dt.date(2020, 1, 3), 1)]
