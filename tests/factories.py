"""Small raw tables built in the tests.  All names, ids and values are made up."""

from __future__ import annotations

import datetime as dt

from clinark.schemas import RAW_SCHEMAS


def raw(spark, table: str, rows: list[dict]):
    """A raw table with its declared schema; missing columns are NULL."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def patient(pid: str, **over) -> dict:
    base = dict(PATIENT_ID=pid, BIRTHDATE="1980-01-01", SSN="999-00-0000", DRIVERS="S1",
                PASSPORT="X1", PREFIX="Ms.", FIRST="Ann1", LAST="Lee2", MAIDEN="Kay3", MARITAL="M",
                RACE="white", ETHNICITY="nonhispanic", GENDER="F", BIRTHPLACE="Town", ADDRESS="1 St",
                CITY="City", STATE="State", COUNTY="County", FIPS="01234", ZIP="00501", LAT=1.5,
                LON=-2.5, HEALTHCARE_EXPENSES=10.0, HEALTHCARE_COVERAGE=5.0, INCOME=100)
    base.update(over)
    return base


def medication(pid: str, enc: str, start: str = "2020-01-02T10:00:00Z", **over) -> dict:
    base = dict(START=start, STOP="2020-02-02T10:00:00Z", PATIENT=pid, PAYER="pay1", ENCOUNTER=enc,
                CODE=111, DESCRIPTION="drug", BASE_COST=1.0, PAYER_COVERAGE=0.5, DISPENSES=1,
                TOTALCOST=1.0, REASONCODE=None, REASONDESCRIPTION=None)
    base.update(over)
    return base


def condition(pid: str, enc: str, start: str = "2020-01-02", **over) -> dict:
    base = dict(START=start, STOP=None, PATIENT=pid, ENCOUNTER=enc, CODE=222, DESCRIPTION="Flu")
    base.update(over)
    return base


def encounter(eid: str, pid: str | None, **over) -> dict:
    base = dict(Id=eid, START=dt.datetime(2020, 1, 2, 10), STOP=dt.datetime(2020, 2, 2, 10),
                PATIENT=pid, ORGANIZATION="org", PROVIDER="prov", PAYER="pay1",
                ENCOUNTERCLASS="wellness", CODE=333, DESCRIPTION="visit", BASE_ENCOUNTER_COST=2.0,
                TOTAL_CLAIM_COST=3.0, PAYER_COVERAGE=0.5, REASONCODE=None, REASONDESCRIPTION=None)
    base.update(over)
    return base


def symptom(pid: str, scores: str | None = "Rash:40;Joint Pain:40;Fatigue:40;Fever:40", **over) -> dict:
    base = dict(PATIENT=pid, GENDER="F", RACE="white", ETHNICITY="nonhispanic", AGE_BEGIN=30,
                AGE_END=None, PATHOLOGY="p", NUM_SYMPTOMS=4, SYMPTOMS=scores)
    base.update(over)
    return base
