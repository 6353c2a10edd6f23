"""Patients recorded twice are found; relatives and strangers with a number in common are not.  All people are made up."""

import random

import pytest

from clinark.plans import person_links

from .factories import patient, raw


def person(rng, pid, **over):
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=7)).title()
    return patient(pid, **dict(BIRTHDATE=f"19{digits(2)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}", SSN=f"999-{digits(2)}-{digits(4)}",
                               DRIVERS=f"S{digits(8)}", PASSPORT=f"X{digits(8)}X", FIRST=name(), LAST=name(),
                               ADDRESS=f"{digits(3)} {name()} Street", ZIP=digits(5), BIRTHPLACE=name()) | over)


def found(spark, records):
    return dict(person_links.link_patient_records(raw(spark, "patients", records)).collect())


def test_copies_with_errors(spark):
    rng = random.Random(2)
    records, want = [], {}
    for k in range(30):
        one = person(rng, f"p{k:02}", **({"DRIVERS": None, "PASSPORT": None} if k % 3 == 0 else {}))
        last, ssn = one["LAST"], one["SSN"]
        errors = [
            {"LAST": last[0] + last[2] + last[1] + last[3:], "SSN": "999-00-0001"},
            {"FIRST": last, "LAST": one["FIRST"], "SSN": None},
            {"ADDRESS": "1 New Road", "CITY": "Elsewhere", "ZIP": "00000", "SSN": ssn[:-2] + ssn[:-3:-1]},
            {"BIRTHDATE": None, "FIRST": one["FIRST"][0], "PASSPORT": "new"},
            {"FIRST": f" {one['FIRST'].upper()}", "MARITAL": None},
        ]
        copies = [one | error | {"PATIENT_ID": f"{one['PATIENT_ID']}-{n}"} for n, error in enumerate(errors)]
        records += [one, *copies]
        want |= {r["PATIENT_ID"]: one["PATIENT_ID"] for r in [one, *copies]}
    rng.shuffle(records)
    assert found(spark, records) == want


@pytest.mark.parametrize("bound", [50, 4])
def test_relatives_and_shared_numbers(spark, monkeypatch, bound):
    monkeypatch.setattr(person_links, "BLOCK_ROWS", bound)
    rng = random.Random(3)
    one = person(rng, "a")
    twin = one | {"PATIENT_ID": "b", "FIRST": "Quite", "SSN": "999-12-9999", "DRIVERS": "S7", "PASSPORT": None}
    # A number that stands for "none" puts many strangers into one block, and one person is there eight times.
    strangers = [person(rng, f"s{k}", SSN="999-99-9999") for k in range(12)]
    again = [strangers[0] | {"PATIENT_ID": f"t{k}"} for k in range(8)]
    people = found(spark, [one, twin, *strangers, *again])
    assert people == {r["PATIENT_ID"]: r["PATIENT_ID"] for r in [one, twin, *strangers]} | {r["PATIENT_ID"]: "s0" for r in again}


def test_empty_details_and_tables(spark):
    blank = {c: "" for c in person_links.FIELDS}
    assert found(spark, [patient("x") | blank, patient("y") | blank, patient("z") | dict.fromkeys(blank)]) == {k: k for k in "xyz"}
    assert found(spark, []) == {}
