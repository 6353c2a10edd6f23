"""Exploratory join chains against pandas ``merge`` chains on made-up cleaned tables."""

import datetime as dt
import math
from collections import Counter

import pandas as pd

from clinark.plans import exploration
from clinark.schemas import CLEAN_SCHEMAS

D1, D2 = dt.date(2020, 1, 2), dt.date(2020, 2, 2)

# All rows below are invented; None ids check that NULL keys match each other.
TABLES = {
    "medications": [(D1, D2, "p1", "pay", "e1", 1, "m", 1.0, 0.5, 1, 1.0, -1, "r"),
                     (D1, D2, "p1", "pay", "e1", 2, "m", 1.0, 0.25, 1, 1.0, -1, "r"),
                     (D2, D2, "p2", "pay", "e2", 3, "m", 1.0, 0.5, 1, 1.0, -1, "r")],
    "conditions": [(D1, "p1", "e1", 10, "Flu"), (D1, "p1", "e1", 11, "Cold"), (D1, "p3", "e3", 12, "X")],
    "patient_gender": [("p1", "F"), ("p1", "F"), (None, "M"), ("p4", None)],
    "patients": [("p1", D1, "s", "d", "pp", "Ms.", "A", "B", "m", "M", "white", "nonhispanic", "bp",
                  "ad", "c", "st", "co", "01234", "00501", 1.0, 2.0, 3.0, 4.0, 5.0)],
    "symptoms": [("p1", "white", "nonhispanic", 30, "x", 4, "a:1;b:2;c:3;d:4"),
                 ("p1", "other", "nonhispanic", 31, "y", 2, "a:40;b:40;c:40;d:40"),
                 (None, "asian", "hispanic", 5, "z", 1, "a:1")],
    "encounters": [("e1", D1, D2, "p1", "o", "pr", "pay", "wellness", 5, "v", 1.0, 2.0, 0.5),
                   ("e9", D1, None, None, "o", "pr", "pay", "wellness", 5, "v", 1.0, 2.0, 0.5)],
}


def _frames(spark):
    return {n: spark.createDataFrame(rows, CLEAN_SCHEMAS[n]) for n, rows in TABLES.items()}


def _pandas(name):
    return pd.DataFrame(TABLES[name], columns=CLEAN_SCHEMAS[name].names)


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.date().isoformat()
    if isinstance(value, (dt.date, str)):
        return value.isoformat() if isinstance(value, dt.date) else value
    return float(value)


def _rows(df_or_pdf, columns):
    if isinstance(df_or_pdf, pd.DataFrame):
        records = df_or_pdf[columns].astype(object).itertuples(index=False, name=None)
    else:
        records = (tuple(r) for r in df_or_pdf.select(*columns).collect())
    return Counter(tuple(_norm(v) for v in r) for r in records)


def test_left_join_chain_sizes_match_pandas(spark):
    frames = _frames(spark)
    cohort = spark.createDataFrame([("p1",), ("p1",), ("p2",), ("p4",), ("new",), (None,)], "patient_id string")
    got = {r.patient_id: r for r in exploration.left_join_chain_sizes(frames, cohort).collect()}
    want = _pandas("medications")
    for name in ("conditions", "patient_gender", "patients", "symptoms", "encounters"):
        want = want.merge(_pandas(name), on="patient_id", how="left", suffixes=("_x", "_y"))
    sizes = want.groupby("patient_id").size().to_dict()
    assert {k: int(r.chain_rows) for k, r in got.items()} == {"p1": sizes["p1"], "p2": sizes["p2"], "p4": 0, "new": 0}
    assert tuple(got["p1"])[1:7] == (2, 2, 2, 1, 2, 1)


def test_null_safe_outer_chain_matches_pandas(spark):
    got = exploration.null_safe_outer_chain(_frames(spark))
    step = _pandas("medications").merge(_pandas("conditions"),
                                        on=["patient_id", "encounter_id", "start_date"], how="outer")
    for name in ("patient_gender", "patients", "symptoms"):
        step = step.merge(_pandas(name), on="patient_id", how="outer", suffixes=("_x", "_y"))
    want = _pandas("encounters").merge(
        step, on=["patient_id", "start_date", "stop_date", "encounter_id", "payer"], how="outer",
        suffixes=("_x", "_y"))
    assert sorted(got.columns) == sorted(want.columns)
    assert _rows(got, got.columns) == _rows(want, got.columns)
