"""Changes between deliveries, and distinct counts from stored daily summaries."""

import datetime as dt
import math
import os
import random

import pytest

from clinark import runs
from clinark.plans import daily_sketches, deliveries
from clinark.plans.cleaning import clean_medications
from clinark.tables import load_raw

from .helpers import data_dir, normalized

ROW = "a string, b double, c date"


def table(spark, seed, size=60):
    rng = random.Random(seed)
    return spark.createDataFrame([(rng.choice(["x", "X", None]), rng.choice([0.0, -0.0, math.nan, None, 1.5]),
                                   rng.choice([None, dt.date(2020, 1, 1)])) for _ in range(size)], ROW)


def rows(df):
    return normalized(map(tuple, df.collect()))


@pytest.mark.parametrize("sizes", [(60, 70), (0, 30), (30, 0)])
def test_changes_lead_to_the_later_table(spark, scratch, sizes):
    before, after = table(spark, 1, sizes[0]), table(spark, 2, sizes[1])
    changes = deliveries.store_changes({"t": before}, {"t": after}, scratch)["t"]
    assert rows(deliveries.apply_changes(before, changes)) == rows(after)
    want = rows(after)
    want.subtract(rows(before))
    found = {tuple(r)[:3]: n for r, n in ((r, r.copies if r.change == "insert" else -r.copies) for r in changes.collect())}
    assert normalized(found).keys() == {k for k, n in want.items() if n} and sum(found.values()) == sizes[1] - sizes[0]
    assert deliveries.table_changes(after, after).isEmpty()


def test_changes_that_do_not_fit_fail(spark, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "table_changes", lambda a, b: real(a, b).where("copies > 1"))
    with pytest.raises(RuntimeError, match="of t do not"):
        deliveries.store_changes({"t": table(spark, 1)}, {"t": table(spark, 2)}, scratch)


real = deliveries.table_changes


def test_counts_of_ranges_from_daily_summaries(spark, scratch):
    cleaned = clean_medications(load_raw(spark, data_dir("sf0.1"), "medications"))
    counts = runs.distinct_counts_by_period(spark, data_dir("sf0.1"), scratch).collect()
    cleaned.createOrReplaceTempView("started")
    exact = {}
    for unit in ("month", "year"):
        for r in spark.sql(f"select trunc(start_date, '{unit}') d, count(distinct patient_id) p, count(distinct medication_code) m "
                           "from started group by 1").collect():
            exact[unit, r.d] = r.p, r.m
    assert len(counts) == len(exact)
    for r in counts:
        unit = "month" if (r.last_day - r.first_day).days < 31 else "year"
        for got, want in zip(r[2:], exact[unit, r.first_day]):
            assert abs(got - want) <= max(1, 0.05 * want)


def test_a_further_delivery_concerns_its_days_only(spark, scratch):
    day = lambda d, who: (dt.date(2020, 1, d), who, 7)
    start = lambda *found: spark.createDataFrame(list(found), "start_date date, patient_id string, medication_code long")
    folder = os.path.join(scratch, "summaries")
    daily_sketches.store_daily_summaries(start(day(1, "a"), day(1, "a"), day(2, "a"), day(3, "b")), folder)
    ranges = spark.createDataFrame([(dt.date(2020, 1, a), dt.date(2020, 1, b)) for a, b in ((1, 2), (1, 3), (3, 9), (8, 9))],
                                   "first_day date, last_day date")
    count = lambda: {(r[0].day, r[1].day): tuple(r)[2:] for r in daily_sketches.distinct_counts(
        daily_sketches.daily_summaries(spark, folder), ranges).collect()}
    assert count() == {(1, 2): (1, 1), (1, 3): (2, 1), (3, 9): (1, 1)}
    for _ in range(2):
        daily_sketches.store_daily_summaries(start(day(3, "c"), day(3, "b")), folder, delivery=1)
        assert count() == {(1, 2): (1, 1), (1, 3): (3, 1), (3, 9): (2, 1)}


def test_ids_are_packed_while_rows_are_counted(spark):
    earlier = spark.createDataFrame([("p", 1)], "patient_id string, n int")
    changes = deliveries.table_changes(earlier, earlier.limit(0))
    assert [tuple(r) for r in changes.collect()] == [("p", 1, "delete", 1)]
    assert "unhex(" in changes._jdf.queryExecution().executedPlan().toString()
