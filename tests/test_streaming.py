"""Streaming cleaning and daily counts: same result as batch, across a stop and restart."""

import os
from collections import Counter

from clinark.plans.cleaning import clean_encounters, clean_medications
from clinark.plans.reports import medications_over_time
from clinark.schemas import CLEAN_SCHEMAS
from clinark.streaming.cleaning import run_cleaning_stream_once
from clinark.streaming.daily_counts import as_one_part, read_daily_counts, run_daily_counts_once

from .factories import encounter, medication, raw


def _waves(spark):
    first = [medication("a", "e1", CODE=1), medication("a", "e1", CODE=1),
             medication("b", "e2", start="2020-05-05", CODE=2)]
    # The second wave holds a row for an old day and a row that cleaning drops.
    second = [medication("c", "e3", start="2019-01-01", CODE=3),
              medication("c", "e3", start="2020-01-02", CODE=7),
              medication("d", "e4", STOP=None)]
    return raw(spark, "medications", first), raw(spark, "medications", second)


def test_stream_cleaning_survives_restart(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    batches = _waves(spark)
    for wave in batches:
        wave.write.mode("append").parquet(source)
        run_cleaning_stream_once(spark, "medications", source, sink, ckpt)
    # A third run with no new files must not repeat rows.
    run_cleaning_stream_once(spark, "medications", source, sink, ckpt)
    got = spark.read.schema(CLEAN_SCHEMAS["medications"]).parquet(sink).collect()
    want = clean_medications(batches[0].unionByName(batches[1])).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    assert len(got) == 5


def test_stream_encounters_keeps_back_dated_rows(spark, scratch):
    import datetime as dt

    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    waves = [raw(spark, "encounters", [encounter("E1", "P1")]),
             raw(spark, "encounters", [encounter("E0", "P0", START=dt.datetime(2001, 1, 1))])]
    for wave in waves:
        wave.write.mode("append").parquet(source)
        run_cleaning_stream_once(spark, "encounters", source, sink, ckpt)
    got = spark.read.schema(CLEAN_SCHEMAS["encounters"]).parquet(sink)
    want = clean_encounters(waves[0].unionByName(waves[1]))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_daily_counts_update_old_days(spark, scratch):
    source, result, ckpt = (os.path.join(scratch, p) for p in ("in", "daily", "ckpt"))
    batches = _waves(spark)
    for wave in batches:
        wave.write.mode("append").parquet(source)
        run_daily_counts_once(spark, source, result, ckpt)
    got = read_daily_counts(spark, result).collect()
    want = medications_over_time(clean_medications(batches[0].unionByName(batches[1]))).collect()
    assert got == want
    assert [tuple(r)[1] for r in got] == [1, 2, 1]


def test_days_are_counted_by_many_tasks_before_they_become_one_file(spark):
    one = as_one_part(spark.range(100, numPartitions=8))
    assert one.rdd.getNumPartitions() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Coalesce" not in plan
