"""Batch jobs over a folder of raw tables: outputs, exports and idempotent reruns."""

import os
from collections import Counter

from clinark import runs

from .helpers import data_dir


def _counter(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect())


def test_distinct_patients_shortcut_equals_wide_table(spark):
    from clinark.plans.reports import distinct_patients

    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        shortcut = runs.distinct_patients(spark, folder).first()[0]
        assert shortcut == distinct_patients(runs.wide_table(spark, folder)).first()[0]


def test_sinks_round_trip_on_real_tables(spark, scratch):
    folder = data_dir("odd")
    back = runs.csv_sink(spark, folder, os.path.join(scratch, "csv"))
    assert _counter(back) == _counter(runs.clean_patients(spark, folder))
    stored = runs.parquet_sink(spark, folder, os.path.join(scratch, "pq"))
    assert _counter(stored) == _counter(runs.wide_table(spark, folder))
