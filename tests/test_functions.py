"""Column functions on hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinark.functions.dates import lenient_date, require_iso_timestamps, strict_iso_timestamp, utc_date
from clinark.functions.formatting import format_percent, format_share
from clinark.functions.scores import all_at_least, symptom_score
from clinark.functions.text import collapse_whitespace, concat_label, lower_id, pack_id, title_case_spaces, unpack_id


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_packed_ids_are_short_and_restore_any_text(spark):
    uuid = "0f5d2c1e-9a3b-4c7d-8e6f-001122334455"
    values = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "p1", "", " é", None]
    rows = _one_col(spark, values).select("v", pack_id("v").alias("packed")).select("v", "packed", unpack_id("packed").alias("back")).collect()
    assert [r.back for r in rows] == values
    assert len(rows[0].packed) == 17 and len({r.packed for r in rows}) == len(values)


def test_lenient_date(spark):
    values = ["junk", "01/02/2020", "2020", "2020-02", " 2020-1-5 ", "2020-01-02T23:30:00Z",
              "2020-01-02 10:00", "2020-02-30", "", "TBD", None]
    got = [r[0] for r in _one_col(spark, values).select(lenient_date("v")).collect()]
    d = dt.date
    assert got == [None, None, d(2020, 1, 1), d(2020, 2, 1), d(2020, 1, 5), d(2020, 1, 2),
                   d(2020, 1, 2), None, None, None, None]


def test_lenient_date_has_no_zone_shift(spark):
    got = _one_col(spark, ["2020-01-02T23:30:00-05:00"]).select(lenient_date("v")).first()[0]
    assert got == dt.date(2020, 1, 2)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 23, 30),), (None,)], "v timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame([(1577993400,), (None,)], "s long").select(
            F.timestamp_seconds("s").alias("v"))  # 2020-01-02 19:30 UTC
        got = [r[0] for r in shifted.select(utc_date("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2020, 1, 2), None]
    assert df.select(utc_date("v")).first()[0] == dt.date(2020, 1, 2)


def test_strict_iso_timestamp_parses_as_utc(spark):
    df = _one_col(spark, ["2020-01-02T23:30:00Z", "2020-01-02T23:30:00", None])
    got = [r[0] for r in df.select(F.unix_seconds(strict_iso_timestamp("v", "START"))).collect()]
    assert got == [1578007800, 1578007800, None]


@pytest.mark.parametrize("bad", ["2020-01-02 23:30:00", "", "2020-02-30T00:00:00Z", "TBD",
                                 "2020-01-02T23:30:00+01:00"])
def test_strict_iso_timestamp_fails_naming_the_column(spark, bad):
    df = _one_col(spark, ["2020-01-02T23:30:00Z", bad])
    with pytest.raises(Exception, match="STOP"):
        df.select(strict_iso_timestamp("v", "STOP")).collect()


def test_title_case_and_whitespace(spark):
    values = ["\tACUTE  viral\tfever (DISORDER) x-ray ", "  ÖL éTÉ\u00a0x  ", "", None]
    got = [r[0] for r in _one_col(spark, values).select(
        collapse_whitespace(title_case_spaces("v"))).collect()]
    assert got == [" acute Viral fever (disorder) X-ray", "Öl Été\u00a0x", "", None]


def test_lower_id_keeps_spaces(spark):
    got = _one_col(spark, [" AB ", "ab", None]).select(lower_id("v")).collect()
    assert [r[0] for r in got] == [" ab ", "ab", None]


def test_concat_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("white", "F"), ("asian", None)], "a string, b string")
    assert [r[0] for r in df.select(concat_label("a", "b")).collect()] == ["white - F", None]


def test_symptom_scores(spark):
    values = ["a:30.7;b: 30 ;c:x", "a:29;a:40:9;c:50;d:60", "Rash:30;Joint Pain:31;Fatigue:99;Fever:100",
              "a:1;b:2", None, "a:\t45\t;b:+30;c:030;d:.5", "a:99999999999;b:1;c:1;d:1"]
    df = _one_col(spark, values)
    scores = [symptom_score("v", i) for i in range(4)]
    rows = df.select(*scores, all_at_least(scores, 30)).collect()
    assert [tuple(r) for r in rows] == [
        (30, 30, None, None, None),
        (29, 40, 50, 60, False),
        (30, 31, 99, 100, True),
        (1, 2, None, None, False),
        (None, None, None, None, None),
        (45, 30, 30, None, None),
        (None, 1, 1, 1, False),
    ]


def test_format_share_and_percent(spark):
    df = spark.createDataFrame([(12.25, 49), (0.5, 2), (1.0, 4), (100.0, 400), (None, 0)],
                               "p double, n long")
    rows = df.select(format_share(F.col("p"), F.col("n")), format_percent(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("12.2%", "12.25%"), ("2", "0.50%"), ("4", "1.00%"),
                                        ("100.0%", "100.00%"), ("0", None)]


def test_offset_date_time_text_versus_instant(spark):
    df = _one_col(spark, ["2020-01-02T23:30:00-05:00"])
    row = df.select(lenient_date("v").alias("text_date"),
                    utc_date(F.to_timestamp("v")).alias("instant_date")).first()
    assert (row.text_date, row.instant_date) == (dt.date(2020, 1, 2), dt.date(2020, 1, 3))


def test_lenient_date_of_a_month_with_more_after_it(spark):
    df = _one_col(spark, ["2020-01T10", "2020 x", "2020-02", "2020-13T1", "2020x"])
    got = [r[0] for r in df.select(lenient_date(F.col(df.columns[0]))).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 1, 1), dt.date(2020, 2, 1), None, None]


@pytest.mark.parametrize("bad", ["2020-01-01T00:00:00Z\n", "2020-01-01T00:00:60Z", ""])
def test_malformed_timestamps_fail_whatever_is_read(spark, bad):
    rows = [("2020-01-01T00:00:00Z", None), (None, bad)]
    df = require_iso_timestamps(spark.createDataFrame(rows, "START string, STOP string"), "START", "STOP")
    for read in (df.count, df.select("START").collect):
        with pytest.raises(Exception, match="STOP holds"):
            read()
    assert require_iso_timestamps(df.sparkSession.createDataFrame(rows[:1], "START string, STOP string"), "START", "STOP").count() == 1
