"""Random small tables (made up): joins and merges along time equal going through all pairs."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinark.operators import timelines

DAY = dt.date(2020, 1, 1)
PERIODS = "k string, s date, e date, x string"


def day(rng, n=60):
    return None if rng.random() < 0.1 else DAY + dt.timedelta(rng.randrange(n))


def tables(seed):
    rng = random.Random(seed)
    key = lambda: rng.choice(["a", "a", "a", "b", "B", None])
    rows = [(key(), day(rng), k % 7) for k in range(80)]
    periods = []
    for k in range(40):
        start = day(rng)
        end = rng.choice([None, start, start and start + dt.timedelta(rng.choice([-1, 1, 3, 40, 90_000]))])
        periods.append((key(), start, end, rng.choice(["u", "v", None])))
    return rows, periods + periods[:5]


@pytest.mark.parametrize("seed", range(3))
def test_periods_that_cover_a_day(spark, seed):
    rows, periods = tables(seed)
    want = Counter()
    for k, d, n in rows:
        hits = [(k, d, n, s, e, x) for j, s, e, x in periods if k and k == j and None not in (d, s, e) and s <= d <= e]
        want.update(hits or [(k, d, n, None, None, None)])
    got = timelines.join_covering_periods(spark.createDataFrame(rows, "k string, d date, n int"),
                                          spark.createDataFrame(periods, PERIODS), ["k"], "d", "s", "e")
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("seed", range(3))
def test_latest_event_up_to_a_day(spark, seed):
    rows, events = tables(seed)
    want = Counter()
    for k, d, n in rows:
        hits = [(s, x) for j, s, _, x in events if k and k == j and None not in (d, s) and s <= d]
        last = max((s for s, _ in hits), default=None)
        want[k, d, n, last, min((x for s, x in hits if s == last), key=lambda x: x or "", default=None)] += 1
    got = timelines.join_latest(spark.createDataFrame(rows, "k string, d date, n int"),
                                spark.createDataFrame(events, PERIODS).drop("e"), ["k"], "d", "s")
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("seed", range(3))
def test_merged_periods_cover_the_same_days(spark, seed):
    _, periods = tables(seed)
    end_of_time = 100_000
    number = lambda d: (d - DAY).days
    covered, started = {}, Counter()
    for k, s, e, _ in periods:
        if s and k and (e is None or e >= s):
            covered.setdefault(k, set()).update(range(number(s), end_of_time if e is None else number(e) + 1))
            started[k, number(s)] += 1
    rows = timelines.merge_periods(spark.createDataFrame(periods, PERIODS).where("k is not null"), ["k"], "s", "e").collect()
    found = {}
    for r in rows:
        span = range(number(r.period_start), end_of_time if r.period_end is None else number(r.period_end) + 1)
        assert not found.setdefault(r.k, set()) & set(range(span.start - 1, span.stop + 1))  # a free day between periods
        found[r.k].update(span)
        assert r.merged == sum(n for (k, s), n in started.items() if k == r.k and s in span)
    assert found == covered


def test_rows_of_one_patient_are_dealt_to_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(4000).selectExpr("'hot' as k", "date_add(date'2020-01-01', int(id % 400)) as d")
        periods = rows.selectExpr("k", "d as s", "date_add(d, 2) as e").distinct()
        for joined in (timelines.join_covering_periods(rows, periods, ["k"], "d", "s", "e"),
                       timelines.join_latest(rows, periods.drop("e"), ["k"], "d", "s")):
            shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            assert len(shares) >= 6 and max(shares) < sum(shares) / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_tables(spark):
    rows, periods = spark.createDataFrame([], "k string, d date"), spark.createDataFrame([("a", DAY, DAY, "x")], PERIODS)
    assert timelines.join_covering_periods(rows, periods, ["k"], "d", "s", "e").count() == 0
    assert timelines.join_latest(rows, periods, ["k"], "d", "s").count() == 0
    one = spark.createDataFrame([("a", DAY)], "k string, d date")
    assert timelines.join_covering_periods(one, periods.limit(0), ["k"], "d", "s", "e").first()[2:] == (None, None, None)
    assert timelines.merge_periods(periods.limit(0), ["k"], "s", "e").count() == 0
