"""Visits and prescriptions joined as they arrive: the rows of the batch join, across stops, lags and restarts."""

import datetime as dt
import os
import random
from collections import Counter

from clinark.plans.cleaning import clean_encounters, clean_medications
from clinark.streaming import visits

from .factories import encounter, medication, raw


def test_stream_gives_the_batch_join_and_forgets_old_rows(spark, scratch):
    # Made up: 12 months of visits; some prescriptions name another day or visit, and they arrive a month late.
    rng = random.Random(4)
    months = [dt.datetime(2020, 1, 1, 9) + dt.timedelta(30 * k) for k in range(12)]
    seen, given = [], []
    for k, month in enumerate(months):
        days = [month + dt.timedelta(rng.randrange(30)) for _ in range(6)]
        seen.append([encounter(f"e{k}-{j}", "P", START=d, STOP=d) for j, d in enumerate(days)] * rng.choice([1, 2]))
        given.append([medication("p", f"E{k}-{j}", (d + dt.timedelta(rng.choice([0, 0, 1]))).isoformat() + "Z", CODE=rng.randrange(9))
                      for j, d in enumerate(days + days[:2])])
    frames = {t: raw(spark, t, sum(rows, [])) for t, rows in (("encounters", seen), ("medications", given))}
    v, m = clean_encounters(frames["encounters"]), clean_medications(frames["medications"])
    want = v.select(*visits.KEYS, *visits.VISIT).join(m.select(*visits.KEYS, *visits.PRESCRIPTION), list(visits.KEYS), "full")

    source = [os.path.join(scratch, t) for t in ("encounters", "medications")]
    out, ckpt = os.path.join(scratch, "joined"), os.path.join(scratch, "checkpoint")
    raw(spark, "medications", []).write.parquet(source[1])
    kept = []
    for k in range(13):
        if k < 12:
            raw(spark, "encounters", seen[k]).coalesce(1).write.mode("append").parquet(source[0])
        if k:
            raw(spark, "medications", given[k - 1]).coalesce(1).write.mode("append").parquet(source[1])
        if k % 3 == 0:  # a new query on the same checkpoint each time: a stop and restart
            query = visits.start_visits_stream(spark, *source, out, ckpt, max_files_per_trigger=1)
            query.awaitTermination()
            kept.append(query.lastProgress.stateOperators[0].numRowsTotal)
    visits.end_arrivals(spark, *source)
    visits.run_visits_stream_once(spark, *source, out, ckpt)
    visits.run_visits_stream_once(spark, *source, out, ckpt)
    found = spark.read.parquet(out)
    assert found.columns == want.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    assert kept[-1] < (v.count() + m.count()) / 2
