import itertools

import pytest
from pyspark.sql import functions as F

from clinark.llm.mixing import mix, route, source_targets


def test_targets_share_by_weight_up_to_twice_the_size():
    got = source_targets([("b", 100), (None, 1000), ("a", 10), ("c", 0)])
    # a: 3, b: 1, c: 2, NULL: 3; 1,665 words in all.  a and c are full, then b and NULL share 1 to 3.
    assert got == {"a": 20.0, "c": 0.0, "b": 200.0, None: 1445.0}
    assert source_targets([]) == {}


def flow_cost(taken, sizes):
    return sum(max(0, t - s) for t, s in zip(taken, sizes))


def test_flow_is_cheapest(spark):
    patterns = {("a",): 4, ("a", "b"): 3, ("b", "c"): 2, ("c",): 1}
    targets = {"a": 3.0, "b": 4.0, "c": 4.0}
    used = route(patterns, targets)
    best = None
    for taken in itertools.product(*[range(2 * n + 1) for n in patterns.values()]):
        a, ab, bc, c = taken
        if any(a <= 3 and c + y <= 4 and a + x == 3 and (ab - x) + (bc - y) == 4 and c + y == 4
               for x in range(ab + 1) for y in range(bc + 1)):
            cost = flow_cost(taken, patterns.values())
            best = cost if best is None else min(best, cost)
    assert sum(used.values()) == pytest.approx(11)
    assert flow_cost(used.values(), patterns.values()) == pytest.approx(best)


def test_mix_comes_near_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(id % 37 as int))").alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 5) end").alias("source"),
        F.lit(1).alias("size"))
    run = lambda: mix(docs, F.array("source"), F.col("doc_id"))
    rows = run().groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
                                       F.first("source_size").alias("held"), F.max("copies").alias("most")).collect()
    assert len(rows) == 7
    for r in rows:
        assert r.size == r.held and r.most <= 2
        assert abs(r.taken - r.target) <= 37
    assert sorted(run().select("doc_id", "copies").collect()) == sorted(run().select("doc_id", "copies").collect())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "x  y\n", "a"), (1, "x  y\n", "a")],
                                 "doc_id long, text string, source string")
    rows = mix(docs, F.array("source"), F.col("doc_id")).collect()
    assert sorted(r["size"] for r in rows) == [0, 0, 2, 2]
    assert mix(docs.limit(0), F.array("source"), F.col("doc_id")).count() == 0
