import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from clinark.llm import groups, near_duplicates as nd
from clinark.operators.components import components


def brute(texts):
    """Component and set size of every document, by comparing all pairs."""
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[k] = set(runs)
    label = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in texts}


def corpus():
    # Made up for the test: random words, with copies that change a few of them.
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyzuvw") + rng.choice("klmnop")
    base = [[word() for _ in range(rng.choice([3, 8, 60, 150]))] for _ in range(40)]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "One  two\tthree four", "Ä b c d e f", "ä b c d e f"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 4, 12])):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def check(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df).collect()}
    assert got == brute(texts)


def test_equals_all_pairs(spark):
    check(spark, corpus())


def test_large_nodes_and_clusters_are_split(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_ROWS", 4)
    monkeypatch.setattr(nd, "DEEPEST", 5)
    monkeypatch.setattr(nd, "TILE_ROWS", 3)
    check(spark, corpus())


def test_large_groups_of_near_copies_cost_in_proportion(spark, monkeypatch):
    """All copies end in one group, and few rows are looked at more than once."""
    compared, plain = [], groups.by_group
    monkeypatch.setattr(groups, "by_group", lambda df, *rest: (compared.append(df.count()), plain(df, *rest))[1])
    seen = {}
    for size in (200, 2000):
        rows = spark.range(size).select("id", F.lit(1).alias("node"), F.lit(size // 20).cast("long").alias("parts"))
        compared.clear()
        found = groups.connected(rows, "node", lambda t: pa.table({"a": t["id"], "b": [t["id"][0].as_py()] * t.num_rows}), "test")
        assert found.select("component").distinct().collect() == [(0,)] and found.count() == size
        seen[size] = sum(compared)
    assert seen[2000] < 11 * seen[200] and seen[200] < 200 * 2


def test_connected_equals_all_pairs(spark):
    """Rows link when they are close, so that most links cross the parts of a group."""
    rng = random.Random(8)
    rows = [(k, rng.randrange(3), rng.randrange(400)) for k in range(300)]
    near = lambda x, y: abs(x - y) <= 2

    def work(t):
        pairs = [(a, b) for a, x in zip(*(t[c].to_pylist() for c in ("id", "value")))
                 for b, y in zip(*(t[c].to_pylist() for c in ("id", "value"))) if a > b and near(x, y)]
        return pa.table({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}) if pairs else None

    df = spark.createDataFrame(rows, "id long, node int, value int").withColumn("parts", F.lit(6).cast("long"))
    got = dict(groups.connected(df, "node", work, "test").collect())
    label = {k: k for k, _, _ in rows}
    for a, m, x in rows:
        for b, n, y in rows:
            if m == n and near(x, y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {k: got.get(k, k) for k in label} == label


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)],
                               "doc_id long, text string")
    rows = nd.near_duplicates(df).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(None, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True)]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(9, k) for k in range(10, 60)] + [(5, 5), (None, 5), (7, 9)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 100 for k in chain}, **{k: 7 for k in [7, 9, *range(10, 60)]}}
