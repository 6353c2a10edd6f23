import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from clinark.llm import resampling
from clinark.llm.resampling import Interned, resample


def brute(docs, target, longest=1, buckets=10_000, percent=10):
    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    place = lambda g: crc32(g.encode()) % buckets
    s = Counter(place(g) for _, t in docs for g in grams(t)[1])
    t = Counter(place(g) for text in target for g in grams(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows, able = {}, []
    for k, text in docs:
        n, found = grams(text)
        weight = sum(gain(place(g)) for g in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[k] = [len(found), weight, score, None]
        able += [(-score, k)] if n >= 20 else []
    for rank, (_, k) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[k][3] = rank
    return {k: tuple(r) for k, r in rows.items()}


def made_up():
    rng = random.Random(5)
    words = ["Alpha", "beta", "don't", "12.5", "é", "漢字", "x_y", "The", "end.", *(f"w{k}" for k in range(300))]
    docs = [None, "", "...", "A", "one two"] + [" ".join(rng.choices(words, k=rng.choice([5, 19, 20, 80, 400]))) for _ in range(200)]
    return list(enumerate(docs)), [" ".join(rng.choices(words[:60], k=30)) for _ in range(20)] + [None]


def test_equals_scoring_by_hand(spark):
    docs, target = made_up()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for options in ({}, {"longest": 3, "buckets": 50, "percent": 35}, {"percent": 0}, {"percent": 100}):
        got = {r[0]: tuple(r)[1:] for r in resample(df, items, **options).collect()}
        assert got == brute(docs, target, **options)


def test_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda b: len(b) % 2)
    words = [random.Random(k).choice(["a", "b", "cc", "dd", "eee", "fff", "a"]) for k in range(60)]
    data, ends = np.frombuffer("".join(words).encode(), np.uint8), np.cumsum([len(w) for w in words])
    table = Interned(data, ends - [len(w) for w in words], ends, 10_000)
    assert len({*zip(words, table.slot.tolist())}) == len(set(words)) == len(set(table.slot.tolist()))
    assert all(table.count[s] == words.count(w) and table.bucket[s] == crc32(w.encode()) % 10_000 for w, s in zip(words, table.slot.tolist()))


def test_odd_rows(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as score", "2 as rank", "3 as id")
    rows = {(r.doc_id, r.score is None, r.rank) for r in resample(docs, docs.limit(0), percent=100).collect()}
    assert rows == {(None, True, None), (1, False, 1), (1, False, 2), (2, False, None)}
    assert resample(docs.limit(0), docs).count() == 0
