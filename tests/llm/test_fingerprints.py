import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinark.llm import fingerprints as fp

from .test_near_duplicates import brute, corpus


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up():
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.choice([1, 7, 90, 600]))) for _ in range(60)]
    return [None, "", "é", "漢字 😀 x", *texts, texts[7], texts[7].upper(), texts[9] + " more words at the end"]


@pytest.mark.parametrize("parts", [1, 7])
def test_every_document_meets_its_edit_and_the_next_one(spark, parts):
    texts = made_up()
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.doc_id: r for r in fp.compare_with_edits(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = sorted(zip(ids, (t or "" for t in texts)))
    assert len(found) == len(order)
    prints = {}
    for (k, text), (_, after) in zip(order, order[1:] + order[:1]):
        r, half = found[k], len(text) // 2
        changed = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert prints.setdefault(text.lower(), r.fingerprint) == r.fingerprint
        for other, near in ((changed, r.near_edited), (after, r.near_next)):
            a, b = shingle_set(text), shingle_set(other)
            assert abs(near - (len(a & b) / len(a | b) if a or b else 1)) < 0.2


def test_fingerprints_do_not_depend_on_neighbours(monkeypatch):
    texts = made_up()
    alone = [fp.fingerprint(pa.array([t]))[0] for t in texts]
    monkeypatch.setattr(fp, "STRETCH", 64)
    assert fp.fingerprint(pa.array(texts)) == alone
    assert alone[:2] == [b"", b""] and {len(x) for x in alone[2:]} == {fp.PERMUTATIONS}


def test_banded_groups_equal_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = {k: c for k, (_, c) in brute(texts).items()}
    sizes = list(want.values())
    assert dict(fp.similar_documents(docs).collect()) == {k: c for k, c in want.items() if sizes.count(c) > 1}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c"), (2, None)], "doc_id int, text string").withColumn("part", F.lit("x"))
    rows = [(r.doc_id, r.n_chars, round(r.near_next, 1)) for r in fp.compare_with_edits(docs).collect()]
    assert sorted(rows, key=str) == [(1, 3, 0.0), (1, 3, 1.0), (2, 0, 0.0), (None, 1, 0.0)]
    assert fp.compare_with_edits(docs.limit(0)).count() == fp.similar_documents(docs.limit(0)).count() == 0
    assert [r.near_next for r in fp.compare_with_edits(docs.where("doc_id = 2")).collect()] == [1.0]
