import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clinark.llm import words
from clinark.llm.contamination import DOCUMENTS_PER_ITEM_SQL, documents_per_item, find_contamination, without_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(text, items, window):
    words = WORD.findall(lower(text or ""))
    hit, named = set(), set()
    for name, item in items:
        own = WORD.findall(lower(item or ""))
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    named.add(name)
    return len(words), len(hit), sorted(str(x) for x in named if x is not None)


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: random texts over few words, so that windows repeat and overlap.
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["on", "Über", "it", "is", "a1", "É"]) for _ in range(n))
    items = [(1, say(30)), (2, say(12)), (3, "it is, it"), (4, None), (5, " .. "), (None, say(11)), (11, say(10)), (12, say(10))]
    docs = [None, "", "...", "it is it", "IT  IS\nit.", items[0][1], items[0][1] + "! " + items[1][1], "x " * 50 + items[6][1].upper()]
    docs += [say(rng.randrange(40)) for _ in range(30)] + [say(20) + " " + items[k % 3][1][5:] + say(9) for k in range(20)]
    return docs, items


@pytest.mark.parametrize("keep", [["doc_id"], ["doc_id", "text"]])
@pytest.mark.parametrize("block_chars", [10_000, 90])
def test_equals_plain_search(spark, texts, block_chars, keep):
    docs, items = texts
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    found = find_contamination(table, spark.createDataFrame(items, "item_id long, text string"), keep, window=6,
                               block_chars=block_chars)
    assert found.columns == [*keep, "n_words", "n_hit", "spans", "items"]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {k: brute(t, items, 6) for k, t in enumerate(docs)}


def test_spans_cut_whole_passages(spark):
    docs = spark.createDataFrame([(1, "Ää before. One two three, four! after", "x"), (None, None, None)],
                                 "doc_id long, text string, items string")
    bench = spark.createDataFrame([(7, "one TWO three four")], "item_id long, text string")
    rows = find_contamination(docs, bench, docs.columns, window=3).withColumn("text", without_spans()).collect()
    assert {r.text for r in rows} == {"Ää before. ! after", None}
    assert {tuple(r["items"]) for r in rows} == {("7",), ()}


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, bench, ["doc_id"]).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(one, bench, ["doc_id"]).select(F.col("n_hit"), "n_words").collect() == [(0, 2)]


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_documents_per_item(spark, texts, block_chars):
    # Made up for the test: whole items within other text, in other case and with other marks between words.
    docs, items = texts
    items = [*items, (1, "it is, it"), (20, "È\u0301a \u0661x"), (21, "a_b"), (22, "not there at all")]
    docs = [*docs, "so \u00abÈ\u0301A\u2014\u0661X\u00bb", "a b", "ab", "a-B a b", None]
    docs += [f"{docs[3]} {t.upper().replace(' ', ' - ')}\n{t}" for _, t in items if t]
    found = documents_per_item(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    said = found.toPandas()
    plain = duckdb.connect()
    for name, rows in (("documents", list(enumerate(docs))), ("benchmark", items)):
        plain.execute(f"CREATE TABLE {name} ({'doc_id' if name == 'documents' else 'item_id'} BIGINT, text VARCHAR)")
        plain.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
    key = lambda r: (r[0] is None, r)
    got = sorted(((None if i != i else int(i), int(n)) for i, n in said.itertuples(index=False)), key=key)
    assert got == sorted(plain.execute(DOCUMENTS_PER_ITEM_SQL).fetchall(), key=key)
    assert (21, 3) in got and (22, 1) in got and (5, 0) in got


def test_very_long_texts_hash_alike_in_pieces(monkeypatch):
    text = np.frombuffer(("ab " * 9 + "averylongwordindeed" * 3 + " ab  c averylongwordindeed").encode(), np.uint8)
    offsets = np.array([0, 5, 5, len(text)])
    whole = words.word_hashes(text, offsets, words.SPACED)
    words._powers.cache_clear()
    monkeypatch.setattr(words, "SLICE_BYTES", 7)
    pieces = words.word_hashes(text, offsets, words.SPACED)
    words._powers.cache_clear()
    assert [x.tolist() for x in whole] == [x.tolist() for x in pieces]
