import random

from clinark.llm.secrets import candidates, find_secrets


def documents(spark):
    # Made-up keys and words, for the test.
    rng = random.Random(2)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = []
    for k in range(120):
        rows.append((k, f"é set key AKIA{pick('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 16)} now", "conf/app"))
        rows.append((1000 + k, f"the extraordinarily{pick('abc', 3)} long word {pick('0123456789', 16)} counts", "prose"))
    rows += [(2000 + k, f"set key {pick('ABCDEFGHJKMNPQRSTVWX23456789', 22)} now", "conf/app") for k in range(9)]
    return rows + [(None, None, None), (3000, "", None), (3001, "a" * 100_000 + " b", None)]


def test_unknown_forms_are_found_and_words_left(spark):
    docs = spark.createDataFrame(documents(spark), "doc_id long, text string, source string")
    rows = find_secrets(docs).collect()
    assert len(rows) == 120 + 240 + 9 + 1
    assert all(r.secret for r in rows if 2000 <= r.doc_id < 3000 or r.doc_id < 1000)
    assert not any(r.secret for r in rows if 1000 <= r.doc_id < 2000 or r.doc_id == 3001)


def test_candidates_and_their_neighbours(spark):
    text = 'Password=0123456789abcdefXY== and token = "ABCDEFGH01234567", end'
    rows = candidates(spark.createDataFrame([(1, text, "p")], "doc_id long, text string, source string")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, "p", "0123456789abcdefXY==", 1.0, "password", "and"), (1, 1, "p", "ABCDEFGH01234567", 1.0, "token", "end")]


def test_short_passwords_are_found(spark):
    # Made-up passwords, for the test.
    texts = ['password = "hunter2"', "the db_password: Tr0ub4dor&3xyz.", '{"pwd": "s3cret!,(x)"}', "colour = green", "no hunter2 here"]
    docs = documents(spark) + [(4000 + k, t, "conf/app") for k, t in enumerate(texts)]
    rows = find_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")).where("doc_id >= 4000").collect()
    assert {(r.doc_id - 4000, r.value, r.secret) for r in rows} == {
        (0, "hunter2", True), (1, "Tr0ub4dor&3xyz", True), (2, "s3cret!,(x)", True), (3, "green", False)}


def test_digests_in_prose_are_no_secrets(spark):
    # Made-up keys and digests, for the test.
    rng = random.Random(8)
    digest = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    docs = documents(spark) + [(5000 + k, f'Then set api_key = "{digest()}" in the settings.', "conf/app") for k in range(60)]
    prose = ["fixed in commit {}", "The sha1 checksum {} is right.", "see revision {}, please"]
    docs += [(6000 + k, prose[k % 3].format(digest()), "conf/app") for k in range(9)]
    rows = find_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")).where("doc_id >= 5000").collect()
    assert len(rows) == 69 and all(r.secret == (r.doc_id < 6000) for r in rows)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
