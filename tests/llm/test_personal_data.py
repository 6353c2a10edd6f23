import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinark.llm.personal_data import _identifiers, base_spans, find_personal_data, learn_patterns, redacted

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    """The same by the plain forms."""
    good = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
            lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m)),
            lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, form in enumerate(FORMS) for m in re.finditer(form, text) if good[k](m[0]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "ü", "@", ".", "-", "+", " ", "(", ")", "1", "25", "256", "4111 1111 1111 1111",
                                 "555", "\n", "x@y.z", "1.2.3.4", "+1 (2"]), max_size=14).map("".join))
def test_base_equals_plain_forms(text):
    assert base_spans(text) == plain(text)


def test_patterns_find_unseen_identifiers(spark):
    # Made-up people and numbers, for the test.
    known = [(k, f"words here; customer phone +1 (555) 010-{1000 + k} was noted") for k in range(12)]
    rows = known + [(50, "é customer phone 0800-CALL-77 was noted"), (51, "part 0800-CALL-88 is sold"), (52, None), (53, ""),
                    (54, "write to a.b@mail.example now or call +49 (30) 1234567"), (54, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("old"))
    found = find_personal_data(docs, ["doc_id", "text", "spans"]).withColumn("clean", redacted()).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    clean = {r.doc_id: r.clean for r in found if r.text}
    assert clean[0] == "words here; customer phone [PHONE] was noted"
    assert clean[50] == "é customer phone [PHONE] was noted"
    assert clean[51] == "part 0800-CALL-88 is sold"
    assert clean[54] == "write to [EMAIL] now or call [PHONE]"
    assert [len(r.base) for r in found if r.doc_id == 50] == [0]
    assert find_personal_data(docs.limit(0), ["doc_id"]).count() == 0


def test_patterns_find_digit_groups_and_words_without_digits(spark):
    # Made-up people and numbers, for the test.
    texts = [f"customer phone +1 (555) 010-{1000 + k} was noted" for k in range(12)]
    texts += [f"please mail to user{k}@host.example for help" for k in range(12)]
    more = {"customer phone 0800 555 1234 was noted": "customer phone [PHONE] was noted",
            "customer phone (555) 010-1234 was noted": "customer phone [PHONE] was noted",
            "please mail to jane@intranet for help": "please mail to [EMAIL] for help",
            "please mail to everyone for help": "please mail to everyone for help",
            "sold 0800 555 1234 parts": "sold 0800 555 1234 parts"}
    docs = spark.createDataFrame([(t,) for t in [*texts, *more]], "text string")
    found = find_personal_data(docs, ["text"]).select("text", redacted().alias("clean")).collect()
    assert {r.text: r.clean for r in found if r.text in more} == more


def test_a_pattern_around_two_kinds_marks_the_first_by_name(spark):
    rows = [(f"{kind}{k}", "call _ now", kind) for kind in ("phone", "card") for k in range(20)]
    for order in (rows, rows[::-1]):
        evidence = spark.createDataFrame(order, "value string, pattern string, kind string").repartition(5)
        assert [r.marks for r in learn_patterns(evidence).collect()] == ["card"]


def test_very_long_runs_are_linear():
    assert base_spans("1" * 200_000 + "a" * 200_000 + "@" * 1000 + "+1" + " " * 200_000) == []
    assert _identifiers("1 " * 200_000 + "1a", []) == []
