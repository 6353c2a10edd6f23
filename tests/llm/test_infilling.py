import hashlib
import re

from pyspark.sql import functions as F

from clinark.llm import infilling
from clinark.llm.infilling import fill_in_middle, restored

# Made up for the test.
TEXTS = ["", None, "a", "ab", " ", "\n", "Two words", "é ö 漢字 😀 end.", "tabs\tand\r\nlines\n", "holds <M> already", "<S", "P><S> <", "<", ">",
         "x" * 3000 + "!" * 3000, "don't stop; 12,5 % of it!"] + [f"Sentence {k}, with <P and {k * 7} more > words." for k in range(150)]


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_by_hand_and_goes_back(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = fill_in_middle(docs, ["doc_id"]).withColumn("back", restored()).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {k: by_hand(k, t) for k, t in enumerate(TEXTS)}
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_long_texts_take_several_matches(monkeypatch):
    monkeypatch.setattr(infilling, "LONGEST", 4)
    for text in TEXTS:
        assert infilling._ends(text or "") == [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text or ""))]


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(None, "no id"), (5, "same text"), (5, "same text")], "doc_id long, text string")
    docs = docs.withColumns({"Form": F.lit(1), "n": F.lit(2), "prefix_end": F.lit(3)})
    found = fill_in_middle(docs, docs.columns)
    assert found.columns == ["doc_id", "text", "n", "prefix_end", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = found.orderBy("doc_id").collect()
    assert (rows[0].form, rows[0].output, rows[0].n_units) == ("plain", "no id", 3) and rows[1] == rows[2]
    assert fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0


def test_one_python_step(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = fill_in_middle(docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
