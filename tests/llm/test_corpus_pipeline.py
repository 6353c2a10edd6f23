import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_chain(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(out.columns)
    rows = out.count()
    assert 0.5 * docs.count() < rows <= docs.count() and out.select("doc_id").distinct().count() == rows
    assert out.where(F.col("text").rlike(r"[a-z0-9]@mail[0-9]\.")).isEmpty()


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "one two three", "en", None, 13), (2, "one two three", "en", None, 13),
         (None, "quite another text", None, "a", None), (2, "Other words with 1.2.3.4 in them", "en", "a", 5)],
        "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {c: F.lit("x") for c in ("spans", "row_key", "id", "score", "pattern", "text__digest")})
    spark.createDataFrame([(1, "nothing of this kind")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for empty in (False, True):
        at = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, at, str(tmp_path))
            if name != "mixing":
                assert out.columns == docs.columns, name
            out.write.parquet(f"{tmp_path}/{name}-{empty}")
            at = spark.read.parquet(f"{tmp_path}/{name}-{empty}")
        assert empty or {r.text for r in at.collect()} <= {"one two three", "quite another text", "Other words with [IP] in them"}


def test_all_documents_stay_where_no_language_is_known(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words here", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 2
