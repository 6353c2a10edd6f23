import os

from pyspark.sql import functions as F

from clinark.llm import runs
from clinark.llm.language import identify_language, train_language_model
from clinark.llm.quality import score_quality, train_quality_model

ODD = [(None, None, None), (1, "", "en"), (2, "12 -- 34 !", None), (3, "the " * 50_000, "en"), (3, "the thing", "en"), (4, "É", "fr")]


def test_languages_of_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = runs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert right > 0.95


def test_quality_of_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = runs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    rates = dict(found.groupBy("quality").agg(F.avg("predicted")).collect())
    assert rates[1] > 0.95 and rates[0] < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    for model in (train_language_model(docs), None):
        rows = {r.text: r for r in identify_language(docs, model, docs.columns).collect()}
        assert {rows[t].lang_pred for t in (None, "", "12 -- 34 !")} == {"und"}
        assert all(0 <= r.score <= 1 for r in rows.values())
        assert rows["É"].lang_pred == ("fr" if model else "und")
    assert train_language_model(docs.limit(0)) is None
    labels = spark.createDataFrame([(1, 0), (3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    for model in (train_quality_model(docs, labels), train_quality_model(docs, labels.limit(0))):
        rows = score_quality(docs, model, ["doc_id"]).collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
        assert score_quality(docs.limit(0), model, ["doc_id"]).count() == 0
