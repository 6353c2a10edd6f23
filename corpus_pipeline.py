"""Turn a raw document collection into a training corpus, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before
kept, and the folder with the other tables.  All but the last return the
columns they were given.  ``run`` stores every stage's result in the shared
checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinark.llm import contamination, language, mixing, near_duplicates, personal_data
from clinark.sources.parquet import stored


def _held(docs: DataFrame) -> DataFrame:
    """The documents under names that no operator adds."""
    return docs.select(*[F.col(f"`{c}`").alias(f"doc_{c}") for c in docs.columns])


def _given(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    types = {f.name: f.dataType for f in docs.schema}
    return found.select(*[changed.get(c, F.col(f"`doc_{c}`")).cast(types[c]).alias(c) for c in docs.columns])


def _retold(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The documents with a new text, and its length where there were spans to change."""
    size = F.when(F.size("spans") > 0, F.length("new_text")).otherwise(F.col("doc_n_chars"))
    return _given(found.withColumn("new_text", text), docs, text=F.col("new_text"), n_chars=size)


def _row_key() -> Column:
    """Identifies a document by id and text, so that repeated rows count as copies and reused ids don't."""
    return F.xxhash64("doc_doc_id", "doc_text")


def _second_key() -> Column:
    """Tells documents apart whose first key is the same by chance, as a few in ten billion are."""
    return F.xxhash64(F.lit(2), "doc_text", "doc_doc_id")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` gets the recognised one where it was NULL.

    Where no document says its language there is nothing to learn from, and all stay.
    """
    model = language.train_language_model(docs)
    if model is None:
        return docs
    held = _held(docs)
    judged = language.identify_language(held, model, held.columns, "doc_text")
    return _given(judged.where(F.col("lang_pred") != language.UNKNOWN), docs, lang=F.coalesce("doc_lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and of equal rows; texts that are NULL or have no words are no copies of each other."""
    held = _held(docs).withColumns({"row_key": _row_key(), "second_key": _second_key()})
    keep = near_duplicates.near_duplicates(held, "row_key", "doc_text").where("kept").select("row_key")
    return _given(held.join(keep, "row_key", "left_semi").dropDuplicates(["row_key", "second_key"]), docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document of which nothing is left goes.

    Equal texts are cut alike; a NULL or empty text stays.
    """
    held, benchmark = _held(docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_contamination(held, benchmark, held.columns, "doc_text").where("n_hit = 0 or n_hit < n_words")
    return _retold(found, docs, contamination.without_spans("doc_text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, in equal texts alike; a NULL or empty text stays."""
    held = _held(docs)
    found = personal_data.find_personal_data(held, held.columns, "doc_text")
    return _retold(found, docs, personal_data.redacted("doc_text"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mix and ``copies``, how often each is read.

    Documents without words are never read.
    """
    mixed = mixing.mix(_held(docs), F.array("doc_source"), _row_key(), "doc_text").where("copies > 0")
    return mixed.select(*[F.col(f"`doc_{c}`").alias(c) for c in docs.columns if c.lower() != "copies"], "copies")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal-data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
