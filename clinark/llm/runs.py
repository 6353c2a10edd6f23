"""Named jobs over a folder of documents, pages and vectors: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinark.llm import contamination, fingerprints, infilling, language, main_text as pages, mixing, near_duplicates as near
from clinark.llm import personal_data as pii, quality, resampling, secrets, similar_vectors as vectors, urls
from clinark.llm.scan import in_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = language.train_language_model(documents.where(~in_fold()))
    out = language.identify_language(documents, model, ["doc_id"])
    return out.select("doc_id", in_fold().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = quality.train_quality_model(documents, _table(spark, folder, "labels").where(~in_fold()))
    out = quality.score_quality(documents, model, ["doc_id"])
    return out.select("doc_id", in_fold().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = contamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_contamination_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents hold each benchmark item."""
    return contamination.documents_per_item(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one to keep."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"), ["doc_id"])
    places = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "source", "text"), F.array("source"), F.col("doc_id"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(_table(spark, folder, "pages"), ["page_id", "url"])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly parallel vectors of the same label that every vector belongs to."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Strings in all documents that may be secrets, and whether they are taken for ones."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, compared with those of an edited version and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged to train infilling; digests stand for the texts."""
    found = infilling.fill_in_middle(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored(), 256).alias("restored_sha256"))
