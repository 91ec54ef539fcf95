"""From raw documents to token ids: filter by language, deduplicate, decontaminate, tokenize.

Every stage takes (spark, documents, folder) and works on all documents that
the stage before it kept. All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm import bpe, decontaminate, exact_dedup, language, near_dedup
from dqforge.llm.shared import staged, table


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped`` (one column of ids); a null id is never dropped."""
    gone = staged(dropped.toDF("dropped_id").where("dropped_id IS NOT NULL").distinct(), "dropped-documents")
    return documents.join(gone, documents["doc_id"] == gone["dropped_id"], "left_anti")


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    found = language.classify(documents, language.train(documents))
    return _without(documents, found.where(F.col("lang_pred") == language.UNDETERMINED).select("doc_id"))


def drop_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(documents, exact_dedup.find_copies(documents).where("NOT kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return _without(documents, near_dedup.find_near_copies(documents).where("doc_id != class_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return _without(documents, decontaminate.find_leaks(documents, table(spark, folder, "benchmark")).select("doc_id"))


def encode_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with digests that let a reader check them."""
    return bpe.tokenize(documents, bpe.read_vocabulary(spark))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, folder), f"pipeline-{name}")
    return documents
