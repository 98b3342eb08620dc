"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every result
to the shared folder and reads it back as the next stage's documents, so a lost executor costs
one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import exact_copies, jobs, language, near_copies, packing, secret_scan
from rookery.llm.common import DOCUMENT_COLUMNS, table
from rookery.session import written

#: Below this probability a text is no language that the corpus teaches.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; a missing ``lang`` is filled in."""
    return language.with_language(docs, language.train(docs), LEAST_SCORE).select(DOCUMENT_COLUMNS)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_copies.without_copies(docs).select(DOCUMENT_COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_copies.without_near_copies(docs).select(DOCUMENT_COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted again."""
    cleaned = secret_scan.without_secrets(docs.select(DOCUMENT_COLUMNS), secret_scan.train(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    # Workers of earlier stages still hold memory, so fewer words are remembered here.
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), with_ids=True, remembered=75_000)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
