"""The operators applied to stored tables, as named jobs ``(spark, data_dir) -> DataFrame``.

Tokenizer files are found in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import (exact_copies, language, near_copies, packing, perplexity, pieces, repeats, secret_scan,
                         shared_text, token_counts, url_rules)
from rookery.llm.common import table

URL_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as best-fit packing finds."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents")
    unseen = language.held_out(F.col("doc_id"))
    model = language.train(docs.filter(~unseen))
    return language.identify(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every line of every document, counted from whole-document encodings."""
    return token_counts.count_section_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's URL held against the allow and block rules."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they spell its text."""
    return pieces.check_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return exact_copies.mark_copies(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near copies."""
    return near_copies.mark_near_copies(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document held against the word rules and its language's perplexity band."""
    return perplexity.judge_quality(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document."""
    docs = table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once anywhere."""
    return shared_text.remove_shared_text(table(spark, data_dir, "documents")).drop("kept")
