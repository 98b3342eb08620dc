"""Exact duplicates: texts that are equal once runs of white space count as one space.

Documents are grouped by a 128-bit hash of the normalised text together with the text
itself, so the aggregation compares bytes wherever hashes agree and a collision can't merge
two texts. Copies combine before the shuffle; a text that a third of all rows share
leaves one row per task. The document with the smallest id stays.

Defined results: a null text counts as empty, and all empty texts are copies of each other.
Rows that repeat a ``doc_id`` count towards ``group_size``. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import SPACES


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("norm"))
    keyed = texts.select("doc_id", hash_of(F.col("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256"))
    groups = (texts.groupBy(hash_of(F.col("norm")).alias("hash"), "norm")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"))
    return keyed.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Of rows that repeat a ``doc_id``
    with a text that stays, one stays."""
    kept = mark_copies(docs).filter("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("_id"),
                       F.sha2(normalised(F.col("text")), 256).alias("_sha"))
    same = F.expr("_id <=> _kept_id AND _sha = _kept_sha")
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_sha"]).select("row.*")
