"""Shared pieces: table access, Arrow row helpers and a bounded word memo."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What counts as white space between words: space, tab, line feed, vertical tab, form feed
# and carriage return. ``bytes.split()`` splits on the same six.
SPACES = r"[\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ids_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes ``raw`` (null text: empty), nothing else, so
    further columns of ``docs`` can have any name."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("raw"))


def in_parts(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for steps that copy a batch's texts several times."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def to_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


class Memo(dict):
    """Remembers ``make(word)`` for recently used words in bounded memory.

    Two generations of at most ``size`` words each: when the young one is full it becomes
    the old one, and words used again move back. Words of more than ``LONGEST`` characters or bytes aren't
    remembered, so ``size`` bounds the memory. Results never depend on what is remembered.
    """

    LONGEST = 64

    def __init__(self, make: Callable, size: int = 500_000):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, word):
        value = self.old.get(word)
        if value is None:
            value = self.make(word)
            if len(word) > self.LONGEST:
                return value
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value
