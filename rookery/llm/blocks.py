"""Documents in blocks of text that stay where they are stored, while only hashes of them are exchanged."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import ids_and_bytes, to_batch
from rookery.session import work_path

BLOCK_BYTES = 4_000_000
#: Text for which the number of buckets is chosen.
BUCKET_BYTES = 32_000_000


def stored_blocks(docs: DataFrame, size: int) -> DataFrame:
    """``block, ids, sizes, text``: documents in blocks of compressed text, stored in buckets by ``block``.

    ``size``: bytes of text in all.
    """
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("text", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            text = pa.compress(b"\n".join(texts) + b"\n", "zstd", asbytes=True)
            return to_batch({"block": [number], "ids": [ids], "sizes": [list(map(len, texts))], "text": [text]}, schema)

        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["raw"]):
                ids.append(doc_id)
                texts.append(raw.as_py())
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield block()

    spark, name = docs.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    # With fewer buckets than shuffle partitions, Spark would rather shuffle the text than join by bucket.
    partitions = (spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
                  or spark.conf.get("spark.sql.shuffle.partitions"))
    packed = ids_and_bytes(docs).mapInArrow(pack, "block long, ids array<long>, sizes array<int>, text binary")
    (packed.write.bucketBy(max(int(partitions), size // BUCKET_BYTES), "block")
     .option("path", work_path(spark, "text_blocks")).saveAsTable(name))
    return spark.table(name)


def unpacked(row: dict) -> bytes:
    """A block's documents in a row, each with one more byte behind it."""
    return pa.decompress(row["text"], sum(row["sizes"]) + len(row["sizes"]), "zstd", asbytes=True)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards by range of the hash, so that sorted hashes lie in the order of their shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def shared_hashes(blocks: DataFrame, shards: int, distinct: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``block, parts``: packed bits that tell which of a block's different hashes occur more than once.

    ``distinct`` gives a block's different 64-bit hashes in order, and marks those that count as several already.
    """
    sent = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("several", pa.binary())])
    answer = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("shared", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            hashes, several = distinct(row)
            cuts = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1)).tolist()
            low = hashes.astype("<u4")
            rows = [(s, row["block"], low[a:b].tobytes(), np.packbits(several[a:b]).tobytes())
                    for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if rows:
                yield to_batch(dict(zip(sent.names, zip(*rows))), sent)

    def meet(group: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, "<u4") for x in group["hashes"].to_pylist()]
        marked = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)) for x, h in zip(group["several"].to_pylist(), hashes)]
        ends = np.cumsum(list(map(len, hashes)))[:-1]
        h, several = np.concatenate(hashes), np.concatenate(marked).astype(bool)
        order = np.argsort(h)
        same = h[order][1:] == h[order][:-1]
        several[order[1:][same]] = True
        several[order[:-1][same]] = True
        return pa.table({"block": group["block"], "shard": group["shard"],
                         "shared": pa.array([np.packbits(x).tobytes() for x in np.split(several, ends)], pa.binary())}, answer)

    return (blocks.mapInArrow(send, "shard long, block long, hashes binary, several binary")
            .groupBy("shard").applyInArrow(meet, "block long, shard long, shared binary")
            .groupBy("block").agg(F.collect_list(F.struct("shard", "shared", F.lit(shards).alias("shards"))).alias("parts")))


def shared_marks(hashes: np.ndarray, parts: list[dict]) -> np.ndarray:
    """Which of a block's different hashes, in order, occur more than once, by the ``parts`` of ``shared_hashes``."""
    marks, at = np.zeros(len(hashes), bool), 0
    shard = shard_of(hashes, parts[0]["shards"])
    for part in sorted(parts, key=lambda part: part["shard"]):
        size = int(np.searchsorted(shard, part["shard"], "right")) - at
        marks[at:at + size] = np.unpackbits(np.frombuffer(part["shared"], np.uint8), count=size)
        at += size
    return marks
