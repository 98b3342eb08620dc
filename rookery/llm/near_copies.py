"""Near duplicates by SimHash, found by meeting in the middle.

If two 64-bit fingerprints differ in at most ``2r`` bits, some value lies within ``r`` bits of
both. So every fingerprint emits all values within half the distance, and fingerprints that
share a value are near. For a distance of 4 that takes 2,081 values each over all 64 bits.

To emit fewer, the bits are cut into three segments. Of four differing bits at most two lie
in some two segments together, so the same step over those two segments needs only distance
2: one flipped bit a side, 131 values for the three choices. Colliding pairs are then
verified over all 64 bits. Values shared by more than ``FEW`` fingerprints are dense clusters;
their members go through the full 64-bit step instead. There every collision is a true link, so
a chain through the group replaces its pairs. Rows stay linear in the input and no link is lost.

Defined results: null, empty and blank texts have fingerprint zero and are linked like any
other. Equal fingerprints meet as one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookery.llm.common import ids_and_bytes
from rookery.llm.graph import components
from rookery.session import written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
FEW = 16
SEGMENTS = [(0, 22), (22, 43), (43, 64)]
HASHES_AT_ONCE = 100_000


def simhash(raw: bytes, words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the XXH64 values of all runs of ``words`` words, repeats included."""
    tokens = raw.lower().split()  # both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(tokens) - words + 1)
    last = (ends - 1)[min(words, len(tokens)) - 1:]
    spans = list(zip(starts[:n].tolist(), last.tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` with the fingerprint as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x.as_py(), words) for x in batch["raw"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "bits"])

    return ids_and_bytes(docs).mapInArrow(hashed, "doc_id long, bits long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(bits: list[int], radius: int) -> list[int]:
    """All masks with at most ``radius`` of the given bits set."""
    return [_signed(sum(1 << b for b in some)) for r in range(radius + 1) for some in combinations(bits, r)]


def _constants(values) -> F.Column:
    """A constant array; as one string, since thousands of literals are slow to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _near_values(prints: DataFrame, radius: int, segmented: bool) -> DataFrame:
    """The values ``near`` that each fingerprint emits: ``keep`` leaves some bits out, ``flip``
    changes others and marks the segment left out."""
    if segmented:
        outside = [[b for b in range(64) if not lo <= b < hi] for lo, hi in SEGMENTS]
        masks = [(_signed(sum(1 << b for b in rest)), flip ^ _signed(1 << lo))
                 for (lo, _), rest in zip(SEGMENTS, outside) for flip in _ball(rest, radius)]
    else:
        masks = [(-1, flip) for flip in _ball(list(range(64)), radius)]
    keeps, flips = map(_constants, zip(*masks))
    return prints.select("bits", F.posexplode(flips).alias("i", "flip")).select(
        F.col("bits").bitwiseAND(F.get(keeps, F.col("i"))).bitwiseXOR(F.col("flip")).alias("near"), "bits")


def _meet(prints: DataFrame, radius: int, max_bits: int, segmented: bool) -> DataFrame:
    """Links ``a, b`` between fingerprints that share a value; rows with a null ``b`` name
    members of dense clusters."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_left, bits_left = np.empty(0, np.int64), np.empty(0, np.int64)
        dense = None  # the value whose group has outgrown FEW, with its first members reported

        def result(a, b) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

        def paired(key: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not segmented:
                same = key[1:] == key[:-1]
                yield result(pa.array(bits[:-1][same]), pa.array(bits[1:][same]))
                return
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
            sizes = np.diff(np.append(starts, len(key)))
            many = np.repeat(sizes > FEW, sizes)
            if many.any():
                members = np.unique(bits[many])
                yield result(pa.array(members), pa.nulls(len(members), pa.int64()))
            key, bits = key[~many], bits[~many]
            for step in range(1, FEW):
                same = np.flatnonzero(key[step:] == key[:-step])
                if not len(same):
                    break
                a, b = bits[same], bits[same + step]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
                yield result(pa.array(a[near]), pa.array(b[near]))

        for batch in batches:
            key, bits = batch["near"].to_numpy(), batch["bits"].to_numpy()
            if dense is not None:  # more of a group that is already known to be dense
                more = key == dense
                if more.any():
                    yield result(pa.array(np.unique(bits[more])), pa.nulls(len(np.unique(bits[more])), pa.int64()))
                key, bits = key[~more], bits[~more]
                if not len(key):
                    continue
                dense = None
            key, bits = np.concatenate([key_left, key]), np.concatenate([bits_left, bits])
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
            yield from paired(key[:cut], bits[:cut])
            key_left, bits_left = key[cut:], bits[cut:]
            if segmented and len(key_left) > FEW:
                yield from paired(key_left, bits_left)
                dense, key_left, bits_left = key_left[0], key_left[:0], bits_left[:0]
            elif not segmented:
                yield from paired(key_left, bits_left)
                key_left, bits_left = key_left[-1:], bits_left[-1:]
        yield from paired(key_left, bits_left)

    return _near_values(prints, radius, segmented).repartition("near").sortWithinPartitions("near").mapInArrow(links, "a long, b long")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``prints (bits)`` within ``max_bits`` of one
    another, directly or through others."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: two balls of half the distance meet in the middle")
    if max_bits != 4:  # the segments are laid out for a distance of 4
        return _meet(prints, max_bits // 2, max_bits, segmented=False)
    found = written(_meet(prints, 1, max_bits, segmented=True).distinct(), "simhash_links")
    dense = found.filter("b IS NULL").select(F.col("a").alias("bits"))
    return found.filter("b IS NOT NULL").unionByName(_meet(dense, 2, max_bits, segmented=False))


def mark_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links."""
    prints = written(fingerprints(docs, words), "simhash_fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    joined = components(link_fingerprints(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    members = distinct.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their component, with all their columns."""
    dropped = (mark_near_copies(docs, words, max_bits).filter("NOT doc_id <=> component_id")
               .select(F.col("doc_id").alias("_dropped_id")))
    return docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(dropped["_dropped_id"]), "left_anti")
