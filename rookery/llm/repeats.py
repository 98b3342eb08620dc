"""Removal of passages that repeat an earlier document, with suffix arrays.

Every run of ``LENGTH`` bytes that also starts in a document with a smaller id is removed. To find the
runs without sorting the whole corpus in one place:

1. Documents are stored once in blocks of text, in buckets, so that later joins don't move the text.
2. A run is known by the smallest hash among its short substrings, so equal runs always meet.
   Neighbouring runs mostly share that hash and form one stretch of text. Only hashes are exchanged
   at first; stretches whose hash occurs in one document alone are settled.
3. Each block sends the different texts among its other stretches once, with the smallest document that has
   them, however many places they have there. The places stay at home.
4. Each shard builds suffix arrays over the different texts, by Larsson and Sadakane's refinement with
   doubling depth. Kasai's common prefixes then tell which runs are equal, and the smallest document of
   each is known. A text that is the only one with its hash has nothing to be compared with.
5. A shard with more than ``ARRAY_BYTES`` of text builds several arrays and merges them by binary search.

Defined results: a null text counts as empty; runs never cross documents; rows that repeat a
``doc_id`` don't remove each other's text; a row without an id stays whole. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.blocks import rows_of, shard_of, shared_hashes, shared_marks, stored_blocks, unpacked
from rookery.llm.common import to_batch
from rookery.session import written

LENGTH = 50
SUBSTRING = 16
#: Runs in one stretch at most, and runs looked at together.
STRETCH, AT_ONCE = 64, 200_000
ARRAY_BYTES = 1_000_000
#: Runs of several arrays that are compared together.
MERGED_AT_ONCE = 200_000
#: Text per shard for which the number of shards is chosen.
SHARD_BYTES = 2_000_000
NEVER = np.iinfo(np.int64).max


def smallest_hashes(raw: bytes) -> np.ndarray:
    """For each run of ``LENGTH`` bytes the smallest hash of its substrings."""
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)).copy()
    n = len(raw) - SUBSTRING + 1
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += eight[8:8 + n]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h += eight[SUBSTRING - 8:SUBSTRING - 8 + n]
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    width, step = LENGTH - SUBSTRING + 1, 1
    while 2 * step <= width:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    if width > step:
        h = np.minimum(h[:step - width], h[width - step:])
    return h


class Block:
    """Several documents' text in a row, and its stretches: ``n`` runs from ``start`` of document ``doc`` whose
    substrings have the same smallest ``hash``."""

    def __init__(self, row: dict):
        self.raw = unpacked(row)
        lengths = np.array(row["sizes"], np.int64) + 1
        self.ends = np.cumsum(lengths) - 1
        known = np.array([doc_id is not None for doc_id in row["ids"]])
        ids = np.array([doc_id or 0 for doc_id in row["ids"]], np.int64)
        found = [np.empty((3, 0), np.uint64)]
        for begin in range(0, len(self.raw) - LENGTH + 1, AT_ONCE):
            h = smallest_hashes(self.raw[begin:begin + AT_ONCE + LENGTH - 1])
            at = np.arange(begin, begin + len(h))
            owner = np.searchsorted(self.ends, at)
            inside = np.flatnonzero((at + LENGTH <= self.ends[owner]) & known[owner])
            h, at = h[inside], at[inside]
            first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (np.diff(at) != 1)])[:len(h)])
            size = np.diff(np.append(first, len(h)))
            parts = -(-size // STRETCH)
            within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
            first, size = np.repeat(first, parts) + within, np.minimum(np.repeat(size, parts) - within, STRETCH)
            found.append(np.stack([h[first], at[first].astype(np.uint64), size.astype(np.uint64)]))
        self.hash, start, n = np.concatenate(found, axis=1)
        self.start, self.n = start.astype(np.int64), n.astype(np.int64)
        self.doc = ids[np.searchsorted(self.ends, self.start)]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The different hashes in order, and which of them more than one document has."""
        order = np.argsort(self.hash)
        h, docs = self.hash[order], self.doc[order]
        first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])[:len(h)])
        if not len(first):
            return h, np.zeros(0, bool)
        return h[first], np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)

    def shared(self, parts: list[dict], shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
        """By shard, the stretches whose hash several documents have, the number of each one's text, and the
        different texts."""
        hashes = np.unique(self.hash)
        chosen = np.flatnonzero(shared_marks(hashes, parts)[np.searchsorted(hashes, self.hash)])
        shard = shard_of(self.hash[chosen], shards)
        order = np.argsort(shard, kind="stable")
        chosen, shard = chosen[order], shard[order]
        cuts = np.flatnonzero(np.diff(shard)) + 1
        for places in np.split(chosen, cuts) if len(chosen) else ():
            texts: dict[bytes, int] = {}
            number = [texts.setdefault(self.raw[a:b], len(texts)) for a, b in zip(
                self.start[places].tolist(), (self.start + self.n)[places] + LENGTH - 1)]
            yield int(shard_of(self.hash[places[:1]], shards)[0]), places, np.array(number), list(texts)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each suffix's rank. Sorts by eight bytes, then refines the groups that are
    still tied by the ranks of what follows, doubling the depth each time."""
    n, depth = len(text), 8
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).tobytes()
    key = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    tied = np.flatnonzero(~first | ~np.append(first[1:], True))
    while len(tied):
        suffix = order[tied]
        after = suffix + depth
        # What ends earlier sorts first.
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, n - after) + depth
        key = rank[suffix] * (n + depth + 1) + follow
        by = np.argsort(key)
        suffix, key = suffix[by], key[by]
        order[tied] = suffix
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[suffix] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~first | ~np.append(first[1:], True)]
        depth *= 2
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, enough: int) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the suffix before it, counted up to ``enough``.

    Kasai's rule: one position on, a suffix shares at most one byte less with its neighbour. Many
    stretches of the text are walked side by side.
    """
    n, lane = len(text), 128
    padded = np.concatenate([text, np.zeros(lane + enough + 1, np.uint8)])
    before = np.full(n + lane, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n + lane, np.int64)
    at = np.arange(0, n, lane)
    length = np.zeros(len(at), np.int64)
    for _ in range(lane):
        other = before[at]
        length[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (length < enough))
        while len(going):
            a, b, size = at[going], other[going], length[going]
            same = (padded[a + size] == padded[b + size]) & (np.maximum(a, b) + size < n)
            going = going[same]
            length[going] += 1
            going = going[length[going] < enough]
        shared[at] = length
        length = np.maximum(length - 1, 0)
        at = at + 1
    return shared[:n][order]


def merge_arrays(arrays: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Gives equal runs of several arrays the smallest document of all.

    An array is its text, where its different runs start, in their order, and each one's document. Binary search
    cuts all arrays at the same runs, so that only one range of them is held at a time.
    """
    def runs(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts].view(f"S{LENGTH}").ravel()

    if not arrays:
        return
    step = max(1, MERGED_AT_ONCE // len(arrays))
    limits = np.sort(np.concatenate([runs(text, starts[step::step]) for text, starts, _ in arrays]))[::len(arrays)]
    cuts = [[0, *np.searchsorted(runs(text, starts), limits).tolist(), len(starts)] for text, starts, _ in arrays]
    for ranges in zip(*(zip(c, c[1:]) for c in cuts)):
        keys = [runs(text, starts[a:b]) for (text, starts, _), (a, b) in zip(arrays, ranges)]
        different = np.unique(np.concatenate(keys))
        places = [np.searchsorted(different, k) for k in keys]
        best = np.full(len(different), NEVER)
        for (_, _, docs), (a, b), at in zip(arrays, ranges, places):  # an array has each run once
            best[at] = np.minimum(best[at], docs[a:b])
        for (_, _, docs), (a, b), at in zip(arrays, ranges, places):
            docs[a:b] = best[at]


def first_documents(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run of every stretch of text the smallest document that has it, given that of each
    stretch; and where each stretch's runs begin in that array."""
    runs = np.array([len(x) - LENGTH + 1 for x in texts], np.int64)
    begins = np.concatenate([[0], np.cumsum(runs)])
    result = np.empty(begins[-1], np.int64)
    cuts, size = [0], 0
    for i, text in enumerate(texts):
        if size + len(text) > ARRAY_BYTES and size:
            cuts, size = [*cuts, i], 0
        size += len(text)
    arrays, groups = [], []
    for a, b in zip(cuts, [*cuts[1:], len(texts)]):
        joined = b"".join(texts[a:b])
        text = np.frombuffer(joined, np.uint8)
        offsets = np.cumsum([0, *map(len, texts[a:b - 1])])
        starts = np.repeat(offsets, runs[a:b]) + np.arange(begins[b] - begins[a]) - np.repeat(
            begins[a:b] - begins[a], runs[a:b])
        owner = np.full(len(text), NEVER)
        owner[starts] = np.repeat(docs[a:b], runs[a:b])
        order, rank = suffix_array(text)
        first = common_prefixes(text, order, rank, LENGTH) < LENGTH
        heads = np.flatnonzero(first)
        smallest = np.minimum.reduceat(owner[order], heads)
        group = (np.cumsum(first) - 1)[rank[starts]]
        if len(cuts) > 1:  # the different runs in order, to be searched from the other arrays
            used = np.unique(group)
            group = np.searchsorted(used, group)
            sample = np.empty(len(used), np.int32)
            sample[group] = starts
            arrays.append((text, sample, smallest[used]))
            groups.append((group.astype(np.int32), a, b))
        else:
            result[:] = smallest[group]
    merge_arrays(arrays)
    for (_, _, smallest), (group, a, b) in zip(arrays, groups):
        result[begins[a]:begins[b]] = smallest[group]
    return result, begins


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, as many as ``sizes`` says, in a row."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def first_owners(blocks: DataFrame, shards: int) -> DataFrame:
    """``block, shard, changes, counts, docs``: for the runs of a block's different texts in a shard, in order, the
    smallest document that has each, with equal neighbours counted."""
    sent = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("bytes", pa.int64()), ("lengths", pa.binary()),
                      ("text", pa.binary()), ("hashes", pa.binary()), ("docs", pa.binary())])
    answer = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("changes", pa.int64()), ("counts", pa.binary()),
                        ("docs", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            for shard, places, number, texts in block.shared(row["parts"], shards):
                docs, hashes = np.full(len(texts), NEVER), np.empty(len(texts), "<u4")
                np.minimum.at(docs, number, block.doc[places])
                hashes[number] = block.hash[places].astype("<u4")
                lengths = np.array(list(map(len, texts)), np.uint8)
                yield to_batch({"shard": [shard], "block": [row["block"]], "n": [len(texts)], "bytes": [int(lengths.sum(dtype=np.int64))],
                                "lengths": [_packed(lengths)], "text": [pa.compress(b"".join(texts), "zstd", asbytes=True)],
                                "hashes": [hashes.tobytes()], "docs": [_packed(docs)]}, sent)

    def compare(group: pa.Table) -> pa.Table:
        texts: dict[bytes, int] = {}
        numbers, docs, hashes = [], [], []
        for row in rows_of(group.to_batches()):
            ends = np.cumsum(_unpacked(row["lengths"], row["n"], "u1"), dtype=np.int64).tolist()
            text = pa.decompress(row["text"], row["bytes"], "zstd", asbytes=True)
            numbers.append(np.array([texts.setdefault(text[a:b], len(texts)) for a, b in zip([0, *ends], ends)]))
            docs.append(_unpacked(row["docs"], row["n"], "<i8"))
            hashes.append(np.frombuffer(row["hashes"], "<u4"))
        smallest, known = np.full(len(texts), NEVER), np.empty(len(texts), np.uint32)
        number = np.concatenate(numbers)
        np.minimum.at(smallest, number, np.concatenate(docs))
        known[number] = np.concatenate(hashes)
        _, which, times = np.unique(known, return_inverse=True, return_counts=True)
        several = times[which] > 1
        runs = np.array(list(map(len, texts))) - LENGTH + 1
        first = np.repeat(smallest, runs)
        if several.any():
            first[np.repeat(several, runs)] = first_documents([x for x, s in zip(texts, several) if s], smallest[several])[0]
        begins, out = np.cumsum(runs) - runs, []
        for block, number in zip(group["block"].to_pylist(), numbers):
            found = first[_ranges(begins[number], runs[number])]
            new = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            out.append((block, group["shard"][0].as_py(), len(new), _packed(np.diff(np.append(new, len(found))).astype("<i4")),
                        _packed(found[new])))
        return pa.Table.from_batches([to_batch(dict(zip(answer.names, zip(*out))), answer)])

    return (blocks.mapInArrow(send, "shard long, block long, n long, bytes long, lengths binary, text binary, hashes binary, docs binary")
            .groupBy("shard").applyInArrow(compare, "block long, shard long, changes long, counts binary, docs binary"))


def repeated_bytes(block: Block, parts: list[dict], owners: list[dict], shards: int) -> np.ndarray:
    """Marks the bytes of a block that runs of earlier documents cover."""
    gone = np.zeros(len(block.raw) + LENGTH, np.int32)
    by_shard = {part["shard"]: part for part in owners}
    for shard, places, number, texts in block.shared(parts, shards):
        part = by_shard[shard]
        first = np.repeat(_unpacked(part["docs"], part["changes"], "<i8"), _unpacked(part["counts"], part["changes"], "<i4"))
        runs = np.array(list(map(len, texts))) - LENGTH + 1
        n = block.n[places]
        earlier = first[_ranges((np.cumsum(runs) - runs)[number], n)] < np.repeat(block.doc[places], n)
        gone[_ranges(block.start[places], n)[earlier] + LENGTH] = 1
    gone = np.cumsum(gone, dtype=np.int32)  # for each byte, the runs that start LENGTH or more bytes before it
    return gone[LENGTH:] > gone[:-LENGTH]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and the removed
    ``spans`` as byte positions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(16, size // SHARD_BYTES)
    blocks = stored_blocks(docs, size)
    shared = written(shared_hashes(blocks, shards, lambda row: Block(row).distinct()), "shared_hashes")
    marked = blocks.join(shared.hint("shuffle_hash"), "block", "left")
    owners = first_owners(marked.filter("parts IS NOT NULL").select("block", "ids", "sizes", "text", "parts"), shards).groupBy("block").agg(
        F.collect_list(F.struct("shard", "changes", "counts", "docs")).alias("owners"))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            gone = (repeated_bytes(block, row["parts"], row["owners"], shards) if row["owners"]
                    else np.zeros(len(block.raw), bool))
            sizes = np.array(row["sizes"], np.int64)
            begins = block.ends - sizes
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            starts, stops = edges[::2], edges[1::2]
            before = np.concatenate([[0], np.cumsum(gone)])
            n_removed, cuts = before[block.ends] - before[begins], np.searchsorted(starts, np.append(begins, len(gone)))
            kept = np.frombuffer(block.raw, np.uint8)[~gone].tobytes()
            hashes = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(
                (begins - before[begins]).tolist(), (block.ends - before[block.ends]).tolist())]
            shift = np.repeat(begins, np.diff(cuts))
            spans = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(starts - shift), pa.array(stops - shift)], fields=list(span)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(n_removed), pa.array(np.diff(cuts)), pa.array(hashes, pa.string()),
                 spans], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return marked.join(owners.hint("shuffle_hash"), "block", "left").select("ids", "sizes", "text", "parts", "owners").mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                 "spans array<struct<start: long, stop: long>>")
