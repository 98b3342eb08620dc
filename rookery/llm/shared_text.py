"""Removal of every passage that occurs more than once, with compressed full-text indexes (FM-indexes).

A window is ``LENGTH`` words in a row. Words of windows that occur anywhere else, in the same document too, are removed.

1. Documents are packed into blocks and stored once, in buckets, so that later joins don't move the text.
2. Blocks exchange hashes of short word sequences. Only windows made wholly of sequences that occur twice
   go on. So text around a popular passage stays behind, and copies of the passage look alike.
3. Neighbouring windows with the same smallest hash form a stretch. Equal stretches are counted and sent once, and equal
   windows always meet in one shard.
4. Each shard builds an index: the Burrows-Wheeler transform of its stretches in a wavelet matrix with counts.
   Backward search gives the matching statistics of each streamed stretch, that is how far back from a word the text
   occurs twice. Spans that reach ``LENGTH`` are reported to the blocks.

Words are compared by 64-bit hashes.

Defined results: a null text has no words; rows that repeat a ``doc_id`` are documents of their own, so their text
counts as repeated; rows without an id are treated like others. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.blocks import rows_of, shared_hashes, shared_marks, stored_blocks, unpacked
from rookery.llm.common import to_batch
from rookery.session import written

LENGTH = 35
#: Words in the sequences whose hashes blocks exchange.
GRAM = 12
GRAMS = LENGTH - GRAM + 1
#: Windows in a stretch at most.
STRETCH = 64
#: Text for which the numbers of shards are chosen.
SHARD_BYTES, INDEX_BYTES = 16_000_000, 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def hash_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and a 64-bit polynomial hash of it."""
    text = np.frombuffer(raw, np.uint8)
    space = np.concatenate([[True], _SPACE[text], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(text) + 1, _BASE, np.uint64)
    powers[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[text] * np.cumprod(powers)[:-1])])
    powers[1:] = _INVERSE
    return starts, _mixed((total[ends] - total[starts]) * np.cumprod(powers)[starts])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _joined(h: np.ndarray, more: np.ndarray, width: int) -> np.ndarray:
    """Hashes of sequences of ``width`` and those of the sequences after them, as one each."""
    after = np.zeros(len(h), np.uint64)
    after[:max(0, len(h) - width)] = more[width:]
    return _mixed(h * np.uint64(_BASE) + after)


class Block:
    """The words of several documents in a row, and hashes of their sequences of ``GRAM`` words."""

    def __init__(self, raw: bytes, sizes: list[int]):
        starts, self.words = hash_words(raw)
        offsets = np.cumsum([0, *sizes]) + np.arange(len(sizes) + 1)  # one byte between documents
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(starts))
        two = _joined(self.words, self.words, 1)
        four = _joined(two, two, 2)
        self.grams = _joined(_joined(four, four, 4), four, 8)

    def distinct_grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different hashes in order, which of them each whole sequence has, and how often each occurs."""
        return np.unique(self.grams[self.left >= GRAM], return_inverse=True, return_counts=True)

    def stretches(self, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``start, windows, hash`` of stretches all of whose sequences are ``shared``."""
        wanting = np.zeros(len(self.words) + GRAMS + 1, np.int32)
        wanting[1:len(self.words) + 1][self.left >= GRAM] = ~shared
        wanting = np.cumsum(wanting)
        at = np.flatnonzero((self.left >= LENGTH) & (wanting[GRAMS:GRAMS + len(self.words)] == wanting[:len(self.words)]))
        if not len(at):
            return
        smallest, width = np.concatenate([self.grams, np.full(GRAMS, ~np.uint64(0))]), 1
        while 2 * width <= GRAMS:
            smallest[:-width] = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        anchor = np.minimum(smallest[at], smallest[at + GRAMS - width])
        new = np.concatenate([[True], (np.diff(at) != 1) | (anchor[1:] != anchor[:-1])])
        first = np.flatnonzero(new)
        for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(at)]):
            for part in range(begin, end, STRETCH):
                yield int(at[part]), min(STRETCH, end - part), int(anchor[part] >> np.uint64(1))


class FullTextIndex:
    """Counts occurrences of sequences in ``text``, whose symbols are 0 (between stretches, and last) and up."""

    def __init__(self, text: np.ndarray):
        last = text[np.concatenate([[-1], np.arange(len(text) - 1)])][suffix_order(text)]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])[:-1]
        self.levels, place = [], np.arange(len(self.first))
        begin = np.zeros(len(self.first), np.int64)
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            level = (bit, packed, before, len(ones) - int(before[-1]))
            self.levels.append(level)
            begin = self._down(level, place, begin)
            last = np.concatenate([last[~ones], last[ones]])
        self.begin = begin

    @staticmethod
    def _down(level, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, packed, before, zeros = level
        word, inside = at >> 6, (at & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << inside) - np.uint64(1)))
        return np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol, followed by one of the suffixes from ``low`` to ``high``."""
        both, at = np.concatenate([symbols, symbols]), np.concatenate([low, high])
        for level in self.levels:
            at = self._down(level, both, at)
        at += self.first[both] - self.begin[both]
        return at[:len(low)], at[len(low):]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by ranks of twice the length each time."""
    rank, width, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


def matched_back(index: FullTextIndex, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words up to each of ``ends`` occur at least twice, counted up to ``LENGTH``."""
    found, going = np.zeros(len(ends), np.int64), np.arange(len(ends))
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    for length in range(LENGTH):
        low, high = index.extend(text[ends[going] - length], low, high)
        twice = high - low >= 2
        going, low, high = going[twice], low[twice], high[twice]
        found[going] += 1
        if not len(going):
            break
    return found


def repeated_words(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Marks the words of some stretches in ``text`` that windows cover which occur at least twice.

    All stretches are walked side by side. Where the words up to an end stop matching, every window over them is
    ruled out at once. After a match, the farthest window that still touches it comes next, then nearer ones.
    """
    index = FullTextIndex(text)
    change = np.zeros(len(text) + 1, np.int64)
    last = begins + sizes - 1
    end, matched, resume = begins + LENGTH - 1, np.full(len(begins), -1), np.zeros(len(begins), np.int64)
    going = np.flatnonzero(end <= last)
    while len(going):
        at = end[going]
        length = matched_back(index, text, at)
        hit = length == LENGTH
        np.add.at(change, at[hit] - LENGTH + 1, 1)
        np.add.at(change, at[hit] + 1, -1)
        beyond = at - length + LENGTH  # the first end whose window leaves out the word that broke the match
        won, lost = going[hit], going[~hit]
        nearer = matched[lost] >= 0
        down, on = lost[nearer], lost[~nearer]
        resume[down] = np.where(resume[down] > 0, resume[down], beyond[~hit][nearer])
        end[down] -= 1
        back = down[end[down] == matched[down]]
        end[on] = beyond[~hit][~nearer]
        ruled_out = won[resume[won] > 0]  # everything up to there has been looked at
        fresh = won[resume[won] == 0]
        matched[fresh] = end[fresh]
        end[fresh] = np.where(end[fresh] == last[fresh], last[fresh] + 1, np.minimum(end[fresh] + LENGTH, last[fresh]))
        for lanes in (back, ruled_out):
            end[lanes], matched[lanes], resume[lanes] = resume[lanes], -1, 0
        going = going[end[going] <= last[going]]
    return np.cumsum(change)[:-1] > 0


def cut_stretches(blocks: DataFrame, shared: DataFrame) -> DataFrame:
    """Each block's different stretches: ``block, key, anchor, words`` (their hashes) and ``starts``, where they begin."""
    schema = pa.schema([("block", pa.int64()), ("key", pa.binary()), ("anchor", pa.int64()), ("words", pa.binary()), ("starts", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(unpacked(row), row["sizes"])
            hashes, which, _ = block.distinct_grams()
            marks = shared_marks(hashes, row["parts"])
            found: dict[bytes, tuple[int, list]] = {}
            for start, windows, anchor in block.stretches(marks[which]):
                found.setdefault(block.words[start:start + windows + LENGTH - 1].tobytes(), (anchor, []))[1].append(start)
            rows = [(row["block"], xxhash.xxh3_128_digest(words), anchor, words, np.array(starts, "<i4").tobytes())
                    for words, (anchor, starts) in found.items()]
            for i in range(0, len(rows), 10_000):
                yield to_batch(dict(zip(schema.names, zip(*rows[i:i + 10_000]))), schema)

    return (blocks.join(shared.hint("shuffle_hash"), "block").select("block", "sizes", "text", "parts")
            .mapInArrow(cut, "block long, key binary, anchor long, words binary, starts binary"))


def matched_stretches(distinct: DataFrame) -> DataFrame:
    """``distinct (shard, key, words, places)`` to ``key, removed``: packed bits that tell which of a stretch's words go."""
    schema = pa.schema([("key", pa.binary()), ("removed", pa.binary())])

    def match(group: pa.Table) -> pa.Table:
        words = [np.frombuffer(x, "<u8") for x in group["words"].to_pylist()]
        sizes = np.array(list(map(len, words)))
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(sizes.sum() + len(sizes), np.int64)
        inside = np.ones(len(text), bool)
        inside[begins + sizes] = False
        text[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
        once = group["places"].to_numpy() == 1
        removed = repeated_words(text, begins[once], sizes[once]) if once.any() else np.zeros(len(text), bool)
        whole = np.repeat(~once, sizes + 1)
        bits = [np.packbits(x[:-1]).tobytes() for x in np.split(removed | whole, (begins + sizes + 1)[:-1])]
        return pa.table({"key": group["key"], "removed": pa.array(bits, pa.binary())}, schema)

    return distinct.groupBy("shard").applyInArrow(match, "key binary, removed binary")


def remove_shared_text(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256`` and the ``kept`` words' text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def twice(row: dict) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, counts = Block(unpacked(row), row["sizes"]).distinct_grams()
        return hashes, counts > 1

    blocks = stored_blocks(docs, size)
    shared = shared_hashes(blocks, max(16, size // SHARD_BYTES), twice)
    stretches = written(cut_stretches(blocks, shared), "text_stretches")
    places = (F.octet_length("starts") / 4).cast("long")
    distinct = written(stretches.groupBy("key").agg(F.any_value("anchor").alias("anchor"), F.any_value("words").alias("words"),
                                                    F.sum(places).alias("places")), "distinct_stretches")
    indexed = distinct.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    matched = matched_stretches(distinct.withColumn("shard", F.col("anchor") % max(16, indexed // INDEX_BYTES)))
    removed = stretches.select("block", "key", "starts").join(matched, "key").groupBy("block").agg(
        F.collect_list(F.struct("starts", "removed")).alias("parts"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                        ("kept", pa.string())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            raw, at, begin, out = unpacked(row), 0, 0, []
            kept = np.ones(len(raw) // 2 + STRETCH + LENGTH + 8, bool)
            for part in row["parts"] or ():
                bits = ~np.unpackbits(np.frombuffer(part["removed"], np.uint8)).astype(bool)
                for start in np.frombuffer(part["starts"], "<i4").tolist():
                    kept[start:start + len(bits)] &= bits
            for doc_id, length in zip(row["ids"], row["sizes"]):
                words = raw[at:at + length].split()
                stays = kept[begin:begin + len(words)]
                text = b" ".join(compress(words, stays.tolist()))
                out.append((doc_id, len(words), len(words) - int(stays.sum()), hashlib.sha256(text).hexdigest(), text.decode()))
                at, begin = at + length + 1, begin + len(words)
            yield to_batch(dict(zip(schema.names, zip(*out))), schema)

    return blocks.join(removed.hint("shuffle_hash"), "block", "left").select("ids", "sizes", "text", "parts").mapInArrow(
        finish, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
