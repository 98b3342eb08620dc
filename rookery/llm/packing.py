"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised where they lie and packed in levels:

1. Each task packs its own pieces, longest first, each into the fullest sequence that still
   has room. Full sequences are final.
2. Underfull sequences become items themselves. Groups of tasks pack theirs again, then
   groups of groups, until one group is left.

After a best-fit pass any two sequences of a group together exceed the capacity, so at most
one is half empty or emptier, and only such a one can still be placed elsewhere. So a group hands
on only its ``HANDED_ON`` emptiest sequences; the rest are final. That bounds every group,
whatever the size of the corpus, and no piece is ever left out.

Defined results: a null text counts as empty; an empty document is one piece holding just
the end mark; repeated rows are packed once each; an empty table gives no rows.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import Memo, ids_and_bytes
from rookery.session import written

CAPACITY = 2048
END_ID = 0
#: Tokens that a task gathers before it packs them, and pieces that it then sends at once; they bound its memory.
TOKENS_AT_ONCE = 8_000_000
PIECES_AT_ONCE = 1000
HANDED_ON = 64
#: Words whose ids a worker remembers, twice over; about 200 bytes each.
WORDS_REMEMBERED = 500_000
GROUPS_MERGED = 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)  # a worker keeps its words for the next task
def word_encoder(tokenizer_file: str, remembered: int = WORDS_REMEMBERED) -> Memo:
    """Maps a word without white space to its ids as little-endian unsigned 32-bit bytes.

    For vocabularies that drop white space and split letters from punctuation, where a
    text's ids are those of its words in turn. A word of letters with closing punctuation is
    looked up in two parts, so that fewer different words need the tokenizer.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = Tokenizer.from_file(tokenizer_file).encode

    def make(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(".,;:!?")
        # Some letters become a letter and a mark, which the vocabulary doesn't split from punctuation.
        if core != text and unicodedata.normalize("NFC", core.lower()).isalpha():
            return memo[core.encode()] + memo[text[len(core):].encode()]
        if word.isalpha() and not word.islower():
            return memo[word.lower()]
        return np.array(encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    memo = Memo(make, remembered)
    return memo


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins, offsets


def _emptiest(fills: np.ndarray, capacity: int) -> np.ndarray:
    """Marks the bins that a group hands on."""
    handed = np.zeros(len(fills), bool)
    handed[np.argsort(fills, kind="stable")[:HANDED_ON]] = True
    return handed & (fills < capacity)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   with_ids: bool = False, remembered: int = WORDS_REMEMBERED) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    and the piece's token ``ids`` if asked for.

    Only documents longer than ``capacity`` are cut; their last piece may be shorter. A smaller number
    of ``remembered`` words saves memory and costs time.
    """
    schema = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), *[("ids", pa.list_(pa.int32()))] * with_ids,
              ("sequence_id", pa.int64()), ("offset", pa.int64()), ("fill", pa.int32()), ("part", pa.int32()),
              ("open", pa.bool_())]
    fields = pa.schema(schema)
    end = np.array([END_ID], "<u4").tobytes()

    def packed(rows: list[tuple], ids: list, number: int, part: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([r[3] for r in rows], np.int64)
        bins, offsets = best_fit(lengths, capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        columns = dict(zip(names, map(list, zip(*rows))))
        columns |= {"sequence_id": (part << 33) + number + bins, "offset": offsets, "fill": fills[bins],
                    "part": np.full(len(rows), part), "open": _emptiest(fills, capacity)[bins]}
        for begin in range(0, len(rows), PIECES_AT_ONCE):
            chosen = slice(begin, begin + PIECES_AT_ONCE)
            arrays = {name: pa.array(values[chosen], fields.field(name).type) for name, values in columns.items()}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(lengths[chosen])]).astype(np.int32)
                arrays["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids[chosen]), "<i4"))
            yield pa.RecordBatch.from_arrays([arrays[f.name] for f in fields], schema=fields)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_encoder(tokenizer_file, remembered), TaskContext.get().partitionId()
        rows, ids, held, number = [], [], 0, 0
        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["raw"]):
                encoded = b"".join(map(words.__getitem__, raw.as_py().split())) + end
                for piece, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    part_ids = encoded[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part_ids) // 4, zlib.crc32(part_ids)))
                    if with_ids:
                        ids.append(part_ids)
                held += len(encoded) // 4
                if held >= TOKENS_AT_ONCE:
                    yield from packed(rows, ids, number, part)
                    number += len(rows)
                    rows, ids, held = [], [], 0
        if rows:
            yield from packed(rows, ids, number, part)

    out = PIECES + ", ids array<int>" * with_ids + ", sequence_id long, offset long, fill int, part int, open boolean"
    pieces = written(ids_and_bytes(docs).mapInArrow(local, out), "packed_pieces")
    result = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "sequence_id", "offset"]
    moved = merge_underfull(pieces.filter("open and offset = 0").select("sequence_id", "fill", "part"), capacity)
    again = (pieces.filter("open").join(moved, "sequence_id")
             .withColumn("offset", F.col("offset") + F.col("shift")).withColumn("sequence_id", F.col("into")))
    return pieces.filter("not open").select(*result).unionByName(again.select(*result))


def merge_underfull(sequences: DataFrame, capacity: int) -> DataFrame:
    """Packs underfull ``sequences (sequence_id, fill, part)`` into one another.

    Returns for each the sequence it went ``into`` and the ``shift`` of its tokens there.
    """
    member = "array<struct<sequence_id: long, shift: long>>"

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        fills = group["fill"].to_numpy(np.int64)
        bins, offsets = best_fit(fills, capacity)
        merged: dict[int, list] = {}
        for b, shift, members in zip(bins.tolist(), offsets.tolist(), group["members"]):
            merged.setdefault(b, []).extend(
                {"sequence_id": m["sequence_id"], "shift": m["shift"] + shift} for m in members)
        total = np.bincount(bins, fills).astype(np.int64)
        return pd.DataFrame({"fill": total, "part": int(group["part"].iloc[0]) // GROUPS_MERGED,
                             "members": [merged[b] for b in range(len(total))], "open": _emptiest(total, capacity)})

    level = sequences.select(
        "fill", "part", F.array(F.struct("sequence_id", F.lit(0).cast("long").alias("shift"))).alias("members"),
        F.lit(True).alias("open"))
    parts = (sequences.agg(F.max("part")).first()[0] or 0) + 1
    final = []
    while True:
        level = written(level.filter("open").groupBy((F.col("part") / GROUPS_MERGED).cast("int").alias("_group"))
                        .applyInPandas(merge, f"fill int, part int, members {member}, open boolean"), "packed_level")
        parts = -(-parts // GROUPS_MERGED)
        if parts == 1:
            final.append(level)
            break
        final.append(level.filter("not open"))
    done = final[0]
    for more in final[1:]:
        done = done.unionByName(more)
    return (done.select(F.col("members")[0]["sequence_id"].alias("into"), F.explode("members").alias("m"))
            .select("m.sequence_id", "into", "m.shift"))
