"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the text has as a whole.
Here each document is encoded once. The tokens' lengths give their spans, and a sorted
interval join assigns them to sections. A token that crosses a boundary counts for the section that
holds most of its bytes, on a tie the earliest; so the counts add up to the document's.

Defined results: a null or empty text has one empty section without tokens. Repeated rows
are each counted. An empty table gives no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import to_batch

#: How the byte-level vocabulary cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTED = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("stop", pa.int64()),
                     ("n_tokens", pa.int64()), ("n_crossing", pa.int64())])


def load_encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def allot(ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross a boundary.

    ``ends``: where each token ends, in bytes; ``starts``: where each section starts, rising
    from 0. Sections may be empty and tokens may span several.
    """
    begins = np.concatenate([[0], ends])[:-1]
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    crossing = np.flatnonzero(first != last)
    for t in crossing.tolist():
        edges = np.concatenate([[begins[t]], starts[first[t] + 1:last[t] + 1], [ends[t]]])
        first[t] += int(np.argmax(np.diff(edges)))
    n = len(starts)
    return np.bincount(first, minlength=n), np.bincount(first[crossing], minlength=n)


def line_starts(raw: bytes) -> np.ndarray:
    """Each line is a section, its line feed included."""
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(raw)]]).astype(np.int64)


def count_section_tokens(docs: DataFrame, rank_file: str, fields: list[str] | None = None) -> DataFrame:
    """One row per section: ``doc_id, section, start, stop`` (bytes), ``n_tokens`` and how many of
    those cross into a neighbour (``n_crossing``).

    The sections are the lines of ``text``, or with ``fields`` those columns in turn, encoded as
    one text (null: empty).
    """
    texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in fields or ["text"]]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*texts).alias("text"),
                       F.array(*map(F.octet_length, texts)).alias("sizes"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        size = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        for batch in batches:
            out: dict[str, list] = {name: [] for name in COUNTED.names}
            for doc_id, text, sizes in zip(batch["doc_id"].to_pylist(), batch["text"], batch["sizes"]):
                text = text.as_py()
                raw = text.encode()
                starts = np.cumsum([0, *sizes.as_py()[:-1]]) if fields else line_starts(raw)
                whole, crossing = allot(np.cumsum(size[encoding.encode_to_numpy(text, disallowed_special=())]), starts)
                n = len(starts)
                out["doc_id"] += [doc_id] * n
                out["section"] += range(n)
                out["start"] += starts.tolist()
                out["stop"] += [*starts[1:].tolist(), len(raw)]
                out["n_tokens"] += whole.tolist()
                out["n_crossing"] += crossing.tolist()
            yield to_batch(out, COUNTED)

    return rows.mapInArrow(counted, "doc_id long, section int, start long, stop long, n_tokens long, n_crossing long")
