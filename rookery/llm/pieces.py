"""SentencePiece encoding and decoding by a search for the sequence that merging would give.

Spaces are written as the mark ``▁``, with one more in front. Characters outside the vocabulary are
spelled as their bytes.

A merge-based vocabulary doesn't minimise the sum of scores, so no weights are added up. A piece may
follow another one only if merging the two pieces' characters would give back these two. A sequence
whose neighbours all pass is what merging gives for the whole text, so there is just one, and no
position is searched twice.

No piece has a mark behind another character, and none joins, say, letters and punctuation. So paths
are found word by word, where a word ends before any character that no piece joins to it, and frequent
words are remembered.

Defined results: null and empty texts have no pieces and decode to an empty text. Repeated rows
are each encoded. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rookery.llm.common import Memo

MARK = "▁"
NEVER = -np.inf


class PieceTransducer:
    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = "  ﬁ　 ½\n"
        if model.normalize(probe) != MARK + probe.replace(" ", MARK):
            raise ValueError("only vocabularies that keep characters as they are can be compiled")
        ids = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.coded = {self.names[i]: np.array(i, "<i4").tobytes() for i in plain}
        self.score = {self.names[i]: model.get_score(i) for i in plain}
        self.byte_ids = {int(self.names[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self.spelled = [b""] * len(self.names)
        for i in plain:
            self.spelled[i] = self.names[i].replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            self.spelled[i] = bytes([value])
        self.longest = max(map(len, self.coded))
        self.word = word_pattern(self.coded)
        self.follows = Memo(self.stay_apart, 100_000)
        self.words = Memo(self.shortest_path, 150_000)

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging gives back the two pieces of ``pair`` from their characters: neighbours merge while
        some two are a piece, the best score first, then leftmost."""
        left, right = pair
        score, parts, border = self.score.get, [*left, *right], len(left)
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            at = scores.index(best)
            if at == border - 1:  # across the border
                return False
            border -= at < border
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return len(parts) == bool(left) + bool(right)

    def shortest_path(self, word: str) -> bytes:
        """Ids of the one sequence whose neighbours all pass, as little-endian 32-bit integers.

        The longest piece is tried first. A place that no piece leads on from is given up for good, as only
        one sequence of passing neighbours leads there.
        """
        coded, follows = self.coded, self.follows
        path, at, end, given_up = [""], 0, min(len(word), self.longest), set()
        while at < len(word):
            piece = word[at:end]
            # A single character outside the lexicon is spelled as its bytes.
            if (piece in coded or end == at + 1) and end not in given_up and follows[path[-1], piece]:
                path.append(piece)
                at, end = end, min(len(word), end + self.longest)
                continue
            end -= 1
            while end == at:
                given_up.add(at)
                end = at - 1
                at -= len(path.pop())
        return b"".join([coded.get(piece) or self.spell(piece) for piece in path[1:]])

    def spell(self, text: str) -> bytes:
        return np.array([self.byte_ids[b] for b in text.encode()], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, self.word.findall(MARK + text.replace(" ", MARK))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that the normaliser put in front."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "replace")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Finds the longest runs of characters that ``pieces`` join, with the marks in front."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        for a, b in pairwise(piece.lstrip(MARK)):
            one, other = sorted((group.get(a, {a}), group.get(b, {b})), key=len)
            if one is not other:
                other |= one
            group |= dict.fromkeys(one | {b}, other)
    runs = {id(joined): f"[{re.escape(''.join(sorted(joined)))}]+" for joined in group.values()}
    return re.compile(f"{MARK}*(?:{'|'.join([*runs.values(), f'[^{MARK}]'])})|{MARK}+")


@lru_cache(maxsize=1)  # a worker keeps its words for the next task
def load_transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the text's piece ``ids``, and ``text_sha256`` to compare a decoded text with."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model_file)
        for batch in batches:
            found = [transducer.encode(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, batch["text_sha256"]], names=["doc_id", "ids", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(
        encoded, "doc_id long, ids array<int>, text_sha256 string")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` and the ``text`` that its piece ``ids`` spell."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model_file)
        for batch in batches:
            flat = batch["ids"].flatten().to_numpy()
            ends = np.cumsum([0, *batch["ids"].value_lengths().to_pylist()]).tolist()
            # One document's ids at a time, as a list of numbers takes ten times the memory of their array.
            texts = [transducer.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    rows = encoded.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    return rows.mapInArrow(decoded, StructType([*rows.schema.fields, StructField("text", StringType())]))


def check_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, its piece ``ids``, the ``decoded_sha256`` of the text they spell and
    whether that is the document's own text (``spelled``). A text that holds the mark itself is
    not: the mark decodes to a space."""
    rows = decode_pieces(encode_pieces(docs, model_file), model_file).withColumn("decoded_sha256", F.sha2("text", 256))
    return rows.select("doc_id", "ids", "decoded_sha256", (F.col("decoded_sha256") == F.col("text_sha256")).alias("spelled"))
