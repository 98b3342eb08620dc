"""Secret scans: find candidate strings, then let a random forest remove the false positives.

A candidate is a value assigned to a name such as ``password``, of any length and with any characters;
a password in a connection string; or a run of at least ``SHORTEST`` key characters that holds a digit or
mixed case, together with the further parts of a dotted token. The forest judges it by its length, how
usual its character transitions are, how much of it words of the corpus cover, whether it is part of a
path or address, and the words before it.

It is trained on labelled findings. ``seed_label`` provides labels where none are at hand:
unmistakable key formats, assigned values and passwords in connection strings are secrets, also next to
a colon or dot; other plain numbers and words, and parts of addresses, are not. Training takes at most ``FINDINGS``
different values of each label, chosen by a hash. Words and character transitions are counted over all
texts, and scanning covers every text whole.

Defined results: null and empty texts have no findings. Without labelled findings of both kinds there is no
forest; then every candidate counts as a secret, the safe side, unless ``seed_label`` rules it out.
Repeated rows are each scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import to_batch
from rookery.session import written

SHORTEST = 16
NEAR = 100  # characters before a candidate that are looked at
FINDINGS = 5_000
WORDS = 5_000
TREES, DEPTH, CUTS = 25, 6, 16
MASK = "[SECRET]"

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % SHORTEST, re.ASCII)
FURTHER_PARTS = re.compile(r"(?:\.[A-Za-z0-9_-]{6,})+", re.ASCII)
EARLIER_PARTS = re.compile(r"(?:[A-Za-z0-9_-]{2,}\.)+$", re.ASCII)
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
WORD = "[a-z]{4,}"
KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9A-Za-z-]{10,}"
                        r"|eyJ[\w-]{5,}(\.[\w-]+){1,4}|SG\.[\w-]{22}\.[\w-]{43}")
NAME = (r"(?i:pass(?:word|wd|phrase|code)|(?<![a-z])pass|pwd|token|secret|credentials?|(?:api|access|private)[ _-]?key"
        r"|auth(?:orization)?|bearer)(?:[A-Z_-][\w-]{0,20}|[0-9]+)?(?![a-z])")
NAMED = re.compile(NAME + r"[\"'\]]{0,2}\s*(?:[=:>]{1,2}\s*)?(?i:(?:bearer|basic)\s+)?[\"']?$")
ASSIGNED = re.compile(NAME + r"[\"'\]]{0,2}\s*[=:>]{1,2}\s*(?i:(?:bearer|basic)\s+)?[\"']?$")
NAME_ENDS = re.compile(NAME + r"[\"'\]]{0,2}\s*$")
ASSIGNS = re.compile(r"[=:>]{1,2}")
VALUE = re.compile(r"""[ \t]*(?i:(?:bearer|basic)[ \t]+)?(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|([^\s"'<>]+))""")
LOGIN = re.compile(r"""://[^\s/:@]*:(?![0-9]+/)((?:(?!://)[^\s"'<>])+)@""")
IN_LOGIN = re.compile(r"://[^\s/:@]*:$")
PLAIN_WORD = re.compile(r"[A-Za-z]?[a-z]*[.,;:!?)]*")
IN_ADDRESS = re.compile(r"[@./\\:]$|^[@.\\/:][A-Za-z0-9]")


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of whatever may be a secret; they can overlap."""
    for m in LOGIN.finditer(text):
        yield m.span(1)
    for m in ASSIGNS.finditer(text):
        if NAME_ENDS.search(text[max(0, m.start() - NEAR):m.start()]) and (value := VALUE.match(text, m.end())):
            start, end = value.span(value.lastindex)
            yield start, start + len(text[start:end].rstrip(",;)]}") if value.lastindex == 3 else text[start:end])
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if text[end:end + 1] == "." and (more := FURTHER_PARTS.match(text, end)):
            end = more.end()
        if text[start - 1:start] == "." and (more := EARLIER_PARTS.search(text[max(0, start - NEAR):start])):
            start -= len(more[0])
        if MIXED.search(text[start:end]):
            yield start, end


def candidates(text: str) -> list[tuple[int, str, str, str]]:
    """``start, value, before, after`` of each candidate, in order and without overlaps."""
    found, done = [], 0
    for start, end in sorted(spans(text), key=lambda span: (span[0], -span[1])):
        start = max(start, done)
        if start < end:
            found.append((start, text[start:end], text[max(0, start - NEAR):start], text[end:end + 3]))
            done = end
    return found


def seed_label(value: str, before: str, after: str) -> int | None:
    """1 for an unmistakable secret, 0 for what can't be one, None where a person would have to look."""
    if KEY_FORMAT.fullmatch(value) or (IN_LOGIN.search(before) and after[:1] == "@"):
        return 1
    if ASSIGNED.search(before):
        if before[-1:] in tuple("\"'") or not PLAIN_WORD.fullmatch(value):
            return 1
        return 0 if re.match(r"\s[a-z]", after) else None  # "the secret: keep going" is a sentence
    both = re.search("[0-9]", value) and re.search("[A-Za-z]", value)
    if not both or "." in value or IN_ADDRESS.search(before) or IN_ADDRESS.search(after):
        return 0
    return 1 if NAMED.search(before) else None


class WordStatistics:
    def __init__(self, words: Iterable[str], pairs: Iterable[tuple[str, int]]):
        """``words``: the most frequent ones; ``pairs``: two letters each, and how often they follow."""
        self.words = set(words)
        counts = np.ones((128, 128))
        for pair, n in pairs:
            counts[ord(pair[0]), ord(pair[1])] += n
        self.transition = np.log(counts / counts.sum(1, keepdims=True))

    def features(self, value: str, before: str, after: str) -> list[float]:
        letters = np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8)
        covered, at = 0, 0
        while at < len(value):
            size = next((n for n in range(min(12, len(value) - at), 3, -1) if value[at:at + n].lower() in self.words), 0)
            covered, at = covered + size, at + (size or 1)
        assigned = bool(ASSIGNED.search(before) or (IN_LOGIN.search(before) and after[:1] == "@"))
        return [len(value), self.transition[letters[:-1], letters[1:]].mean() if len(letters) > 1 else 0.0, covered / len(value),
                not assigned and bool(IN_ADDRESS.search(before) or IN_ADDRESS.search(after) or value.count("/") > 1),
                assigned or bool(NAMED.search(before)), before[-1:] in tuple("\"'=:"),
                sum(map(str.isdigit, value)) / len(value), sum(map(str.isupper, value)) / len(value),
                len(set(value)) / len(value), assigned, bool(KEY_FORMAT.fullmatch(value)),
                bool(PLAIN_WORD.fullmatch(value) and re.match(r"\s[a-z]", after))]


class Forest:
    """Binary classification trees on bootstrap samples, with a random choice of features at each node."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(TREES):
            some = rng.integers(0, len(x), len(x))
            self.trees.append(self._grow(x[some], y[some], DEPTH, rng))

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator):
        """A leaf is its share of secrets; a node is ``feature, cut, at most, above``."""
        if depth == 0 or len(np.unique(y)) < 2:
            return float(y.mean())
        best = None
        for feature in rng.choice(x.shape[1], 3, replace=False).tolist():
            for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS, endpoint=False))).tolist():
                low = x[:, feature] <= cut
                n = low.sum()
                if 0 < n < len(y):
                    a, b = y[low].mean(), y[~low].mean()
                    impurity = n * a * (1 - a) + (len(y) - n) * b * (1 - b)
                    if best is None or impurity < best[0]:
                        best = impurity, feature, cut, low
        if best is None:
            return float(y.mean())
        _, feature, cut, low = best
        return feature, cut, self._grow(x[low], y[low], depth - 1, rng), self._grow(x[~low], y[~low], depth - 1, rng)

    def score(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


class SecretModel:
    def __init__(self, words: WordStatistics, findings: list[tuple[str, str, str, int]]):
        """``findings``: value, what is before and after it, and 1 for a secret."""
        self.words = words
        y = np.array([f[3] for f in findings], float)
        both = len(set(y.tolist())) == 2
        self.forest = Forest(np.array([words.features(*f[:3]) for f in findings], float), y) if both else None

    def score(self, value: str, before: str, after: str) -> float:
        if self.forest is None:
            return float(seed_label(value, before, after) != 0)
        return self.forest.score(self.words.features(value, before, after))

    def secrets(self, text: str) -> list[tuple[int, str, float]]:
        return [(start, value, score) for start, value, *near in candidates(text)
                if (score := self.score(value, *near)) >= 0.5]


def seed_findings(docs: DataFrame, limit: int = FINDINGS) -> list[tuple[str, str, str, int]]:
    """Findings that ``seed_label`` can label: at most ``limit`` different values of each label, chosen by
    a hash."""
    schema = pa.schema([("value", pa.string()), ("before", pa.string()), ("after", pa.string()), ("label", pa.int32())])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*near, label) for text in batch["text"].to_pylist() for _, *near in candidates(text or "")
                     if (label := seed_label(*near)) is not None]
            yield to_batch(dict(zip(schema.names, zip(*found))) if found else dict.fromkeys(schema.names, []), schema)

    rows = docs.select("text").mapInArrow(labelled, "value string, before string, after string, label int")
    different = written(rows.groupBy("label", "value").agg(F.min(F.struct("before", "after")).alias("near"))
                        .select("value", "near.before", "near.after", "label"), "secret_findings")
    return [tuple(r) for label in (0, 1)
            for r in different.filter(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(limit).collect()]


def count_words(docs: DataFrame) -> WordStatistics:
    """The most frequent words, and the letter pairs of all words, over all texts."""
    words = written(docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "secret_words")
    top = words.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    at = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    pairs = words.select("word", "n", at.alias("at")).groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("pair")).agg(F.sum("n").alias("n"))
    return WordStatistics([r.word for r in top], [tuple(r) for r in pairs.collect()])


def train(docs: DataFrame, findings: list[tuple[str, str, str, int]] | None = None) -> SecretModel:
    return SecretModel(count_words(docs), seed_findings(docs) if findings is None else findings)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """One row per secret: ``doc_id, start`` (characters before it), ``length``, its first four
    characters as ``hint``, and the forest's ``score``."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("hint", pa.string()),
                        ("score", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, start, len(value), value[:4], score)
                     for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                     for start, value, score in model.secrets(text or "")]
            yield to_batch(dict(zip(schema.names, zip(*found))) if found else dict.fromkeys(schema.names, []), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scanned, "doc_id long, start long, length int, hint string, score double")


def without_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """All documents with all their columns; secrets in ``text`` are replaced by ``MASK``."""
    def masked(text: str | None, found: list[tuple[int, str, float]]) -> str | None:
        for start, value, _ in reversed(found):
            text = text[:start] + MASK + text[start + len(value):]
        return text

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(text, model.secrets(text or "")) for text in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            columns = [*batch.columns[:at], pa.array(texts, batch.schema.field(at).type), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(cleaned, docs.schema)
