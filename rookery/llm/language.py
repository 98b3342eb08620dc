"""Language identification by a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read a text's lower-cased UTF-8 bytes, one from each side. Together
they give every byte a probability for each language; a document's probability pools those of
its letters. Texts are read whole, in runs of ``RUN`` bytes that are computed side by side.

The network is trained here, in numpy, by backpropagation through time. It learns from at
most ``TEXTS_PER_LANGUAGE`` excerpts of ``EXCERPT`` characters for each language, chosen by a hash, so
fitting costs the same at any corpus size; predictions cover every document.

Defined results: a null text, or one without a letter, is ``und`` with score 0. Repeated rows are
each judged. Without any labelled text there is nothing to learn, and every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.common import in_parts

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 500
EXCERPT = 400
RUN = 64
UNITS = 8
EPOCHS = 4
BATCH = 256
RUNS_AT_ONCE = 1024
RATE = 0.01
#: Texts that a task judges at once; they are copied several times.
TEXTS_AT_ONCE = 1000

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


class ByteTagger:
    """Parameters, by direction (0 forward, 1 backward) and target (0 update gate, 1 reset gate,
    2 candidate): ``table`` holds what each input byte adds, ``loop`` what the previous state adds.
    A gate is ``(1 + tanh) / 2``."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng, k = np.random.default_rng(seed), len(languages)
        self.languages = languages
        self.weights = {
            "table": rng.normal(0, 0.3, (2, 3, 256, UNITS)).astype(np.float32),
            "loop": rng.normal(0, 0.2, (2, 3, UNITS, UNITS)).astype(np.float32),
            "out": rng.normal(0, 0.2, (2, UNITS, k)).astype(np.float32),
            "bias": np.zeros(k, np.float32)}

    def states(self, side: int, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``data``: (RUN, runs), in reading order of this side."""
        table, loop = self.weights["table"][side], self.weights["loop"][side]
        h = np.zeros((data.shape[1], UNITS), np.float32)
        out = np.empty((*data.shape, UNITS), np.float32)
        x, g = np.empty((2, 3, data.shape[1], UNITS), np.float32)
        for t in range(len(data)):
            if trace is not None:
                x, g = np.empty((2, 3, data.shape[1], UNITS), np.float32)
            table.take(data[t], 1, x, "clip")
            np.matmul(h, loop, g)
            gates, n = x[:2], x[2]
            gates += g[:2]
            np.tanh(gates, gates)
            gates += 1
            gates *= 0.5
            z, r = gates
            n += r * g[2]
            np.tanh(n, n)
            if trace is not None:
                trace.append((h, z, r, n, g[2]))
            h = np.subtract(h, n, out[t])
            h *= z
            h += n
        return out

    def log_probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """(languages, RUN, runs); ``back`` in reading order of the text."""
        out = self.weights["out"]
        scores = out[0].T @ ahead.reshape(-1, UNITS).T + out[1].T @ back.reshape(-1, UNITS).T
        scores += self.weights["bias"][:, None]
        scores -= scores.max(0)
        scores -= np.log(np.exp(scores).sum(0))
        return scores.reshape(-1, *ahead.shape[:2])

    def gradients(self, data: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes; ``label``: one per run."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        traces: tuple[list, list] = ([], [])
        read = (data, data[::-1])
        states = [self.states(side, read[side], traces[side]) for side in (0, 1)]
        error = np.exp(self.log_probabilities(states[0], states[1][::-1]))
        error[label, :, np.arange(data.shape[1])] -= 1
        error /= data.size
        grads["bias"] += error.sum((1, 2))
        for side in (0, 1):
            wrong = error[:, ::-1] if side else error
            grads["out"][side] = np.tensordot(states[side], wrong, ((0, 1), (1, 2)))
            back, loop = np.zeros((data.shape[1], UNITS), np.float32), w["loop"][side]
            inputs = np.empty((3, *data.shape, UNITS), np.float32)
            for t in range(len(data) - 1, -1, -1):
                h, z, r, n, g = traces[side][t]
                back = back + wrong[:, t].T @ w["out"][side].T
                dn = back * (1 - z) * (1 - n * n)
                dz = back * (h - n) * 2 * z * (1 - z)
                dr = dn * g * 2 * r * (1 - r)
                inputs[:, t] = dz, dr, dn
                through = np.stack([dz, dr, dn * r])
                grads["loop"][side] += h.T @ through
                back = back * z + (through @ loop.transpose(0, 2, 1)).sum(0)
            flat, order = read[side].ravel(), np.argsort(read[side].ravel(), kind="stable")
            seen, first = np.unique(flat[order], return_index=True)
            grads["table"][side][:, seen] = np.add.reduceat(inputs.reshape(3, -1, UNITS)[:, order], first, 1)
        return grads

    def fit(self, data: np.ndarray, label: np.ndarray, seed: int = 1) -> None:
        """Adam over shuffled batches; ``data``: (runs, RUN)."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(EPOCHS):
            order = rng.permutation(len(data))
            for at in range(0, len(data), BATCH):
                some, step = order[at:at + BATCH], step + 1
                for k, g in self.gradients(np.ascontiguousarray(data[some].T), label[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (RATE * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def judge(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its pooled probability."""
        data, owner = runs_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts))
        for at in range(0, len(data), RUNS_AT_ONCE):
            some = np.ascontiguousarray(data[at:at + RUNS_AT_ONCE].T)
            scores = self.log_probabilities(self.states(0, some), self.states(1, some[::-1])[::-1])
            counted = IS_LETTER[some]
            np.add.at(total, owner[at:at + RUNS_AT_ONCE], (scores * counted).sum(1).T)
            np.add.at(letters, owner[at:at + RUNS_AT_ONCE], counted.sum(0))
        pooled = np.exp(total / np.maximum(letters, 1)[:, None])
        pooled /= pooled.sum(1, keepdims=True)
        best = pooled.argmax(1)
        return [self.languages[i] for i in best], pooled[np.arange(len(texts)), best]


def runs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``RUN`` (zeros behind the end), and each row's text."""
    counts = np.array([-(-len(x) // RUN) for x in texts], np.int64)
    data = np.frombuffer(b"".join(x.ljust(n * RUN, b"\0") for x, n in zip(texts, counts.tolist())), np.uint8)
    return data.reshape(-1, RUN), np.repeat(np.arange(len(texts)), counts)


def train(docs: DataFrame) -> ByteTagger | None:
    """Learns from the texts with a known ``lang``; None if there are none."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", F.xxhash64(F.col("doc_id")).alias("order"), F.lower("text").alias("text"))
    start = 1 + F.pmod("order", F.greatest(F.lit(1), F.length("text") - EXCERPT)).cast("int")
    excerpts = known.select("lang", "order", F.substring("text", start, F.lit(EXCERPT)).alias("excerpt"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))
    rows = sorted(excerpts.withColumn("n", first).filter(F.col("n") <= TEXTS_PER_LANGUAGE).collect())
    languages = sorted({r.lang for r in rows})
    data, owner = runs_of([r.excerpt.encode() for r in rows])
    if not len(data):
        return None
    model = ByteTagger(languages)
    model.fit(data, np.array([languages.index(r.lang) for r in rows])[owner])
    return model


def judge_texts(model: ByteTagger | None, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each lower-cased text."""
    lettered = [i for i, x in enumerate(texts) if x and any(map(str.isalpha, x))] if model else []
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if lettered:
        names[lettered], scores[lettered] = model.judge([texts[i].encode() for i in lettered])
    return names, scores


def identify(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, TEXTS_AT_ONCE):
            names, scores = judge_texts(model, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        judged, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: ByteTagger | None, least: float) -> DataFrame:
    """The documents with a recognised language and at least that score, with all their columns.
    A null ``lang`` is replaced by the language found."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, TEXTS_AT_ONCE):
            names, scores = judge_texts(model, [x and x.lower() for x in batch["text"].to_pylist()])
            at = batch.schema.get_field_index("lang")
            found = [old if old is not None else new for old, new in zip(batch["lang"].to_pylist(), names)]
            columns = [*batch.columns[:at], pa.array(found, batch.schema.field(at).type), *batch.columns[at + 1:]]
            new = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield new.filter(pa.array((names != UNKNOWN) & (scores >= least)))

    return docs.mapInArrow(kept, docs.schema)
