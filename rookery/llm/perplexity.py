"""Quality rules: word and repetition counts, and perplexity bands for each language.

Spark counts runs of ``ORDER`` whole characters for each language and turns them into a modified
Kneser-Ney model with joins and aggregations, one length of run after the other. A run counts by the
number of *further* texts that have it, so no text vouches for itself, and garbled text stays unlikely however
often it repeats itself. Copies of a text count once.

The model grows with the corpus and is never gathered in one place. Texts are stored, compressed, in blocks of about
``BLOCK_CHARS`` characters and stay there; each block asks for its different runs once, and gets them back as a sorted
array of 64-bit hashes with their log probabilities, in which its texts are looked up by binary search.

A document fails if its perplexity lies outside its language's band: too high for garbled text, too
low for text that repeats what most others say. The bands are taken from all different texts of the language: the
median, plus and minus ``BAND`` times the median deviation. Copies count once, so a text that many
documents share doesn't narrow the band. A language with fewer than ``FEW_TEXTS`` texts takes the median
deviation over all languages, and so does one without any deviation.

Defined results: a null text has no words and fails the base rules, as all short texts do.
Documents without a language share one band. Repeated rows are each judged. An empty table
gives no rows.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.blocks import BUCKET_BYTES
from rookery.llm.common import to_batch
from rookery.llm.exact_copies import content_hash
from rookery.session import work_path, written

ORDER = 4
BLOCK_CHARS = 8_000_000
BAND = 8.0
FEW_TEXTS = 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text. Words are runs without ASCII white space; repeated words lie in
    some run of three words that occurs at least twice."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        times, counted = Counter(triples), 0  # counted: where the last repeated run ended
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += i + 3 - max(i, counted)
                counted = i + 3
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def characters(text: str) -> np.ndarray:
    """Lower-case code points behind ``ORDER - 1`` spaces; white space and control characters are
    spaces, and all digits are zeros."""
    codes = np.frombuffer((" " * (ORDER - 1) + text.lower()).encode("utf-32-le"), np.uint32).copy()
    codes[codes < 32] = 32
    codes[(codes >= 48) & (codes < 58)] = 48
    return codes


def run_hashes(codes: np.ndarray, lang: str) -> np.ndarray:
    """A hash for the run that ends at each character of the text, different for each language."""
    n = len(codes) - ORDER + 1
    hashes = np.full(n, int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"), np.uint64)
    for i in range(ORDER):
        hashes *= HASH_BASE
        hashes += codes[i:i + n]
    return hashes.view(np.int64)


def stored_texts(rows: DataFrame) -> DataFrame:
    """``block, lang, hash, size, text``: every different text of each language, compressed, in buckets by ``block``.

    ``rows``: ``lang, hash, text``, copies included.
    """
    packed = pa.schema([("lang", pa.string()), ("hash", pa.binary()), ("size", pa.int64()), ("text", pa.binary())])
    placed = packed.insert(0, pa.field("block", pa.int64()))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.encode() for x in batch["text"].to_pylist()]
            yield to_batch({"lang": batch["lang"], "hash": batch["hash"], "size": list(map(len, texts)),
                            "text": [pa.compress(x, "zstd", asbytes=True) for x in texts]}, packed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = before + np.cumsum(batch["size"].to_numpy())
            yield to_batch({"block": first + ends // BLOCK_CHARS, **{k: batch[k] for k in packed.names}}, placed)
            before = int(ends[-1]) if len(ends) else before

    spark, name = rows.sparkSession, f"quality_texts_{uuid.uuid4().hex}"
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # With fewer buckets than shuffle partitions, Spark would rather shuffle the text than group it by bucket.
    partitions = (spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
                  or spark.conf.get("spark.sql.shuffle.partitions"))
    columns = "lang string, hash binary, size long, text binary"
    texts = (rows.select("lang", "hash", "text").mapInArrow(compress, columns)
             .groupBy("lang", "hash").agg(F.first("size").alias("size"), F.first("text").alias("text")))
    (texts.mapInArrow(place, f"block long, {columns}").write
     .bucketBy(max(int(partitions), size // BUCKET_BYTES), "block").sortBy("block")
     .option("path", work_path(spark, "quality_texts")).saveAsTable(name))
    return spark.table(name)


def unpacked(size: int, text: bytes) -> str:
    return pa.decompress(text, size, "zstd", asbytes=True).decode() if size else ""


def block_runs(texts: DataFrame) -> DataFrame:
    """``block, lang, run, key, texts``: the different runs of each block and how many of its texts have them."""
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("run", pa.string()), ("key", pa.int64()),
                        ("texts", pa.int64())])

    def counted(held: dict[str, list], block: int) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            keys, first, n = np.unique(np.concatenate([k for k, _ in found]), return_index=True, return_counts=True)
            runs = np.concatenate([r for _, r in found])[first].view(f"<U{ORDER}").ravel()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                size = len(keys[part])
                yield to_batch({"block": np.full(size, block), "lang": [lang] * size, "run": runs[part].tolist(),
                                "key": keys[part], "texts": n[part]}, schema)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, size = {}, None, 0
        for batch in batches:
            for block, lang, length, text in zip(*(batch[c].to_pylist() for c in ("block", "lang", "size", "text"))):
                if block != current or size > BLOCK_CHARS:
                    yield from counted(held, current)
                    held, current, size = {}, block, 0
                codes = characters(unpacked(length, text))
                keys, first = np.unique(run_hashes(codes, lang), return_index=True)
                windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER) if len(keys) else codes[:0].reshape(0, ORDER)
                held.setdefault(lang, []).append((keys, windows[first]))
                size += len(keys)
        yield from counted(held, current)

    return texts.select("block", "lang", "size", "text").mapInArrow(
        listed, "block long, lang string, run string, key long, texts long")


def discount(level: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count ``n``: one amount each for 1, 2, and 3 or more."""
    times = level.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5))).first()
    y = times[0] / (times[0] + 2 * times[1]) if times[0] and times[1] else 0.5
    amounts = [min(max(k - (k + 1) * y * times[k] / times[k - 1], 0.05), k - 0.05) if times[k - 1] else 0.5 for k in (1, 2, 3)]
    return F.when(F.col("n") < 1, 0.0).when(F.col("n") == 1, amounts[0]).when(F.col("n") == 2, amounts[1]).otherwise(amounts[2])


def run_probabilities(counts: DataFrame) -> DataFrame:
    """``key, p``: the probability of each run's last character after the others.

    ``counts``: ``lang, run, key, n``, with ``n`` 0 for runs that are asked for but teach nothing.
    A character's neighbours are few, so no join or group here has a hot key.
    """
    levels = [counts]
    for _ in range(ORDER - 1):  # a shorter run counts the different characters seen before it
        levels.append(written(levels[-1].groupBy("lang", F.expr("substring(run, 2)").alias("run"))
                              .agg(F.max("key").alias("key"), F.count_if(F.col("n") > 0).alias("n")), "quality_runs"))
    shorter = levels[-1].groupBy("lang").agg((1 / F.count(F.lit(1))).alias("below")).withColumn("rest", F.lit(""))
    for level in reversed(levels):
        off = discount(level)
        runs = level.select("lang", "run", "key", "n", off.alias("off"), F.expr("substring(run, 2)").alias("rest"),
                            F.expr("left(run, length(run) - 1)").alias("context"))
        contexts = runs.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("off").alias("left")).filter("total > 0")
        p = F.coalesce((F.col("n") - F.col("off") + F.col("left") * F.col("below")) / F.col("total"), F.col("below"))
        known = runs.join(contexts, ["lang", "context"], "left").join(shorter, ["lang", "rest"]).select("lang", "run", "key", p.alias("p"))
        shorter = known.select("lang", F.col("run").alias("rest"), F.col("p").alias("below"))
    return known.select("key", "p")


def language_bands(judged: DataFrame, band: float) -> DataFrame:
    """``lang, low, high`` from the ``log_perplexity`` of each language's different texts."""
    middle = judged.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    away = judged.join(F.broadcast(middle), "lang").withColumn("away", F.abs(F.col("log_perplexity") - F.col("middle")))
    median = F.percentile_approx("away", 0.5, 10_000)
    own = away.groupBy("lang", "middle").agg(F.count(F.lit(1)).alias("n"), median.alias("own"))
    # The middle text itself is no deviation; among very few texts it would make the median 0.
    pooled = away.filter("away > 0").agg(median.alias("pooled"))
    spread = F.when((F.col("n") >= FEW_TEXTS) & (F.col("own") > 0), F.col("own")).otherwise(F.coalesce("pooled", F.lit(0.0)))
    return own.crossJoin(F.broadcast(pooled)).select(
        "lang", F.exp(F.col("middle") - band * spread).alias("low"), F.exp(F.col("middle") + band * spread).alias("high"))


def measured_texts(texts: DataFrame) -> DataFrame:
    """``lang, hash``, the ``MEASURES`` and ``log_perplexity`` (empty text: null) of every stored text."""
    asked = written(block_runs(texts), "quality_block_runs")
    counts = written(asked.groupBy("lang", "run", "key").agg((F.sum("texts") - 1).alias("n")), "quality_runs")
    known = run_probabilities(counts).select("key", F.log("p").cast("float").alias("log_p"))
    answers = asked.select("block", "key").join(known, "key").select("block", "key", "log_p")
    schema = pa.schema([("lang", pa.string()), ("hash", pa.binary()), *((m, pa.int64()) for m in MEASURES),
                        ("log_perplexity", pa.float64())])

    def scored(stored: pa.Table, found: pa.Table) -> pa.Table:
        keys, log_p = found["key"].to_numpy(), found["log_p"].to_numpy()
        order = np.argsort(keys)
        keys, log_p, rows = keys[order], log_p[order], []
        for lang, size, packed in zip(stored["lang"].to_pylist(), stored["size"].to_pylist(), stored["text"]):
            text = unpacked(size, packed.as_py())
            at = np.searchsorted(keys, run_hashes(characters(text), lang))
            rows.append((*measure(text), -float(log_p[at].mean(dtype=np.float64)) if len(at) else None))
        return pa.table([stored["lang"], stored["hash"], *zip(*rows)], schema=schema)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"lang string, hash binary, {', '.join(f'{m} long' for m in MEASURES)}, log_perplexity double")


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """One row per document: ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``perplexity``
    and its language's ``low`` and ``high``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", content_hash(F.col("text")))
    judged = written(measured_texts(stored_texts(rows)), "quality_measures")
    bands = language_bands(judged.filter(F.col("n_words") >= MIN_WORDS), band)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    verdicts = judged.join(F.broadcast(bands), "lang", "left").withColumn("perplexity", F.exp("log_perplexity")).withColumn(
        "base_failed", base_failed).select(
        "lang", "hash", *MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(False))).alias("kept"),
        "perplexity", "low", "high")
    return rows.select("doc_id", "lang", "hash").join(verdicts, ["lang", "hash"]).drop("lang", "hash")
