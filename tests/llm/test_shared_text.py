"""Removal of repeated passages against a plain-Python version, on small texts made up for the tests."""

import random
from hashlib import sha256

import numpy as np

from rookery.llm import shared_text

SCHEMA = "doc_id long, text string, block int, key string"


def expected(rows):
    texts = [(t or "").encode().split() for _, t, *_ in rows]
    seen = {}
    for d, words in enumerate(texts):
        for i in range(len(words) - 34):
            seen.setdefault(tuple(words[i:i + 35]), []).append((d, i))
    gone = {(d, i + k) for places in seen.values() if len(places) > 1 for d, i in places for k in range(35)}
    for d, words in enumerate(texts):
        kept = b" ".join(w for i, w in enumerate(words) if (d, i) not in gone)
        yield rows[d][0], len(words), sum((d, i) in gone for i in range(len(words))), sha256(kept).hexdigest(), kept.decode()


def check(spark, rows):
    got = shared_text.remove_shared_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)
    return got


def made_texts(seed):
    """Texts that share passages of 30 to 200 words, some altered or overlapping, with few and with many different words."""
    rng = random.Random(seed)
    def prose(n, words):
        return [f"w{rng.randrange(words)}é" for _ in range(n)]
    passages = [prose(rng.choice([30, 34, 35, 36, 60, 200]), rng.choice([3, 5000])) for _ in range(12)]
    for i in range(150):
        words = prose(rng.randrange(50), 5000)
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "altered"
            begin = rng.choice([0, 0, rng.randrange(len(passage))])
            words += passage[begin:] + prose(rng.randrange(40), 5000)
        yield i, rng.choice([" ", "\n ", "\t"]).join(words), 1, "k"


def test_removal_equals_plain_python(spark):
    rows = check(spark, list(made_texts(1)))
    assert sum(r.n_removed for r in rows) > 1000


def test_odd_rows(spark):
    long = " ".join(f"v{i % 7000}" for i in range(20000))
    rows = [(1, None, 0, ""), (2, "", 0, ""), (3, " \n", 0, ""), (4, long, 0, ""), (5, "a " * 36, 0, ""), (6, "a " * 34, 0, ""),
            (7, "　 b c " * 5, 0, ""), (8, " ".join(map(str, range(40))), 0, ""), (8, " ".join(map(str, range(40))), 0, ""),
            (None, " ".join(map(str, range(50, 90))), 0, "")]
    check(spark, rows)
    assert shared_text.remove_shared_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_counts_occurrences():
    text = np.append(np.random.default_rng(1).integers(1, 5, 300), 0)
    index = shared_text.FullTextIndex(text)
    for size in (1, 2, 3, 4):
        for begin in range(0, 290, 7):
            low, high = np.array([0]), np.array([len(text)])
            for symbol in text[begin:begin + size][::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            assert high[0] - low[0] == sum((text[i:i + size] == text[begin:begin + size]).all() for i in range(301 - size))
