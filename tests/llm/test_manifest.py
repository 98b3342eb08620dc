"""The document manifest against a plain-Python version, on small rows made up for the tests."""

import random
from hashlib import sha256

from rookery.llm.manifest import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, tree int"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def climb(level):
    """The digest above ``level`` and the sides of each of its nodes on the way there."""
    sides, owners = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for k in owners[i]:
                    sides[k].append(([level[j] for j in run if j < i], [level[j] for j in run if j > i]))
        level, owners = [joined(level[i] for i in run) for run in runs], [sum((owners[i] for i in run), []) for run in runs]
    return level[0], sides


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    climbed = [climb([leaf(r) for r in group]) for group in groups]
    root, upper = climb([subroot for subroot, _ in climbed])
    for group, (subroot, lower), above in zip(groups, climbed, upper):
        for row, own in zip(group, lower):
            path = own + above
            folded = leaf((*row[:4], row[5]))
            for left, right in path:
                folded = joined([*left, folded, *right])
            yield (row[0], leaf(row), subroot, root, joined(sum((a + b for a, b in path), [])), folded, folded == root)


def check(spark, rows):
    got = [tuple(r) for r in verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), "received").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


def test_manifest_equals_plain_python(spark):
    rng = random.Random(5)
    rows = []
    for i in rng.sample(range(-3000, 60000), 700) + [1 << 40, -(1 << 62), (1 << 63) - 1]:
        text = rng.choice([None, "", "Ünï 🙂 A", "Some Text " * rng.randrange(9)])
        source = rng.choice(["web"] * 6 + ["books", "Ärzte", "a", None])
        received = text and text.lower() if i % 5 == 0 else text
        rows.append((i, source, rng.choice([None, "en"]), rng.choice([None, 7]), text, received, 1, 2))
    got = check(spark, rows)
    assert {r[-1] for r in got} == {True, False}


def test_repeated_and_missing_ids(spark):
    rows = [(i, s, None, None, t, t, 0, 0) for i in (None, 3, 3, 3, 64, 70) for s in (None, "x") for t in ("a", "b", "a")]
    check(spark, rows)


def test_single_and_no_rows(spark):
    check(spark, [(7, "x", "en", 1, "a", "A", 0, 0)])
    assert verify_documents(spark.createDataFrame([], SCHEMA), "received").count() == 0
