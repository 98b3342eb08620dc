import tempfile

import pytest
from pyspark.sql import functions as F

from rookery.operators import exports as X
from rookery.operators import games as G
from rookery.operators import quality as Q
from rookery.plans import common
from rookery.sources import tables


@pytest.fixture(scope="module")
def odd_games(spark, odd):
    return G.parse_games(tables.pgn_lines(spark, odd)).cache()


def test_wide_csv_round_trip(spark, odd):
    full = G.parse_games_with_movetext(tables.pgn_lines(spark, odd), common.DATE_TAG)
    rows = X.wide_rows(full)
    # An invented row with a comma, inner quotes and non-ASCII text.
    tricky = spark.createDataFrame(
        [(9, 1, 'Rated "Blitz", game', "s", "2026.03.01", "Ös", "B", "1-0", "1. e4 1-0")],
        X.WIDE_SCHEMA)
    rows = rows.unionByName(tricky)
    path = tempfile.mkdtemp(prefix="wide-") + "/csv"
    X.write_csv(rows, path)
    back = X.read_csv(spark, path, X.WIDE_SCHEMA)
    norm = lambda df: sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    assert norm(back) == norm(rows)


def test_capped_export_laws(spark, odd):
    rows = X.wide_rows(G.parse_games_with_movetext(tables.pgn_lines(spark, odd), common.DATE_TAG))
    path = tempfile.mkdtemp(prefix="capped-") + "/csv"
    files = X.capped_csv_export(spark, rows, path, max_rows=500).collect()
    assert sum(f.rows for f in files) == rows.count()
    assert all(1 <= f.rows <= 500 for f in files) and len(files) > 1


def test_strict_export_fails_without_games(spark):
    empty = spark.createDataFrame([(1, 1, b"[Event \"x\"]")], tables.PGN_LINES_SCHEMA)
    files = spark.createDataFrame([], tables.ARCHIVE_FILES_SCHEMA)
    with pytest.raises(ValueError):
        X.require_rows(X.rating_pairs(empty, files, 10, strict=True), "strict export")


def test_duplicates_and_dedup(spark, odd, odd_games):
    files = tables.archive_files(spark, odd)
    dups = {r.site: r for r in Q.duplicate_games(odd_games).collect()}
    counts = {}
    for r in odd_games.filter(F.col("site").isNotNull()).collect():
        counts[r.site] = counts.get(r.site, 0) + 1
    assert {s for s, n in counts.items() if n > 1} == set(dups)
    kept = Q.deduplicate_games(odd_games, files).collect()
    with_site = [r for r in kept if r.site is not None]
    assert len({r.site for r in with_site}) == len(with_site) == len(counts)
    assert sum(r.copies for r in with_site) == sum(counts.values())


def test_quarantine_reasons_in_order(spark, odd):
    full = G.parse_games_with_movetext(tables.pgn_lines(spark, odd))
    passing, failing = Q.split_valid(full)
    assert passing.count() + failing.count() == full.count()
    order = [name for name, _ in Q.game_checks()]
    for r in failing.collect():
        assert r.reasons == sorted(set(r.reasons), key=order.index)
