import os

import pytest

from rookery.operators import games as G
from rookery.operators import lines as L
from rookery.operators import profile as P
from rookery.sources import tables

# Invented lines for the tests: a byte-order mark, CRLF endings, indented tags, invalid
# bytes (cp1252 quotes) and a game with no movetext.
SAMPLE = [
    (1, 1, b"\xef\xbb\xbf[Event \"Rated Blitz game\"]\r"),
    (1, 2, b"  [Site \"https://games.example/a\"]\r"),
    (1, 3, b"[Opening \"Alpha \x93Game\x94\"]\r"),
    (1, 4, b"[WhiteElo \" +1500 \"]"),
    (1, 5, b"[WhiteElo \"?\"]"),
    (1, 6, b"\r"),
    (1, 8, b"1. e4 { [%clk 0:03:00] } 1... e5 { [%clk 0:02:58] } 2. Nf3 1-0"),
    (1, 9, b""),
    (1, 10, b"[Event \"Casual Rapid game\"]"),
    (1, 11, b"[Result \"*\"]"),
    (1, 12, b"[Event \"Rated Bullet game\"]"),
    (1, 13, b"[Opening unquoted]"),
    (1, 14, b""),
    (1, 15, b"1. d4 0-1"),
    (2, 3, b"junk before the first game"),
    (2, 7, b"[Event \"Rated Classical game\"]"),
]


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE, tables.PGN_LINES_SCHEMA)


def _by_archive():
    out = {}
    for aid, n, raw in SAMPLE:
        out.setdefault(aid, []).append((n, raw))
    for rows in out.values():
        rows.sort()
    return out


def test_sample_assembly_and_movetext(sample):
    games = {r.first_line_no: r for r in G.assemble_games(sample, bucket_bits=2).collect()}
    assert sorted(games) == [1, 7, 10, 12]
    assert games[10].movetext is None and games[10].last_line_no == 11
    moves = (G.assemble_games(sample).select("first_line_no", G.clean_movetext("movetext").alias("m"))
             .collect())
    assert {r.first_line_no: r.m for r in moves}[1] == "1. e4 e5 2. Nf3 1-0"


def test_header_blocks_merge_games_without_movetext(sample):
    blocks = {r.first_line_no: r for r in L.header_blocks(sample).collect()}
    # In archive 2 the junk line and the Event line are consecutive rows: one block that
    # does not open a game.
    assert sorted(blocks) == [1, 10]
    assert blocks[10].line_count == 4 and blocks[10].last_line_no == 13
    assert blocks[1].value.startswith("﻿[Event")


def test_repair_modes(sample):
    replaced, _ = L.repaired_lines(sample, "replace")
    dropped, _ = L.repaired_lines(sample, "drop")
    kept, rejected = L.repaired_lines(sample, "reject")
    by_line = lambda df: {(r.archive_id, r.line_no): r.text for r in df.collect()}
    assert by_line(replaced)[(1, 3)] == "[Opening \"Alpha �Game�\"]\r"
    assert by_line(dropped)[(1, 3)] == "[Opening \"Alpha Game\"]\r"
    assert (1, 3) not in by_line(kept) and [r.line_no for r in rejected.collect()] == [3]
    assert len(by_line(kept)) == len(SAMPLE) - 1


def test_line_profile_and_counts(sample):
    prof = L.line_profile(sample).first()
    assert prof.rows == len(SAMPLE) - 3
    assert prof.bytes == sum(len(r[2]) for r in SAMPLE)
    assert prof.invalid_utf8_rows == 1
    assert L.line_count(sample).first().lines == len(SAMPLE)
    # The BOM line does not match the anchored default pattern.
    assert L.pattern_line_count(sample).first().games == 3


def test_head_and_tail(sample):
    head = sorted((r.archive_id, r.line_no) for r in L.head_lines(sample, 2).collect())
    tail = sorted((r.archive_id, r.line_no) for r in L.tail_lines(sample, 2).collect())
    assert head == [(1, 1), (1, 2), (2, 3), (2, 7)]
    assert tail == [(1, 14), (1, 15), (2, 3), (2, 7)]


def test_tag_profiles(sample, spark):
    freq = {r.value: r.games for r in P.tag_value_frequencies(sample, "Opening").collect()}
    assert freq == {"Alpha �Game�": 1}
    mean = P.mean_tag(sample).first()
    assert mean.values == 1 and mean.mean == 1500.0
    zero = P.mean_tag(sample, invalid_as_zero=True).first()
    assert zero.values == 2 and zero.mean == 750.0
    status = {r.status: r.games for r in P.reconcile_counts(G.parse_games(sample)).collect()}
    assert status == {"bad_white_rating": 3, "missing_result": 1}


def test_block_reader_and_inventory(spark):
    import tempfile
    from rookery.sources import archives
    from rookery.sources.tables import default_rating_tiers
    d = tempfile.mkdtemp(prefix="blocks-")
    text = b'[Event "A"]\n[Site "x"]\n\n1. e4 1-0\n\n[Event "B"]\n\n1. d4 0-1\n'
    with open(f"{d}/a.pgn", "wb") as f:
        f.write(text)
    blocks = archives.read_blocks(spark, f"{d}/a.pgn")
    assert [r.value for r in archives.header_blocks_of(blocks).collect()] == \
        ['[Event "A"]\n[Site "x"]', '[Event "B"]']
    inv = archives.file_inventory(spark, d).collect()
    assert [(r.file.endswith("a.pgn"), r.bytes) for r in inv] == [(True, len(text))]
    assert default_rating_tiers(spark).count() == 6


def test_limited_ordinals_keep_only_the_first_rows(spark, sample):
    files = spark.createDataFrame([(2, "a.pgn"), (1, "b.pgn")], "archive_id BIGINT, path STRING")
    full = {(r.archive_id, r.line_no): r.ordinal
            for r in L.global_ordinals(sample.select("archive_id", "line_no"), files, bucket_bits=2).collect()}
    for limit in (0, 1, 5, 9, 100):
        got = {(r.archive_id, r.line_no): r.ordinal for r in L.global_ordinals(
            sample.select("archive_id", "line_no"), files, bucket_bits=2, limit=limit).collect()}
        assert got == {k: v for k, v in full.items() if v <= limit}


def test_each_invalid_byte_is_repaired_alone(spark):
    """Broken, overlong and surrogate sequences made up for the test, against a byte-by-byte version."""
    raws = [b"a\xe2\x80z", b"\xe2\x80", b"ok \xef\xbf\xbd \xff", b"\xf0\x9f\x99\x82\xf0\x9f\x99", b"\xed\xa0\x80", b"\xc0\xaf\n\xc3\xa9\r",
            b"\xf4\x90\x80\x80", b"plain", b"", b"\xe2\x82\xac\x80" * 3000]

    def repaired(raw, stand_in):
        out, at = "", 0
        while at < len(raw):
            for size in (1, 2, 3, 4):
                try:
                    out, at = out + raw[at:at + size].decode(), at + size
                    break
                except UnicodeDecodeError:
                    pass
            else:
                out, at = out + stand_in, at + 1
        return out

    lines = spark.createDataFrame([(1, i, raw) for i, raw in enumerate(raws)], tables.PGN_LINES_SCHEMA)
    for mode, stand_in in (("replace", "\ufffd"), ("drop", "")):
        got = {r.line_no: r.text for r in L.repaired_lines(lines, mode)[0].collect()}
        assert got == {i: repaired(raw, stand_in) for i, raw in enumerate(raws)}


def test_numbering_reads_the_lines_once(spark, sf001, capsys):
    from rookery.plans import profile
    numbered = profile.global_line_numbers(spark, sf001)
    numbered.collect()
    numbered.explain()
    plan = capsys.readouterr().out
    final = plan[:plan.index("== Initial Plan ==")] if "== Initial Plan ==" in plan else plan
    assert final.count("pgn_lines.parquet") == 1


def test_first_values_leave_later_archives_unread(spark):
    from pyspark.sql import functions as F
    game = [b'[Event "x"]', b'[Termination "Normal"]', b'[Event "y"]', b'[Termination "Time forfeit"]']
    lines = spark.createDataFrame([(a, i, raw) for a in range(5) for i, raw in enumerate(game)], tables.PGN_LINES_SCHEMA)
    fails = F.when(F.col("archive_id") == 0, F.raise_error(F.lit("read too far")).cast("binary")).otherwise(F.col("raw"))
    files = spark.createDataFrame([(a, f"{9 - a}.pgn") for a in range(4)], "archive_id BIGINT, path STRING")
    guarded = lines.withColumn("raw", fails)
    got = [(r.position, r.value) for r in P.first_tag_values(guarded, files, n=4).collect()]
    assert got == [(i + 1, ("Normal", "Time forfeit")[i % 2]) for i in range(4)]
    with pytest.raises(Exception, match="read too far"):
        P.first_tag_values(guarded, files, n=5).collect()
    assert P.first_tag_values(lines, files, n=50).count() == 10
