"""Half-moves and the reports on them against plain-Python versions."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rookery.functions.moves import bare_half_moves, half_moves, with_half_moves
from rookery.operators import moves as operators
from rookery.plans import games, moves

RESULTS = {"1-0", "0-1", "1/2-1/2", "*"}


def split_moves(text):
    """``[move, clock, eval]`` of each half-move, reading the text character by character."""
    found, rest = [], text or ""
    while rest:
        if rest[0] == "{":
            note, _, rest = rest[1:].partition("}")
            if found:
                for hours, minutes, seconds in re.findall(r"\[%clk (\d+):(\d\d):(\d\d)\]", note):
                    found[-1][1] = int(hours) * 3600 + int(minutes) * 60 + int(seconds)
                for value in re.findall(r"\[%eval ([+-]?\d+(?:\.\d+)?)\]", note):
                    found[-1][2] = float(value)
        elif rest[0].isspace():
            rest = rest[1:]
        else:
            token = re.match(r"[^\s{]+", rest)[0]
            rest = rest[len(token):]
            token = re.sub(r"^\d+\.+", "", token)
            if token and token not in RESULTS:
                found.append([token, None, None])
    return found


# Made-up movetexts for the test.
TEXTS = [None, "", "*", "1-0", "{ only a note }", "1. e4 e5 2. Nf3! 1-0", "1.e4 1...e5 2.Nf3?! 0-1", "e4{[%clk 0:01:02]}e5 {[%eval -0.5]} {[%clk 1:00:00] [%clk 0:59:59]} 1... {[%eval #3]} d4 *",
         "1. e4 { [%eval 0.3] 1-0 2. } e5 { never closed 2. d4", "{[%clk 0:00:09]} 1. e4 {[%clk 0:0:9] [%eval 1.]} 1/2-1/2", "12...Qxh7# 1.1-0 1.2.e4 a}b 10 1-0x", "1. e4 {a}{[%eval 2]} e5"]


def test_splitting_made_up_texts(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").select("i", half_moves("text").alias("m")).collect()
    assert {r.i: [list(m) for m in r.m] for r in rows} == {i: split_moves(t) for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def played(spark, request):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    texts = {(r.archive_id, r.first_line_no): r.movetext for r in games.assembled_games(spark, folder).collect()}
    return folder, {key: split_moves(text) for key, text in texts.items()}, games.enriched_games(spark, folder).collect()


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_all_games_moves(spark, played):
    folder, expected, _ = played
    want = {(*key, i + 1): tuple(m) for key, found in expected.items() for i, m in enumerate(found)}
    assert want and rows(moves.game_moves(spark, folder), "archive_id", "first_line_no", "ply") == want


def test_opening_explorer(spark, played):
    folder, expected, enriched = played
    counts = defaultdict(lambda: [0, 0, 0])
    for game in enriched:
        first = [m[0].rstrip("!?") for m in expected[game.archive_id, game.first_line_no][:6]]
        for n in range(1, len(first) + 1):
            for i, won in enumerate((game.white_win, game.black_win, game.draw)):
                counts[" ".join(first[:n]), n][i] += won
    want = {key: (sum(c), *c, pytest.approx((c[0] + c[2] / 2) / sum(c))) for key, c in counts.items()}
    found = moves.opening_explorer(spark, folder)
    assert rows(found, "sequence", "ply") == want
    longer = found.filter("ply > 1").groupBy(F.expr("substring_index(sequence, ' ', ply - 1)").alias("s")).agg(F.sum("games").alias("n"))
    assert found.join(longer, found.sequence == longer.s).filter("n > games").isEmpty()


def test_time_trouble_and_blunders(spark, played):
    folder, expected, enriched = played
    trouble, judged = defaultdict(list), defaultdict(list)
    for game in enriched:
        found, base = expected[game.archive_id, game.first_line_no], game.base_seconds
        if not base or base <= 0:
            continue
        clocks = [[m[1] for m in found[side::2] if m[1] is not None] for side in (0, 1)]
        if all(clocks):
            trouble[game.time_category, *(10 * min(c) < base for c in clocks)].append(game.white_win + game.draw / 2)
        for i, (before, (_, clock, value)) in enumerate(zip(found, found[1:]), start=1):
            if None not in (before[2], clock, value):
                loss = (Decimal(str(before[2])) - Decimal(str(value))) * (1 if i % 2 == 0 else -1)
                judged[game.time_category, "black" if i % 2 else "white", min(10 * clock // base, 10)].append(loss >= 2)
    want = {key: (len(s), pytest.approx(sum(s) / len(s))) for key, s in trouble.items()}
    assert want and rows(moves.time_trouble_outcomes(spark, folder), "time_category", "white_short", "black_short") == want
    want = {key: (len(b), sum(b), pytest.approx(sum(b) / len(b))) for key, b in judged.items()}
    assert want and rows(moves.blunders_by_clock(spark, folder), "time_category", "side", "clock_tenth") == want


def brute_novelties(played):
    """``played``: key to (time, moves)."""
    found, times = {}, defaultdict(list)
    for at, moves in played.values():
        for n in range(1, len(moves) + 1):
            times[tuple(moves[:n])].append(at)
    for key, (at, moves) in played.items():
        found[key] = (None, None, None)
        for n in range(1, len(moves) + 1):
            same = times[tuple(moves[:n])]
            if min(same) == at:
                found[key] = (n, moves[n - 1], sum(other > at for other in same))
                break
    return found


def test_opening_novelties(spark, odd):
    # Made-up games: a copy, a later game that leaves it after two half-moves, one that stops early, and one without a date.
    made = [(1, 1, "2026.03.01", "10:00:00", "1. e4 e5! 2. Nf3 1-0"), (2, 1, "2026.03.01", "10:00:00", "1. e4 e5 2. Nf3 1-0"),
            (1, 9, "2026.03.01", "11:00:00", "1. e4 e5 2. d4?! *"), (1, 20, "2026.03.02", "09:00:00", "1. e4 e5 0-1"),
            (1, 30, None, "09:00:00", "1. a3 0-1"), (1, 40, "2026.03.02", "09:00:00", "1-0")]
    table = spark.createDataFrame(made, "archive_id long, first_line_no long, utc_date string, utc_time string, movetext string")
    got = operators.opening_novelties(table.withColumn("moves", half_moves("movetext"))).collect()
    assert {tuple(r) for r in got} == {(1, 1, 1, "e4", 2), (2, 1, 1, "e4", 2), (1, 9, 3, "d4", 0), (1, 20, None, None, None)}
    lines = defaultdict(dict)
    for r in moves.game_moves(spark, odd).collect():
        lines[r.archive_id, r.first_line_no][r.ply] = r.move.rstrip("!?")
    dated = {(g.archive_id, g.first_line_no): ((g.utc_date, g.utc_time), [m for _, m in sorted(lines[g.archive_id, g.first_line_no].items())])
             for g in games.archive_games(spark, odd).filter("utc_date IS NOT NULL AND utc_time IS NOT NULL").collect()}
    expected = brute_novelties({key: game for key, game in dated.items() if game[1]})
    assert {(r.archive_id, r.first_line_no): tuple(r)[2:] for r in moves.opening_novelties(spark, odd).collect()} == expected


def readings(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")


def test_game_moves_reads_each_movetext_once(spark):
    table = with_half_moves(spark.createDataFrame([(1, 1, "1. e4 e5")], "archive_id long, first_line_no long, movetext string"))
    found = operators.game_moves(table)
    assert [r.move for r in found.collect()] == ["e4", "e5"] and readings(found) == 1


def test_novelties_at_any_depth(spark, odd):
    """Comparing beginnings in steps of other lengths finds the same."""
    table = with_half_moves(spark.createDataFrame(
        [(1, i, "2026.03.01", f"10:00:0{i}", f"1. e4 {text} 1-0") for i, text in enumerate(
            ["e5 Nf3 Nc6 Bb5 a6 Ba4", "e5 Nf3 Nc6 Bb5 a6 Bxc6", "c5", "e5 Nf3 Nc6 Bb5 a6 Bxc6 dxc6", "e5 Nf3 Nc6"])],
        "archive_id long, first_line_no long, utc_date string, utc_time string, movetext string"))
    for depth in (1, 2, 100):
        found = operators.opening_novelties(table, first_depth=depth).collect()
        assert {tuple(r)[1:] for r in found} == {(0, 1, "e4", 4), (1, 7, "Bxc6", 1), (2, 2, "c5", 0), (3, 8, "dxc6", 0), (4, None, None, None)}


def test_time_trouble_reads_each_movetext_once(spark, sf001):
    assert readings(moves.time_trouble_outcomes(spark, sf001)) == 1


def test_opening_explorer_reads_each_movetext_once(spark, sf001):
    assert readings(moves.opening_explorer(spark, sf001)) == 1


def test_blunders_by_clock_reads_each_movetext_once(spark, sf001):
    assert readings(moves.blunders_by_clock(spark, sf001)) == 1


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_time_trouble_reads_only_games_with_clocks(spark, sf001):
    assert "[%clk )" in plan(moves.time_trouble_outcomes(spark, sf001))


def test_opening_explorer_reads_moves_without_notes(spark, sf001):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").select(
        bare_half_moves("text").alias("bare"), half_moves("text").alias("noted")).collect()
    assert all([m.move for m in r.bare] == [m.move for m in r.noted] for r in rows)
    assert "%clk" not in plan(moves.opening_explorer(spark, sf001))


def test_blunders_reads_only_games_with_evaluations(spark, sf001):
    assert "[%eval )" in plan(moves.blunders_by_clock(spark, sf001))
