"""Splitting archives, reading files of both codecs into a stored games table, and comparing saved runs."""

import os

import pytest
import zstandard
from pyspark.sql import functions as F

from rookery.operators import games as G
from rookery.plans import archives, common, games, reports, runs
from rookery.sources import tables
from rookery.sources.archives import read_archive_lines, write_archive_files


def archive_texts(spark, folder):
    texts = {}
    for r in tables.pgn_lines(spark, folder).orderBy("archive_id", "line_no").collect():
        texts[r.archive_id] = texts.get(r.archive_id, b"") + bytes(r.raw) + b"\n"
    return texts


@pytest.mark.parametrize("games_per_file", [1, 7, 1000])
def test_split_files_join_to_the_archive(spark, odd, tmp_path, games_per_file):
    rows = archives.splittable_archive_rewrite(spark, odd, games_per_file, str(tmp_path)).orderBy("archive_id", "file_no").collect()
    joined, numbers = {}, {}
    for r in rows:
        with open(tmp_path / str(r.archive_id) / f"{r.file_no:08d}.pgn.zst", "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(file).read()
        assert (len(text), text.count(b"\n")) == (r.bytes, r.lines)
        joined[r.archive_id] = joined.get(r.archive_id, b"") + text
        numbers.setdefault(r.archive_id, []).append(r)
    assert joined == archive_texts(spark, odd)
    counted = {r.archive_id: r["count"] for r in games.archive_games(spark, odd).groupBy("archive_id").count().collect()}
    for archive_id, files in numbers.items():
        assert [f.file_no for f in files] == list(range(1, len(files) + 1))
        assert all(f.games == games_per_file for f in files[:-1]) and files[-1].games <= games_per_file
        assert sum(f.games for f in files) == counted.get(archive_id, 0)
        assert all(a.last_line_no < b.first_line_no for a, b in zip(files, files[1:]))


def test_games_across_buckets_stay_whole(spark, sf001, monkeypatch):
    lines = tables.pgn_lines(spark, sf001)
    whole = G.split_archives(lines, 3).select("archive_id", "line_no", "file_no")
    monkeypatch.setattr(G.running_count, "__defaults__", (5,))
    assert G.split_archives(lines, 3).select("archive_id", "line_no", "file_no").exceptAll(whole).isEmpty()


def test_reports_from_files_and_later_from_the_stored_games(spark, odd, tmp_path):
    lines = tables.pgn_lines(spark, odd)
    ids = sorted(r.archive_id for r in lines.select("archive_id").distinct().collect())
    # Half of the names don't match the codec.
    files = [(i, f"{tmp_path}/in/{i}/a (1).pgn{'.zst' * (i % 4 < 2)}", "zstd" if i % 2 else "plain") for i in ids]
    targets = spark.createDataFrame(files, "archive_id long, target string, codec string")
    write_archive_files(lines.join(targets, "archive_id"))
    back = read_archive_lines(spark, targets.select(F.col("target").alias("path")))
    assert back.count() == lines.count()
    stored = str(tmp_path / "stored")
    archives.reports_from_files(spark, targets.select(F.col("target").alias("path"), "archive_id"),
                                tables.rating_tiers(spark, odd), stored)
    (tmp_path / "in").rename(tmp_path / "gone")
    later = runs.combined_reports(spark, stored, bracket_min=5, opening_min=2)
    direct = runs.combined_reports(spark, odd, bracket_min=5, opening_min=2)
    assert later.count() > 10 and later.exceptAll(direct).isEmpty() and direct.exceptAll(later).isEmpty()
    assert {r.report for r in later.collect()} == {"elo_bracket", "elo_tier", "opening", "time_category"}
    for job in (reports.bot_game_outcomes, reports.hourly_white_advantage, reports.daily_game_volume):
        assert sorted(map(str, job(spark, stored).collect())) == sorted(map(str, job(spark, odd).collect()))


def saved(spark, path, rows):
    runs.save_run(spark.createDataFrame(rows, "elo_bracket int, time_category string, opening string, white_win int"), path)
    return path


def test_compared_runs_show_changed_missing_and_added_groups(spark, tmp_path):
    a = saved(spark, str(tmp_path / "a"), [(1500, "Blitz", "Italian", 1), (1500, "Blitz", "Italian", 0), (1600, "Rapid", None, 1)])
    b = saved(spark, str(tmp_path / "b"), [(1500, "Blitz", "Italian", 1), (1500, "Blitz", "Italian", 1), (1700, "Rapid", "", 1)])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in runs.compare_runs(spark, a, b).collect()}
    assert found == {
        ("elo_bracket", 1500, None, None): ("changed", 2, 2, 50.0, 100.0),
        ("elo_bracket", 1600, None, None): ("only_a", 1, None, 100.0, None),
        ("elo_bracket", 1700, None, None): ("only_b", None, 1, None, 100.0),
        ("time_category", None, "Blitz", None): ("changed", 2, 2, 50.0, 100.0),
        ("time_category", None, "Rapid", None): ("same", 1, 1, 100.0, 100.0),
        ("opening", None, "Blitz", "Italian"): ("changed", 2, 2, 50.0, 100.0),
        ("opening", None, "Rapid", ""): ("only_b", None, 1, None, 100.0)}
    assert {r.status for r in runs.compare_runs(spark, a, a).collect()} == {"same"}
    swapped = {tuple(r)[:4]: (r.games_b, r.games_a) for r in runs.compare_runs(spark, b, a).collect()}
    assert swapped == {key: row[1:3] for key, row in found.items()}


def test_stored_games_need_no_archives(spark, sf001, tmp_path):
    common.store_games(tables.pgn_lines(spark, sf001), str(tmp_path))
    assert not os.path.exists(tmp_path / "pgn_lines.parquet")
    assert games.archive_games(spark, str(tmp_path)).exceptAll(games.archive_games(spark, sf001)).isEmpty()
