"""Files that land before the catalogue names them."""

from rookery.streaming import landing

# Made-up games for the test.
GAME = '[Event "Rated Blitz game"]\n[Site "https://games.example/{}"]\n[White "ana"]\n[Black "ben"]\n[Result "1-0"]\n\n1. e4 1-0\n\n'


def test_a_file_without_a_catalogue_row_is_taken_in_once_it_has_one(spark, tmp_path):
    folder, rows = tmp_path / "landing", []
    folder.mkdir()
    catalog = lambda: spark.createDataFrame(
        [(str(folder / name), i, name, None) for i, name in rows],
        "file_path STRING, archive_id LONG, path STRING, landed_at TIMESTAMP")

    def sites():
        stream = landing.landing_stream(spark, str(folder))
        landing.start_landing_ingest(stream, catalog, str(tmp_path / "games"), str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(r.site[-1] for r in landing.landed_games(spark, str(tmp_path / "games")).collect())

    (folder / "a.pgn").write_text(GAME.format("a"))
    (folder / "b.pgn").write_text(GAME.format("b"))
    rows.append((1, "a.pgn"))
    assert sites() == ["a"]
    rows.append((2, "b.pgn"))
    assert sites() == ["a", "b"]
    (folder / "c.pgn").write_text(GAME.format("c"))
    assert sites() == ["a", "b"]
    rows.append((3, "c.pgn"))
    assert sites() == sites() == ["a", "b", "c"]


def test_a_replayed_batch_repeats_no_game(spark, tmp_path):
    """The stream stops after a file was put aside, before its batch counts as done; then the file gets its row."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.pgn").write_text(GAME.format("a"))
    rows, out = [], str(tmp_path / "games")
    catalog = lambda: spark.createDataFrame(rows, "file_path STRING, archive_id LONG, path STRING, landed_at TIMESTAMP")

    def run():
        stream = landing.landing_stream(spark, str(tmp_path / "landing"))
        landing.start_landing_ingest(stream, catalog, out, str(tmp_path / "checkpoint")).awaitTermination()
        return landing.landed_games(spark, out).count()

    assert run() == 0
    (tmp_path / "checkpoint" / "commits" / "0").unlink()
    (tmp_path / "checkpoint" / "commits" / ".0.crc").unlink()
    rows.append((str(tmp_path / "landing" / "a.pgn"), 1, "a.pgn", None))
    assert run() == 1 and run() == 1


def test_small_files_share_a_batch_and_each_archive_gets_one_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    names = ["a.pgn", "b.pgn", "c.pgn"]
    for name in names:
        (tmp_path / "landing" / name).write_text(GAME.format(name[0]) * 20)
    rows = [(str(tmp_path / "landing" / name), i, name, None) for i, name in enumerate(names)]
    catalog = lambda: spark.createDataFrame(rows, "file_path STRING, archive_id LONG, path STRING, landed_at TIMESTAMP")
    stream = landing.landing_stream(spark, str(tmp_path / "landing"), max_bytes_per_trigger=1 << 20)
    landing.start_landing_ingest(stream, catalog, str(tmp_path / "games"), str(tmp_path / "checkpoint")).awaitTermination()
    assert landing.landed_games(spark, str(tmp_path / "games")).count() == 60
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]
    assert all(len(list((tmp_path / "games" / f"archive_id={i}").glob("*.parquet"))) == 1 for i in range(3))
