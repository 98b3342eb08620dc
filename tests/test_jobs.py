"""Jobs that print, export or register something, checked through what they leave behind."""

from rookery.operators import exports as X
from rookery.plans import estimates, exports, feed, games, quality, runs
from rookery.sources import tables


def test_report_run_prints_four_reports(spark, sf01, capsys):
    stats = {r.report: r.rows for r in runs.first_move_advantage_run(spark, sf01, show=True, bracket_min=5, opening_min=5).collect()}
    printed = capsys.readouterr().out
    analysed = games.enriched_games(spark, sf01).count()
    assert stats["parse"] == stats["total"] == analysed
    for report in ("elo_bracket_outcomes", "elo_bracket_tiers", "top_openings_by_time_category", "time_category_outcomes_sql"):
        assert stats[report] > 0 and f"== {report} ({stats[report]} rows)" in printed


def test_view_answers_sql(spark, sf001):
    held = games.games_sql_view(spark, sf001)
    assert held.exceptAll(games.enriched_games(spark, sf001)).isEmpty()
    row = spark.sql("SELECT sum(white_win + black_win + draw) AS ended, count(*) AS n FROM games").first()
    assert row.ended == row.n == held.count()


def test_line_preview_holds_the_first_lines(spark, odd, tmp_path):
    rows = exports.line_preview_export(spark, odd, limit=500, width=20, path=str(tmp_path / "csv"))
    found = {r.source_line_number: r.raw_pgn_preview for r in rows.collect()}
    assert sorted(found) == list(range(1, 501)) and max(map(len, found.values())) == 20
    back = X.read_csv(spark, str(tmp_path / "csv"), "source_line_number LONG, raw_pgn_preview STRING")
    assert {r.source_line_number: r.raw_pgn_preview or "" for r in back.collect()} == found


def test_feed_lag_quantiles_lie_between_the_real_ones(spark, sf01):
    rows = estimates.approx_feed_lag_quantiles(spark, sf01).collect()
    assert rows and len({r.time_category for r in rows}) == len(rows)
    for r in rows:
        numbers = [v for v in r.asDict().values() if isinstance(v, float)]
        assert numbers == sorted(numbers)


def test_quarantines_pass_the_rest_on(spark, odd, tmp_path):
    failing = quality.malformed_game_quarantine(spark, odd, str(tmp_path / "games")).count()
    passed = spark.read.parquet(str(tmp_path / "games" / "passed"))
    assert failing > 0 and failing + passed.count() == games.archive_games(spark, odd).count()
    assert "movetext" in passed.columns and "reasons" not in passed.columns
    rejected = feed.feed_quarantine(spark, odd, str(tmp_path / "feed"))
    valid = spark.read.parquet(str(tmp_path / "feed" / "passed"))
    offsets = tables.feed_records(spark, odd).select("feed_offset").distinct()
    assert rejected.select("feed_offset").union(valid.select("feed_offset")).distinct().count() == offsets.count()
    assert rejected.join(valid, "feed_offset").isEmpty() and not valid.isEmpty()
