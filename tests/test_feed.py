import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rookery.operators import feed as FD
from rookery.plans import streams
from rookery.sources import tables
from rookery.streaming import feed as S

COMPARED = ["site", "white", "black", "result", "white_elo", "black_elo", "time_control",
            "opening", "utc_date", "utc_time", "complete"]


def test_feed_dedup_counts_every_delivery(spark, odd):
    records = tables.feed_records(spark, odd)
    dedup = FD.feed_dedup(records).collect()
    assert sum(r.deliveries for r in dedup) == records.count()
    assert len(dedup) == records.select("feed_offset").distinct().count()
    assert all(r.received_at <= r.last_received_at for r in dedup)


def test_quarantine_reasons(spark):
    # Invented feed records: a keep-alive, text with no game header, a record cut off
    # inside the movetext, one with no Result tag, and a valid one.
    from datetime import datetime
    t = datetime(2026, 3, 1)
    rows = [
        (1, t, None),
        (2, t, "   "),
        (3, t, "hello\n\n1. e4 1-0"),
        (4, t, '[Event "Rated Blitz game"]\n[Result "1-0"]\n\n1. e4 e5 2.'),
        (5, t, '[Event "Rated Blitz game"]\n\n1. e4 1-0'),
        (6, t, '[Event "Rated Blitz game"]\n[Result "1-0"]\n\n1. e4 1-0\n'),
    ]
    df = spark.createDataFrame(rows, tables.FEED_RECORDS_SCHEMA)
    valid, rejected = FD.feed_quarantine(df)
    assert {r.feed_offset: r.reason for r in rejected.collect()} == {
        1: "empty", 2: "empty", 3: "no_header", 4: "truncated", 5: "no_result_tag"}
    assert [r.feed_offset for r in valid.collect()] == [6]


def _split_feed(path, out_dir, parts, reverse=False):
    table = pq.read_table(path)
    n = table.num_rows
    order = list(range(n))[::-1] if reverse else list(range(n))
    table = table.take(pa.array(order))
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"feed_records_{i:03d}.parquet"))


def test_time_category_totals_ignore_replays(spark, odd):
    src = tempfile.mkdtemp(prefix="feed-src-")
    work = tempfile.mkdtemp(prefix="feed-tc-")
    _split_feed(tables.table_path(odd, "feed_records"), src, 4)
    S.start_time_category_totals(S.feed_stream(spark, src, max_files_per_trigger=1),
                                 f"{work}/t", f"{work}/ck").awaitTermination()
    got = {r.time_category: r.total_games for r in S.time_category_report(spark, f"{work}/t").collect()}
    games = FD.feed_games(tables.feed_records(spark, odd))
    from pyspark.sql import functions as F
    from rookery.functions import chess
    batch = (games.filter(F.col("complete") & F.col("white_elo").isNotNull()
                          & chess.is_finished("result"))
             .groupBy(chess.time_category(chess.base_seconds("time_control")).alias("c")).count())
    assert got == {r.c: r["count"] for r in batch.collect()}


@pytest.fixture
def feed_folder(tmp_path):
    """The invented games of three feed records, stored as a table of two files."""
    from datetime import datetime
    game = ('[Event "Rated Blitz game"]\n[Site "{}"]\n[Result "1-0"]\n[UTCDate "2026.03.01"]\n[UTCTime "10:05:00"]\n'
            '[WhiteElo "1500"]\n[TimeControl "180+0"]\n\n1. e4 1-0')
    folder = tmp_path / "feed_records.parquet"
    folder.mkdir()
    for name, offsets in (("part-0", [1, 2]), ("part-1", [2, 3])):
        table = pa.table({"feed_offset": offsets, "received_at": [datetime(2026, 3, 1, 11)] * 2,
                          "pgn": [game.format(n) for n in offsets]})
        pq.write_table(table, folder / f"{name}.parquet")
    return str(tmp_path)


def test_ingest_reads_a_feed_of_many_files(spark, feed_folder):
    rows = streams.feed_game_ingest(spark, feed_folder).collect()
    assert sorted((r.feed_offset, r.site) for r in rows) == [(1, "1"), (2, "2"), (3, "3")]


def test_hourly_outcomes_read_a_feed_of_many_files(spark, feed_folder):
    rows = streams.feed_hourly_outcomes(spark, feed_folder).collect()
    assert [(r.games, r.white_wins, r.black_wins, r.draws) for r in rows] == [(3, 3, 0, 0)]


def test_time_category_outcomes_read_a_feed_of_many_files(spark, feed_folder):
    rows = streams.feed_time_category_outcomes(spark, feed_folder).collect()
    assert [(r.time_category, r.total_games, float(r.white_win_pct)) for r in rows] == [("Blitz", 3, 100.0)]


def test_parsing_splits_each_text_once(spark):
    games = FD.parse_feed(spark.createDataFrame([], tables.FEED_RECORDS_SCHEMA))
    assert games._jdf.queryExecution().optimizedPlan().toString().count("split(pgn") == 1
