"""Data-quality jobs: validation with reasons, duplicate deliveries, late games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import chess


def game_checks() -> tuple[tuple[str, Column], ...]:
    """Checks applied to every game record, in reporting order: (reason, failing condition)."""
    tc = F.col("time_control")
    return (
        ("missing_site", F.col("site").isNull()),
        ("bad_white_elo", F.col("white_elo").isNull()),
        ("bad_black_elo", F.col("black_elo").isNull()),
        ("missing_result", F.col("result").isNull()),
        ("unfinished", F.col("result").isNotNull() & ~chess.is_finished("result")),
        ("bad_time_control", tc.isNull() | ~((tc == "-") | tc.rlike(r"^[0-9]+\+[0-9]+$"))),
        ("missing_opening", F.col("opening").isNull()),
        ("invalid_bytes", F.col("invalid_bytes")),
        ("no_movetext", F.col("movetext").isNull()),
    )


def with_reasons(games: DataFrame) -> DataFrame:
    """Add ``reasons``: every failed check in order (empty array when the game passes)."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in game_checks()]),
                       lambda r: r.isNotNull())
    return games.withColumn("reasons", reasons)


def split_valid(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing games unchanged, failing games with reasons)``."""
    checked = with_reasons(games)
    failing = checked.filter(F.size("reasons") > 0)
    passing = checked.filter(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def duplicate_games(games: DataFrame) -> DataFrame:
    """Sites held by more than one game record, with where the first record lies.

    A heavily repeated site is combined map-side before the shuffle like any other key.
    """
    g = games.filter(F.col("site").isNotNull())
    agg = g.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("archive_id").alias("archives"),
        F.min(F.struct("archive_id", "first_line_no")).alias("_first"))
    return (agg.filter(F.col("records") > 1)
            .select("site", "records", "archives",
                    F.col("_first.archive_id").alias("first_archive_id"),
                    F.col("_first.first_line_no").alias("first_line_no")))


DEDUP_COLUMNS = ["site", "archive_id", "first_line_no", "copies", "white", "black", "result",
                 "white_elo", "black_elo", "time_control", "opening"]


def deduplicate_games(games: DataFrame, archive_files: DataFrame) -> DataFrame:
    """One record per site, from the earliest-landed file (then smallest archive id, then
    position); records without a site are kept as they are.

    One aggregation does both: a record without a site is its own group. ``min`` over a
    struct ordered by (landed_at, archive_id, first_line_no) picks the kept record with a
    map-side partial step, so a site copied into a large share of all records never lands
    whole in one task.
    """
    landed = archive_files.select("archive_id", "landed_at")
    g = games.join(landed, "archive_id", "left")
    payload = ["white", "black", "result", "white_elo", "black_elo", "time_control", "opening"]
    pick = F.struct(F.col("landed_at").isNull().alias("_nl"), "landed_at", "archive_id",
                    "first_line_no", *payload)
    own_group = F.when(F.col("site").isNull(), F.struct("archive_id", "first_line_no"))
    kept = (g.groupBy("site", own_group.alias("_own"))
            .agg(F.min(pick).alias("_k"), F.count(F.lit(1)).alias("copies")))
    return kept.select("site", "_k.archive_id", "_k.first_line_no", "copies",
                       *[F.col("_k." + c).alias(c) for c in payload])


def late_games_by_archive(games: DataFrame, period_start: str = "2026.03.01") -> DataFrame:
    """Per archive: game records played before the archive's period (late arrivals)."""
    late = F.col("utc_date").isNotNull() & (F.col("utc_date") < period_start)
    return games.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(late).cast("long").alias("late_games"),
        F.min(F.when(late, F.col("first_line_no"))).alias("first_late_line_no"))
