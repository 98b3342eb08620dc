"""Data-quality jobs over the game records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import games as G
from rookery.operators import quality as Q
from rookery.plans import common
from rookery.session import work_path, written
from rookery.sources import tables


def malformed_game_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Set aside failing games with all their reasons, and return them.

    ``path`` gets two tables: ``quarantine``, and ``passed`` with all other games unchanged, for the jobs that follow.
    """
    full = written(G.parse_games_with_movetext(common.lines(spark, data_dir)), "checked_games")
    passing, failing = Q.split_valid(full)
    out = path or work_path(spark, "checked_games")
    passing.write.mode("overwrite").parquet(f"{out}/passed")
    failing.select(*G.GAME_KEY, "site", "reasons").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_games(common.games(spark, data_dir))


def deduplicated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.deduplicate_games(common.games(spark, data_dir), tables.archive_files(spark, data_dir))


def late_games_by_archive(spark: SparkSession, data_dir: str,
                          period_start: str = "2026.03.01") -> DataFrame:
    return Q.late_games_by_archive(common.games(spark, data_dir), period_start)


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

DUPLICATE_GAMES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT site, count(*) AS records, count(DISTINCT archive_id) AS archives,\n"
    "  arg_min(archive_id, (archive_id, first_line_no)) AS first_archive_id,\n"
    "  arg_min(first_line_no, (archive_id, first_line_no)) AS first_line_no\n"
    "FROM games WHERE site IS NOT NULL GROUP BY site HAVING count(*) > 1")

DEDUPLICATED_GAMES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT site, archive_id, first_line_no, copies, white, black, result, white_elo, black_elo,\n"
    "  time_control, opening FROM (\n"
    "  SELECT g.*, count(*) OVER (PARTITION BY g.site) AS copies,\n"
    "    row_number() OVER (PARTITION BY g.site ORDER BY f.landed_at IS NULL, f.landed_at,\n"
    "                       g.archive_id, g.first_line_no) AS rn\n"
    "  FROM games g LEFT JOIN archive_files f USING (archive_id) WHERE g.site IS NOT NULL)\n"
    "WHERE rn = 1\n"
    "UNION ALL SELECT site, archive_id, first_line_no, 1 AS copies, white, black, result, white_elo,\n"
    "  black_elo, time_control, opening FROM games WHERE site IS NULL")

LATE_GAMES_BY_ARCHIVE_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT archive_id, count(*) AS games,\n"
    "  count(*) FILTER (WHERE utc_date IS NOT NULL AND utc_date < '2026.03.01') AS late_games,\n"
    "  min(first_line_no) FILTER (WHERE utc_date IS NOT NULL AND utc_date < '2026.03.01')"
    " AS first_late_line_no\nFROM games GROUP BY archive_id")
