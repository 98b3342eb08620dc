"""Jobs over the half-moves of all games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.moves import with_half_moves
from rookery.operators import games as G
from rookery.operators import moves as M
from rookery.plans import common
from rookery.session import work_path


def games_with_moves(spark: SparkSession, data_dir: str, noted: str | None = None, notes: bool = True) -> DataFrame:
    """Enriched games with their ``moves``, from one reading of the archive lines.

    ``noted`` leaves out games without a single note of that kind (``clk`` or ``eval``) before their moves are read.
    """
    games = G.enrich(G.parse_games_with_movetext(common.lines(spark, data_dir)))
    if noted:
        games = games.filter(F.contains("movetext", F.lit(f"[%{noted} ")))
    return with_half_moves(games, notes)


def game_moves(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every half-move of every game, with clock and evaluation, as a table and return it."""
    games = with_half_moves(G.assemble_games(common.lines(spark, data_dir)))
    out = path or work_path(spark, "game_moves")
    M.game_moves(games).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def opening_explorer(spark: SparkSession, data_dir: str, depth: int = 6) -> DataFrame:
    return M.opening_explorer(games_with_moves(spark, data_dir, notes=False), depth)


def time_trouble_outcomes(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    return M.time_trouble(games_with_moves(spark, data_dir, "clk"), share)


def blunders_by_clock(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    return M.blunders_by_clock(games_with_moves(spark, data_dir, "eval"), threshold)


def opening_novelties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's first new half-move, whatever its result."""
    return M.opening_novelties(with_half_moves(G.parse_games_with_movetext(common.lines(spark, data_dir))))
