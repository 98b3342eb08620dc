"""Jobs that build the game tables from the archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import games as G
from rookery.operators import lines as L
from rookery.operators import reports as R
from rookery.plans import common
from rookery.session import work_path

GAMES_TABLE_SCHEMA = (
    "archive_id BIGINT, first_line_no BIGINT, event STRING, site STRING, white STRING, "
    "black STRING, result STRING, utc_date STRING, utc_time STRING, white_elo INT, "
    "black_elo INT, eco STRING, opening STRING, time_control STRING, termination STRING")


def write_games_table(games: DataFrame, path: str) -> None:
    """Write the games table as Parquet. The write replaces the folder as a whole on job
    commit, so a rerun after a stop leaves each archive's games written exactly once."""
    games.select(*G.ARCHIVE_GAMES_COLUMNS).write.mode("overwrite").parquet(path)


def read_games_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GAMES_TABLE_SCHEMA).parquet(path)


def archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every game record of the landed archives into the reusable games table."""
    path = work_path(spark, "games")
    write_games_table(common.games(spark, data_dir), path)
    return read_games_table(spark, path)


def enriched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysable games with rating bracket, base time, time category and outcome flags."""
    return G.enriched_columns(common.enriched(spark, data_dir))


def assembled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.assemble_games(common.lines(spark, data_dir))


def game_tags_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.game_tags_long(common.lines(spark, data_dir))


def clean_movetext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain move lists: comments and continuation markers stripped from each movetext."""
    assembled = G.assemble_games(common.lines(spark, data_dir))
    return assembled.select(*G.GAME_KEY, G.clean_movetext("movetext").alias("moves"))


def header_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.header_blocks(common.lines(spark, data_dir))


def games_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the enriched games as the SQL view ``games`` and return what the view holds,
    so analysts can run their own SQL against it."""
    R.register_games_view(G.enriched_columns(common.enriched(spark, data_dir)))
    return spark.sql("SELECT * FROM games")


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

ARCHIVE_GAMES_SQL = (common.GAMES_CTE_SQL + "SELECT " + ", ".join(G.ARCHIVE_GAMES_COLUMNS)
                     + " FROM games")

ENRICHED_GAMES_SQL = (common.GAMES_CTE_SQL + "SELECT " + ", ".join(G.ENRICHED_COLUMNS)
                      + " FROM enriched")

_IN_HEADER = "(last_blank IS NULL OR last_blank < game)"

ASSEMBLED_GAMES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT archive_id, game AS first_line_no, max(line_no) AS last_line_no,\n"
    "  string_agg(text, chr(10) ORDER BY line_no) FILTER (WHERE " + _IN_HEADER + ") AS header,\n"
    "  string_agg(text, ' ' ORDER BY line_no) FILTER (WHERE NOT " + _IN_HEADER + " AND text <> '')"
    " AS movetext\nFROM marked WHERE game IS NOT NULL GROUP BY archive_id, game")

GAME_TAGS_LONG_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT archive_id, first_line_no, CAST(row_number() OVER (PARTITION BY archive_id, first_line_no\n"
    "  ORDER BY line_no) AS INTEGER) AS tag_pos, name, value FROM tags")

CLEAN_MOVETEXT_SQL = (
    "SELECT archive_id, first_line_no, CASE WHEN movetext IS NULL THEN NULL ELSE\n"
    "  array_to_string(list_filter(string_split_regex(trim(regexp_replace(movetext, '\\{[^}]*\\}', ' ', 'g')),\n"
    "    '\\s+'), lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]+\\.\\.\\.')), ' ') END AS moves\n"
    "FROM (" + ASSEMBLED_GAMES_SQL + ")")
