"""Shared steps of the named jobs: reading inputs and building the games tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rookery.operators import games as G
from rookery.sources import tables

DATE_TAG = (("Date", "date"),)
TITLE_TAGS = (("WhiteTitle", "white_title"), ("BlackTitle", "black_title"))
DIFF_TAGS = (("WhiteRatingDiff", "white_rating_diff"), ("BlackRatingDiff", "black_rating_diff"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.pgn_lines(spark, data_dir)


# Everything that reports read from a game's tags; a stored games table holds all of it.
STORED_TAGS = DATE_TAG + TITLE_TAGS + DIFF_TAGS
STORED_GAMES_SCHEMA = (
    "archive_id BIGINT, first_line_no BIGINT, event STRING, site STRING, white STRING, "
    "black STRING, result STRING, utc_date STRING, utc_time STRING, white_elo INT, "
    "black_elo INT, eco STRING, opening STRING, time_control STRING, termination STRING, "
    + ", ".join(f"{column} STRING" for _, column in STORED_TAGS))


def store_games(lines: DataFrame, data_dir: str) -> None:
    """Parse archive lines into the games table of the folder ``data_dir``. From then on, jobs over that
    folder read the table and need no archives."""
    G.parse_games(lines, STORED_TAGS).write.mode("overwrite").parquet(tables.table_path(data_dir, "games"))


def stored_games(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The games table stored in ``data_dir``, if there is one."""
    try:
        return spark.read.schema(STORED_GAMES_SCHEMA).parquet(tables.table_path(data_dir, "games"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def games(spark: SparkSession, data_dir: str, extra_tags=(), only=None) -> DataFrame:
    """The typed games table (one row per game record): the stored one if the folder has it, else parsed
    from the archive lines. ``only`` limits it to the named columns, so only they are read, or their tags shuffled."""
    extra = [column for _, column in extra_tags]
    stored = stored_games(spark, data_dir)
    if stored is not None:
        return stored.select([c for c in G.ARCHIVE_GAMES_COLUMNS + extra if only is None or c in {*only, *G.GAME_KEY}])
    return G.parse_games(lines(spark, data_dir), tuple(extra_tags), only)


def enriched(spark: SparkSession, data_dir: str, extra_tags=(), only=None) -> DataFrame:
    """Analysable games with bracket, time category and outcome flags. ``only`` names the
    game columns a report reads beyond those the enrichment needs."""
    wanted = None if only is None else set(only) | set(G.ENRICH_INPUTS)
    return G.enrich(games(spark, data_dir, extra_tags, wanted))


# --- SQL restatements for DuckDB -------------------------------------------------------
# The same tables stated independently in DuckDB SQL, over views named like the input
# tables. They serve as oracles for the Spark jobs.

# A well-formed UTF-8 sequence, and the longest invalid starts of one, as hex byte pairs.
_UTF8_VALID = ("[0-7][0-9A-F]|[C-D][2-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
               "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
               "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
               "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")
_UTF8_PARTIAL = ("E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
                 "|F0[9AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]"
                 "|F[1-3][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F48[0-9A-F]")

# DuckDB: raw bytes to text, each invalid sequence replaced by U+FFFD.
SQL_DECODE = (
    "decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({raw}), "
    f"'{_UTF8_VALID}|{_UTF8_PARTIAL}|..'), lambda x: CASE WHEN regexp_full_match(x, "
    f"'{_UTF8_VALID}') THEN x ELSE 'EFBFBD' END), '')))")
# DuckDB: the same, but with U+FFFD for each single invalid byte.
SQL_REPAIR = SQL_DECODE.replace("|" + _UTF8_PARTIAL, "")
SQL_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
SQL_CLEAN = "rtrim(ltrim({t}, " + SQL_WS + " || chr(65279)), " + SQL_WS + ")"
SQL_PARSE_INT = ("CASE WHEN regexp_full_match(trim({v}, " + SQL_WS + "), '[+-]?[0-9]+') "
                 "THEN try_cast(trim({v}, " + SQL_WS + ") AS INTEGER) END")

_TAG_COLUMNS = [("Event", "event"), ("Site", "site"), ("White", "white"), ("Black", "black"),
                ("Result", "result"), ("UTCDate", "utc_date"), ("UTCTime", "utc_time"),
                ("ECO", "eco"), ("Opening", "opening"), ("TimeControl", "time_control"),
                ("Termination", "termination"), ("Date", "date"), ("WhiteTitle", "white_title"),
                ("BlackTitle", "black_title"), ("WhiteRatingDiff", "white_rating_diff"),
                ("BlackRatingDiff", "black_rating_diff")]

# Lines, game assignment and tags; then one row per game record (archive_games plus a
# few more tags), and the analysable games with their derived columns (enriched).
GAMES_CTE_SQL = (
    "WITH decoded AS (\n"
    "  SELECT archive_id, line_no, " + SQL_DECODE.format(raw="raw") + " AS dtext FROM pgn_lines\n"
    "), cleaned AS (\n"
    "  SELECT archive_id, line_no, " + SQL_CLEAN.format(t="dtext") + " AS text FROM decoded\n"
    "), marked AS (\n"
    "  SELECT archive_id, line_no, text,\n"
    "    max(CASE WHEN starts_with(text, '[Event ') THEN line_no END) OVER w AS game,\n"
    "    max(CASE WHEN text = '' THEN line_no END) OVER w AS last_blank\n"
    "  FROM cleaned\n"
    "  WINDOW w AS (PARTITION BY archive_id ORDER BY line_no\n"
    "               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)\n"
    "), tags AS (\n"
    "  SELECT archive_id, game AS first_line_no, line_no,\n"
    "    regexp_extract(text, '^\\[([^ ]*)', 1) AS name,\n"
    "    CASE WHEN regexp_matches(text, '(?s)\".*\"')\n"
    "         THEN regexp_extract(text, '(?s)^[^\"]*\"(.*)\"', 1) END AS value\n"
    "  FROM marked\n"
    "  WHERE game IS NOT NULL AND (last_blank IS NULL OR last_blank < game)\n"
    "    AND starts_with(text, '[')\n"
    "), rated AS (\n"
    "  SELECT *, " + SQL_PARSE_INT.format(v="value") + " AS parsed FROM tags\n"
    "), games AS (\n"
    "  SELECT archive_id, first_line_no,\n"
    + "".join(f"    arg_max_null(value, line_no) FILTER (WHERE name = '{t}') AS {c},\n"
              for t, c in _TAG_COLUMNS)
    + "    arg_max(parsed, line_no) FILTER (WHERE name = 'WhiteElo' AND parsed IS NOT NULL) AS white_elo,\n"
    "    arg_max(parsed, line_no) FILTER (WHERE name = 'BlackElo' AND parsed IS NOT NULL) AS black_elo\n"
    "  FROM rated GROUP BY archive_id, first_line_no\n"
    "), timed AS (\n"
    "  SELECT *, CASE WHEN contains(time_control, '+') THEN "
    + SQL_PARSE_INT.format(v="split_part(time_control, '+', 1)") + " END AS base_seconds\n"
    "  FROM games\n"
    "), categorised AS (\n"
    "  SELECT *, CASE WHEN base_seconds IS NULL THEN 'Unknown' WHEN base_seconds < 180 THEN 'Bullet'\n"
    "    WHEN base_seconds < 600 THEN 'Blitz' WHEN base_seconds < 1800 THEN 'Rapid'\n"
    "    ELSE 'Classical' END AS time_category\n"
    "  FROM timed\n"
    "), enriched AS (\n"
    "  SELECT *, CAST(trunc(white_elo / 100.0) * 100 AS INTEGER) AS elo_bracket,\n"
    "    CASE WHEN result = '1-0' THEN 1 ELSE 0 END AS white_win,\n"
    "    CASE WHEN result = '0-1' THEN 1 ELSE 0 END AS black_win,\n"
    "    CASE WHEN result = '1/2-1/2' THEN 1 ELSE 0 END AS draw\n"
    "  FROM categorised\n"
    "  WHERE white_elo IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')\n"
    ")\n")


def sql_pct(part: str, total: str) -> str:
    """DuckDB: (part / total) * 100 as a double, rounded to two places."""
    return f"round((CAST({part} AS DOUBLE) / {total}) * 100, 2)"
