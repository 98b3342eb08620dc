"""Outcome reports: White's first-move advantage by rating, tier, pace, opening and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import games as G
from rookery.operators import reports as R
from rookery.plans import common
from rookery.sources import tables


def elo_bracket_outcomes(spark: SparkSession, data_dir: str, min_games: int = 1000) -> DataFrame:
    return R.outcomes_by_bracket(common.enriched(spark, data_dir, only=()), min_games)


def elo_bracket_tiers(spark: SparkSession, data_dir: str, min_games: int = 1000) -> DataFrame:
    brackets = R.outcomes_by_bracket(common.enriched(spark, data_dir, only=()), min_games)
    return R.label_tiers(brackets, tables.rating_tiers(spark, data_dir))


def top_openings_by_time_category(spark: SparkSession, data_dir: str, min_games: int = 500,
                                  k: int = 3) -> DataFrame:
    return R.top_openings(common.enriched(spark, data_dir, only=["opening"]), min_games, k)


def opening_stats_by_time_category(spark: SparkSession, data_dir: str,
                                   min_games: int = 500) -> DataFrame:
    return R.opening_stats(common.enriched(spark, data_dir, only=["opening"]), min_games)


def time_category_outcomes_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_category_outcomes_sql(spark, common.enriched(spark, data_dir, only=()))


def black_bracket_outcomes(spark: SparkSession, data_dir: str, min_games: int = 1000) -> DataFrame:
    return R.outcomes_by_black_bracket(common.enriched(spark, data_dir, only=["black_elo"]), min_games)


def bracket_time_category_outcomes(spark: SparkSession, data_dir: str,
                                   min_games: int = 0) -> DataFrame:
    return R.outcomes_by_bracket_and_time_category(common.enriched(spark, data_dir, only=()), min_games)


def tier_rollup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.outcomes_by_tier(common.enriched(spark, data_dir, only=()), tables.rating_tiers(spark, data_dir))


def hourly_white_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_white_advantage(common.enriched(spark, data_dir))


def time_forfeit_rate_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_forfeit_rate_by_bracket(common.enriched(spark, data_dir))


def termination_by_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.termination_by_time_category(common.enriched(spark, data_dir))


def eco_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.eco_outcomes(common.enriched(spark, data_dir))


def opening_family_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.opening_family_outcomes(common.enriched(spark, data_dir))


def rated_casual_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rated_casual_outcomes(common.enriched(spark, data_dir))


def bot_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bot_game_outcomes(common.enriched(spark, data_dir, common.TITLE_TAGS))


def popular_openings_by_bracket(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return R.popular_openings_by_bracket(common.enriched(spark, data_dir), k)


def rating_gap_outcomes(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    return R.rating_gap_outcomes(common.enriched(spark, data_dir), width)


def equal_rating_white_advantage(spark: SparkSession, data_dir: str, max_gap: int = 50) -> DataFrame:
    return R.equal_rating_white_advantage(common.enriched(spark, data_dir), max_gap)


def expected_vs_actual_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.expected_vs_actual_score(common.enriched(spark, data_dir))


def bracket_win_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bracket_win_rate_intervals(common.enriched(spark, data_dir))


def daily_game_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_game_volume(common.games(spark, data_dir))


def event_time_control_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_time_control_mismatch(common.games(spark, data_dir))


def game_length_by_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-moves per game by time category and result; tags and movetext from one scan."""
    full = G.parse_games_with_movetext(common.lines(spark, data_dir))
    enriched = G.enrich(full).withColumn("moves", G.clean_movetext("movetext"))
    return R.game_length_by_time_category(enriched)


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

def _outcome_sql(keys: str, source: str = "enriched", where: str = "", having: str = "",
                 key_select: str | None = None) -> str:
    p = common.sql_pct
    return (common.GAMES_CTE_SQL
            + f"SELECT {key_select or keys}, CAST(sum(white_win) AS BIGINT) AS white_wins,\n"
            "  CAST(sum(black_win) AS BIGINT) AS black_wins, CAST(sum(draw) AS BIGINT) AS draws,\n"
            "  count(*) AS total_games, " + p("sum(white_win)", "count(*)") + " AS white_win_pct,\n"
            "  " + p("sum(black_win)", "count(*)") + " AS black_win_pct, "
            + p("sum(draw)", "count(*)") + " AS draw_pct\n"
            f"FROM {source} {where} GROUP BY {keys} {having}")


ELO_BRACKET_OUTCOMES_SQL = _outcome_sql("elo_bracket", having="HAVING count(*) > 1000") + \
    " ORDER BY elo_bracket"

ELO_BRACKET_TIERS_SQL = (
    "SELECT b.elo_bracket, t.tier_label, b.white_win_pct, b.black_win_pct, b.draw_pct,\n"
    "  b.total_games FROM (" + ELO_BRACKET_OUTCOMES_SQL.replace(" ORDER BY elo_bracket", "")
    + ") b LEFT JOIN rating_tiers t ON b.elo_bracket >= t.tier_min AND b.elo_bracket < t.tier_max\n"
    "ORDER BY b.elo_bracket")

BLACK_BRACKET_OUTCOMES_SQL = (
    _outcome_sql("black_bracket",
                 source="(SELECT *, CAST(trunc(black_elo / 100.0) * 100 AS INTEGER) AS black_bracket"
                        " FROM enriched WHERE black_elo IS NOT NULL)",
                 having="HAVING count(*) > 1000") + " ORDER BY black_bracket")

BRACKET_TIME_CATEGORY_OUTCOMES_SQL = _outcome_sql("elo_bracket, time_category")

_OPENING_STATS = (
    "SELECT time_category, opening, count(*) AS games_played,\n"
    "  CAST(sum(white_win) AS BIGINT) AS white_wins, "
    + common.sql_pct("sum(white_win)", "count(*)") + " AS white_win_pct\n"
    "FROM enriched WHERE opening IS NOT NULL GROUP BY time_category, opening\n"
    "HAVING count(*) > 500")

OPENING_STATS_BY_TIME_CATEGORY_SQL = common.GAMES_CTE_SQL + _OPENING_STATS

TOP_OPENINGS_BY_TIME_CATEGORY_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY time_category\n"
    "  ORDER BY white_win_pct DESC, games_played DESC, opening ASC) AS INTEGER) AS rank\n"
    "  FROM (" + _OPENING_STATS + ")) WHERE rank <= 3 ORDER BY time_category, rank")

TIME_CATEGORY_OUTCOMES_SQL_ORACLE = (
    common.GAMES_CTE_SQL
    + "SELECT time_category, count(*) AS total_games,\n"
    "  CAST(round(100.0 * sum(white_win) / count(*), 2) AS DECIMAL(27,2)) AS white_win_pct,\n"
    "  CAST(round(100.0 * sum(draw) / count(*), 2) AS DECIMAL(27,2)) AS draw_pct\n"
    "FROM enriched GROUP BY time_category ORDER BY total_games DESC, time_category")

TIER_ROLLUP_OUTCOMES_SQL = _outcome_sql(
    "tier_label", source="(SELECT e.*, t.tier_label FROM enriched e LEFT JOIN rating_tiers t"
                         " ON e.elo_bracket >= t.tier_min AND e.elo_bracket < t.tier_max)")


def _rate_sql(keys: str, source: str, with_black: bool = True, key_select: str | None = None) -> str:
    p = common.sql_pct
    black = (p("sum(black_win)", "count(*)") + " AS black_win_pct, ") if with_black else ""
    return (common.GAMES_CTE_SQL
            + f"SELECT {key_select or keys}, count(*) AS total_games, "
            + p("sum(white_win)", "count(*)") + " AS white_win_pct, " + black
            + p("sum(draw)", "count(*)") + f" AS draw_pct FROM {source} GROUP BY {keys}")


HOURLY_WHITE_ADVANTAGE_SQL = _rate_sql(
    "hour", "(SELECT *, CASE WHEN regexp_full_match(utc_time, "
            "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(substr(utc_time, 1, 2) AS INTEGER)"
            " END AS hour FROM enriched)", with_black=False)

ECO_OUTCOMES_SQL = _rate_sql("eco", "enriched")

RATED_CASUAL_OUTCOMES_SQL = _rate_sql(
    "kind, time_category", "(SELECT *, CASE WHEN starts_with(event, 'Rated ') THEN 'rated'"
                           " WHEN starts_with(event, 'Casual ') THEN 'casual' ELSE 'other' END"
                           " AS kind FROM enriched)", with_black=False)

BOT_GAME_OUTCOMES_SQL = _rate_sql(
    "bot_side, time_category",
    "(SELECT *, CASE WHEN coalesce(white_title = 'BOT', false) AND coalesce(black_title = 'BOT', false)"
    " THEN 'both' WHEN coalesce(white_title = 'BOT', false) THEN 'white'"
    " WHEN coalesce(black_title = 'BOT', false) THEN 'black' ELSE 'none' END AS bot_side FROM enriched)")

TIME_FORFEIT_RATE_BY_BRACKET_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT elo_bracket, time_category, count(*) AS total_games,\n"
    "  count(*) FILTER (WHERE termination = 'Time forfeit') AS forfeits,\n"
    "  " + common.sql_pct("count(*) FILTER (WHERE termination = 'Time forfeit')", "count(*)")
    + " AS forfeit_pct FROM enriched GROUP BY elo_bracket, time_category")

TERMINATION_BY_TIME_CATEGORY_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT time_category, termination, games, "
    + common.sql_pct("games", "sum(games) OVER (PARTITION BY time_category)") + " AS share_pct\n"
    "FROM (SELECT time_category, termination, count(*) AS games FROM enriched\n"
    "      GROUP BY time_category, termination)")

OPENING_FAMILY_OUTCOMES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT family, count(*) AS games, count(DISTINCT opening) AS variations, "
    + common.sql_pct("sum(white_win)", "count(*)") + " AS white_win_pct, "
    + common.sql_pct("sum(black_win)", "count(*)") + " AS black_win_pct, "
    + common.sql_pct("sum(draw)", "count(*)") + " AS draw_pct\n"
    "FROM (SELECT *, trim(split_part(opening, ':', 1), " + common.SQL_WS + ") AS family\n"
    "      FROM enriched WHERE opening IS NOT NULL) GROUP BY family")

POPULAR_OPENINGS_BY_BRACKET_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT elo_bracket, rank, opening, games, white_win_pct FROM (\n"
    "  SELECT elo_bracket, opening, count(*) AS games, "
    + common.sql_pct("sum(white_win)", "count(*)") + " AS white_win_pct,\n"
    "    CAST(row_number() OVER (PARTITION BY elo_bracket ORDER BY count(*) DESC, opening)"
    " AS INTEGER) AS rank\n"
    "  FROM enriched WHERE opening IS NOT NULL GROUP BY elo_bracket, opening) WHERE rank <= 3")

RATING_GAP_OUTCOMES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT gap_bucket, count(*) AS games, CAST(sum(white_win) AS BIGINT) AS white_wins,\n"
    "  CAST(sum(draw) AS BIGINT) AS draws, CAST(sum(black_win) AS BIGINT) AS black_wins,\n"
    "  (sum(white_win) + sum(draw) * 0.5) / count(*) AS white_score\n"
    "FROM (SELECT *, CAST(floor((white_elo - black_elo) / 50.0) * 50 AS INTEGER) AS gap_bucket\n"
    "      FROM enriched WHERE black_elo IS NOT NULL) GROUP BY gap_bucket")

EQUAL_RATING_WHITE_ADVANTAGE_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT elo_bracket, count(*) AS games,\n"
    "  (sum(white_win) + sum(draw) * 0.5) / count(*) AS white_score,\n"
    "  avg(CAST(white_elo - black_elo AS DOUBLE)) AS mean_gap\n"
    "FROM enriched WHERE black_elo IS NOT NULL AND abs(white_elo - black_elo) <= 50\n"
    "GROUP BY elo_bracket")

EXPECTED_VS_ACTUAL_SCORE_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT elo_bracket, games, actual_score, expected_score, actual_score - expected_score AS excess\n"
    "FROM (SELECT elo_bracket, count(*) AS games, avg(white_win + draw * 0.5) AS actual_score,\n"
    "  avg(1.0 / (1.0 + pow(10.0, (CAST(black_elo AS DOUBLE) - white_elo) / 400.0))) AS expected_score\n"
    "  FROM enriched WHERE black_elo IS NOT NULL GROUP BY elo_bracket)")

BRACKET_WIN_RATE_INTERVALS_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT elo_bracket, n, w, p,\n"
    "  (p + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)))"
    " / (1 + 1.96 * 1.96 / n) AS low,\n"
    "  (p + 1.96 * 1.96 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)))"
    " / (1 + 1.96 * 1.96 / n) AS high\n"
    "FROM (SELECT elo_bracket, count(*) AS n, CAST(sum(white_win) AS BIGINT) AS w,\n"
    "  CAST(sum(white_win) AS DOUBLE) / count(*) AS p FROM enriched GROUP BY elo_bracket)")

DAILY_GAME_VOLUME_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT utc_date, time_category, count(*) AS games,\n"
    "  count(*) FILTER (WHERE result IN ('1-0', '0-1', '1/2-1/2')) AS finished\n"
    "FROM categorised GROUP BY utc_date, time_category")

EVENT_TIME_CONTROL_MISMATCH_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT event_speed, time_category, count(*) AS games,\n"
    "  coalesce(event_speed = time_category, false) AS agree\n"
    "FROM (SELECT *, CASE " + " ".join(
        f"WHEN regexp_matches(event, '\\b{s}\\b') THEN '{s}'" for s in R.EVENT_SPEEDS)
    + " END AS event_speed FROM categorised) GROUP BY event_speed, time_category")


def time_control_increment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.increment_outcomes(common.enriched(spark, data_dir))


def opening_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.opening_score_by_tier(common.enriched(spark, data_dir),
                                   tables.rating_tiers(spark, data_dir))


TIME_CONTROL_INCREMENT_OUTCOMES_SQL = _rate_sql(
    "time_category, increment",
    "(SELECT *, CASE WHEN contains(time_control, '+') THEN "
    + common.SQL_PARSE_INT.format(v="split_part(time_control, '+', -1)")
    + " END AS increment FROM enriched)", with_black=False)

OPENING_RATING_DRIFT_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT e.opening, t.tier_label, count(*) AS games,\n"
    "  (sum(white_win) + sum(draw) * 0.5) / count(*) AS white_score\n"
    "FROM enriched e LEFT JOIN rating_tiers t ON e.elo_bracket >= t.tier_min AND e.elo_bracket < t.tier_max\n"
    "WHERE e.opening IS NOT NULL GROUP BY e.opening, t.tier_label")
