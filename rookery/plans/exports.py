"""Export jobs: wide CSV, rating-pair extracts, spreadsheet-sized CSV and line previews.

Each job stores its rows once; the CSV files and the returned table are both made from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import exports as X
from rookery.operators import games as G
from rookery.operators import lines as L
from rookery.plans import common
from rookery.session import work_path, written
from rookery.sources import tables

# Data rows a spreadsheet worksheet holds below its header row.
WORKSHEET_ROWS = 1_048_575


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    full = G.parse_games_with_movetext(common.lines(spark, data_dir), common.DATE_TAG)
    return X.wide_rows(full)


def wide_game_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every game record as a seven-column CSV of main tags and movetext; returns its rows."""
    rows = written(_wide(spark, data_dir), "wide_games")
    X.write_csv(rows, path or work_path(spark, "wide_games_csv"))
    return rows


def capped_csv_export(spark: SparkSession, data_dir: str, max_rows: int = WORKSHEET_ROWS,
                      path: str | None = None) -> DataFrame:
    return X.capped_csv_export(spark, _wide(spark, data_dir),
                               path or work_path(spark, "capped_csv"), max_rows)


def rating_pairs_export(spark: SparkSession, data_dir: str, limit: int = WORKSHEET_ROWS,
                        path: str | None = None) -> DataFrame:
    rows = written(X.rating_pairs(common.lines(spark, data_dir), tables.archive_files(spark, data_dir), limit),
                   "rating_pairs")
    X.write_csv(rows, path or work_path(spark, "rating_pairs_csv"))
    return rows


def rating_pairs_strict_export(spark: SparkSession, data_dir: str, limit: int = WORKSHEET_ROWS,
                               path: str | None = None) -> DataFrame:
    """Fails when no game qualifies, whatever the limit; a limit of 0 then gives no rows."""
    lines, files = common.lines(spark, data_dir), tables.archive_files(spark, data_dir)
    rows = written(X.rating_pairs(lines, files, limit, strict=True), "rating_pairs_strict")
    X.require_rows(rows if limit > 0 else X.rating_pairs(lines, files, 1, strict=True), "strict rating pairs export")
    X.write_csv(rows, path or work_path(spark, "rating_pairs_strict_csv"))
    return rows


def line_preview_export(spark: SparkSession, data_dir: str, limit: int = 10_050_000,
                        width: int = 200, path: str | None = None) -> DataFrame:
    rows = written(L.line_preview(common.lines(spark, data_dir), tables.archive_files(spark, data_dir), limit, width),
                   "line_preview")
    X.write_csv(rows, path or work_path(spark, "line_preview_csv"))
    return rows


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

WIDE_GAME_EXPORT_SQL = (
    common.GAMES_CTE_SQL
    + ", moves AS (SELECT archive_id, game AS first_line_no,\n"
    "    string_agg(text, ' ' ORDER BY line_no) FILTER (WHERE last_blank >= game AND text <> '')"
    " AS movetext\n  FROM marked WHERE game IS NOT NULL GROUP BY archive_id, game)\n"
    "SELECT g.archive_id, g.first_line_no, g.event AS Event, g.site AS Site, g.date AS Date,\n"
    "  g.white AS White, g.black AS Black, g.result AS Result, m.movetext AS Moves\n"
    "FROM games g JOIN moves m USING (archive_id, first_line_no)")


def _rating_pairs_sql(result_rule: str) -> str:
    return (
        common.GAMES_CTE_SQL
        + ", rp AS (SELECT archive_id, first_line_no,\n"
        "    arg_max_null(value, line_no) FILTER (WHERE name = 'Result') AS result,\n"
        "    arg_max_null(value, line_no) FILTER (WHERE name = 'WhiteElo') AS w,\n"
        "    arg_max_null(value, line_no) FILTER (WHERE name = 'BlackElo') AS b\n"
        "  FROM tags GROUP BY archive_id, first_line_no)\n"
        "SELECT * FROM (SELECT row_number() OVER (ORDER BY f.path IS NULL, f.path, rp.archive_id,\n"
        "    rp.first_line_no) AS game_number, result, try_cast(w AS INTEGER) AS white_elo,\n"
        "    try_cast(b AS INTEGER) AS black_elo,\n"
        "    CAST(try_cast(w AS BIGINT) + try_cast(b AS BIGINT) AS DOUBLE) / 2 AS average_elo\n"
        "  FROM rp LEFT JOIN archive_files f USING (archive_id)\n"
        "  WHERE regexp_full_match(w, '[0-9]+') AND regexp_full_match(b, '[0-9]+') AND " + result_rule
        + ")\nWHERE game_number <= " + str(WORKSHEET_ROWS))


RATING_PAIRS_EXPORT_SQL = _rating_pairs_sql("result IS NOT NULL AND result <> ''")
RATING_PAIRS_STRICT_EXPORT_SQL = _rating_pairs_sql("result IN ('1-0', '0-1', '1/2-1/2')")
