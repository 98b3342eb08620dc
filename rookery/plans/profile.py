"""Profiles of the raw archives: sizes, counts, peeks, tag values and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import lines as L
from rookery.operators import profile as P
from rookery.plans import common
from rookery.session import work_path
from rookery.sources import tables


def archive_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.line_count(common.lines(spark, data_dir))


def event_line_count(spark: SparkSession, data_dir: str, pattern: str = r"^\[Event ") -> DataFrame:
    return L.pattern_line_count(common.lines(spark, data_dir), pattern)


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.line_profile(common.lines(spark, data_dir))


def archive_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.archive_sizes(common.lines(spark, data_dir), tables.archive_files(spark, data_dir))


def archive_codec_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.codec_sniff(tables.archive_files(spark, data_dir))


def archive_head_lines(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return L.head_lines(common.lines(spark, data_dir), n)


def archive_tail_lines(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return L.tail_lines(common.lines(spark, data_dir), n)


def normalized_lines(spark: SparkSession, data_dir: str, drop_blank: bool = True) -> DataFrame:
    return L.normalized_lines(common.lines(spark, data_dir), drop_blank)


def repaired_lines(spark: SparkSession, data_dir: str, mode: str = "replace",
                   rejected_path: str | None = None) -> DataFrame:
    """Lines made valid UTF-8; in ``reject`` mode the rejected lines, raw, go to a side
    table (``rejected_path``, or a fresh folder under the shared folder)."""
    repaired, rejected = L.repaired_lines(common.lines(spark, data_dir), mode)
    if mode == "reject":
        rejected.write.mode("overwrite").parquet(rejected_path or work_path(spark, "rejected_lines"))
    return repaired


def global_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = L.global_ordinals(common.lines(spark, data_dir).select("archive_id", "line_no"),
                                 tables.archive_files(spark, data_dir))
    return numbered.select("archive_id", "line_no", "ordinal")


def mean_white_elo(spark: SparkSession, data_dir: str, tag: str = "WhiteElo",
                   invalid_as_zero: bool = False) -> DataFrame:
    return P.mean_tag(common.lines(spark, data_dir), tag, invalid_as_zero)


def tag_value_frequencies(spark: SparkSession, data_dir: str, tag: str = "Opening") -> DataFrame:
    return P.tag_value_frequencies(common.lines(spark, data_dir), tag)


def top_tag_values(spark: SparkSession, data_dir: str, tag: str = "Opening", k: int = 10) -> DataFrame:
    return P.top_tag_values(common.lines(spark, data_dir), tag, k)


def first_tag_values(spark: SparkSession, data_dir: str, tag: str = "Termination",
                     n: int = 20) -> DataFrame:
    return P.first_tag_values(common.lines(spark, data_dir), tables.archive_files(spark, data_dir),
                              tag, n)


def game_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reconcile_counts(common.games(spark, data_dir))


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

_TEXT = ("CASE WHEN suffix(d, chr(13)) THEN left(d, length(d) - 1) ELSE d END")
_LINES_SQL = ("WITH l AS (SELECT archive_id, line_no, raw, " + common.SQL_DECODE.format(raw="raw")
              + " AS d FROM pgn_lines), t AS (SELECT archive_id, line_no, raw, " + _TEXT
              + " AS text FROM l)\n")

ARCHIVE_LINE_COUNT_SQL = "SELECT count(*) AS lines FROM pgn_lines"

EVENT_LINE_COUNT_SQL = _LINES_SQL + "SELECT count(*) FILTER (WHERE starts_with(text, '[Event ')) AS games FROM t"

LINE_PROFILE_SQL = (
    _LINES_SQL + "SELECT count(*) FILTER (WHERE trim(text, " + common.SQL_WS + ") <> '') AS rows,\n"
    "  coalesce(CAST(sum(octet_length(raw)) AS BIGINT), 0) AS bytes,\n"
    "  count(*) FILTER (WHERE NOT regexp_full_match(hex(raw), '(?:" + common._UTF8_VALID
    + ")*')) AS invalid_utf8_rows FROM t")

ARCHIVE_SIZES_SQL = (
    "SELECT f.archive_id, f.path, coalesce(l.lines, 0) AS lines, coalesce(l.bytes, 0) AS bytes\n"
    "FROM archive_files f LEFT JOIN (SELECT archive_id, count(*) AS lines,\n"
    "  CAST(sum(octet_length(raw) + 1) AS BIGINT) AS bytes FROM pgn_lines GROUP BY archive_id) l\n"
    "USING (archive_id)")

ARCHIVE_CODEC_SNIFF_SQL = (
    "SELECT archive_id, path, named_codec, detected_codec, named_codec <> detected_codec AS misnamed\n"
    "FROM (SELECT archive_id, path,\n"
    "  CASE WHEN suffix(lower(path), '.zst') THEN 'zstd' ELSE 'plain' END AS named_codec,\n"
    "  CASE WHEN magic = '\\x28\\xB5\\x2F\\xFD'::BLOB THEN 'zstd' ELSE 'plain' END AS detected_codec\n"
    "  FROM archive_files)")

ARCHIVE_HEAD_LINES_SQL = (
    _LINES_SQL + "SELECT archive_id, line_no, text FROM (SELECT *, row_number() OVER\n"
    "  (PARTITION BY archive_id ORDER BY line_no) AS rn FROM t) WHERE rn <= 30")

ARCHIVE_TAIL_LINES_SQL = (
    _LINES_SQL + "SELECT archive_id, line_no, text FROM (SELECT *, row_number() OVER\n"
    "  (PARTITION BY archive_id ORDER BY line_no DESC) AS rn FROM t) WHERE rn <= 30")

NORMALIZED_LINES_SQL = (
    _LINES_SQL + "SELECT archive_id, line_no, " + common.SQL_CLEAN.format(t="text")
    + " AS text FROM t WHERE " + common.SQL_CLEAN.format(t="text") + " <> ''")

REPAIRED_LINES_SQL = "SELECT archive_id, line_no, " + common.SQL_REPAIR.format(raw="raw") + " AS text FROM pgn_lines"

_ORDERED_LINES = (
    "SELECT p.archive_id, p.line_no, p.raw, row_number() OVER (ORDER BY f.path IS NULL, f.path,\n"
    "  p.archive_id, p.line_no) AS ordinal\n"
    "FROM pgn_lines p LEFT JOIN archive_files f USING (archive_id)")

GLOBAL_LINE_NUMBERS_SQL = "SELECT archive_id, line_no, ordinal FROM (" + _ORDERED_LINES + ")"

LINE_PREVIEW_EXPORT_SQL = (
    "WITH o AS (" + _ORDERED_LINES + "), l AS (SELECT ordinal, "
    + common.SQL_DECODE.format(raw="raw") + " AS d FROM o WHERE ordinal <= 10050000)\n"
    "SELECT ordinal AS source_line_number, substring(" + _TEXT + ", 1, 200) AS raw_pgn_preview FROM l")

MEAN_WHITE_ELO_SQL = (common.GAMES_CTE_SQL
                      + "SELECT avg(CAST(white_elo AS DOUBLE)) AS mean, count(white_elo) AS values FROM games")

TAG_VALUE_FREQUENCIES_SQL = (common.GAMES_CTE_SQL
                             + "SELECT opening AS value, count(*) AS games FROM games"
                             " WHERE opening IS NOT NULL GROUP BY opening")

TOP_TAG_VALUES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY games DESC, value) AS INTEGER) AS rank, value, games\n"
    "FROM (SELECT opening AS value, count(*) AS games FROM games WHERE opening IS NOT NULL\n"
    "      GROUP BY opening) ORDER BY games DESC, value LIMIT 10")

FIRST_TAG_VALUES_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY f.path IS NULL, f.path, g.archive_id, g.first_line_no)"
    " AS INTEGER) AS position, g.termination AS value\n"
    "FROM games g LEFT JOIN archive_files f USING (archive_id) WHERE g.termination IS NOT NULL\n"
    "ORDER BY position LIMIT 20")

GAME_COUNT_RECONCILIATION_SQL = (
    common.GAMES_CTE_SQL
    + "SELECT status, count(*) AS games FROM (SELECT CASE WHEN white_elo IS NULL THEN 'bad_white_rating'\n"
    "  WHEN result IS NULL THEN 'missing_result'\n"
    "  WHEN result NOT IN ('1-0', '0-1', '1/2-1/2') THEN 'unfinished' ELSE 'analysed' END AS status\n"
    "  FROM games) GROUP BY status")
