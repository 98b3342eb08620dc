"""Flat exports of game records: the wide CSV, rating-pair extracts and size-capped CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.functions import text as T
from rookery.operators.games import GAME_KEY, _last_value, header_tags
from rookery.operators.lines import global_ordinals

# CSV dialect of every export: header row, minimal quoting with doubled inner quotes,
# missing values as empty fields, white space kept as is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WIDE_COLUMNS = ["archive_id", "first_line_no", "Event", "Site", "Date", "White", "Black",
                "Result", "Moves"]
WIDE_SCHEMA = ("archive_id BIGINT, first_line_no BIGINT, Event STRING, Site STRING, "
               "Date STRING, White STRING, Black STRING, Result STRING, Moves STRING")


def write_csv(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write a folder of UTF-8 CSV parts in the export dialect (replacing ``path``)."""
    w = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export folder back (empty fields come back as NULL)."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path))


def wide_rows(games_with_movetext: DataFrame) -> DataFrame:
    """Every game record as its main tags and movetext (comments kept)."""
    g = games_with_movetext
    return g.select("archive_id", "first_line_no", F.col("event").alias("Event"),
                    F.col("site").alias("Site"), F.col("date").alias("Date"),
                    F.col("white").alias("White"), F.col("black").alias("Black"),
                    F.col("result").alias("Result"), F.col("movetext").alias("Moves"))


def capped_csv_export(spark: SparkSession, rows: DataFrame, path: str,
                      max_rows: int = 1_048_575) -> DataFrame:
    """Write CSV files of at most ``max_rows`` data rows each (plus a header), so each opens
    in a spreadsheet, then read them back and count the data rows per file."""
    write_csv(rows, path, max_records_per_file=max_rows)
    back = read_csv(spark, path, WIDE_SCHEMA)
    return (back.select(F.col("_metadata.file_name").alias("file"))
            .groupBy("file").agg(F.count(F.lit(1)).alias("rows")))


def rating_pairs(lines: DataFrame, archive_files: DataFrame, limit: int,
                 strict: bool = False) -> DataFrame:
    """The first ``limit`` games in file order with two all-digit ratings, numbered.

    Ratings are the raw last WhiteElo and BlackElo values. Plain mode accepts any non-empty
    Result (`*` included); ``strict`` accepts only finished results. Lines are cleaned of
    byte-order marks and surrounding white space in both modes before tags are read, so the
    strict mode's cleaning is the same as the plain one's here.
    """
    if limit <= 0:
        return lines.sparkSession.createDataFrame(
            [], "game_number BIGINT, result STRING, white_elo INT, black_elo INT, average_elo DOUBLE")
    names = ["Result", "WhiteElo", "BlackElo"]
    tags = header_tags(lines, names=names)
    per_game = tags.groupBy(*GAME_KEY).agg(
        _last_value("Result").alias("result"), _last_value("WhiteElo").alias("w"),
        _last_value("BlackElo").alias("b"))
    ok_result = (chess.is_finished("result") if strict
                 else F.coalesce(F.col("result") != "", F.lit(False)))
    qualifying = per_game.filter(T.all_digits("w") & T.all_digits("b") & ok_result)
    numbered = global_ordinals(qualifying, archive_files, position="first_line_no", limit=limit)
    w = F.col("w").try_cast("int")
    b = F.col("b").try_cast("int")
    return (numbered
            .select(F.col("ordinal").alias("game_number"), "result", w.alias("white_elo"),
                    b.alias("black_elo"),
                    ((F.col("w").try_cast("long") + F.col("b").try_cast("long")) / 2.0)
                    .alias("average_elo")))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` is empty (checked with a one-row probe)."""
    if df.isEmpty():
        raise ValueError(f"no game qualifies for the {what}")
    return df
