"""Profiling of tag values over all game records (no validity filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.functions import text as T
from rookery.operators.games import GAME_KEY, header_tags


def _archive_order():
    """File order: path ascending in code points; archives without a file row last, by id."""
    return [F.col("path").isNull(), F.col("path"), F.col("archive_id")]


def last_tag_values(lines: DataFrame, tag: str) -> DataFrame:
    """Per game record carrying ``tag``: its last value (NULL when that line is malformed)."""
    tags = header_tags(lines, names=[tag])
    return (tags.groupBy(*GAME_KEY)
            .agg(F.max_by("value", "line_no").alias("value")))


def tag_value_frequencies(lines: DataFrame, tag: str = "Opening") -> DataFrame:
    """Game records per distinct value of one tag; its row count is the tag's cardinality."""
    values = last_tag_values(lines, tag).filter(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("games"))


def top_tag_values(lines: DataFrame, tag: str = "Opening", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of a tag; ties by value in code-point order."""
    freq = tag_value_frequencies(lines, tag)
    order = [F.col("games").desc(), F.col("value").asc()]
    top = freq.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "value", "games")


def first_tag_values(lines: DataFrame, archive_files: DataFrame, tag: str = "Termination",
                     n: int = 20) -> DataFrame:
    """The first ``n`` values of a tag in file order (archives by path, then position).

    Archives are read in that order, first one, then twice as many each time, until ``n`` values are
    found; the others aren't read. Archives without a file row come last.
    """
    files = archive_files.select("archive_id", "path").distinct().orderBy("path", "archive_id")
    found: list[str] = []
    read, more = 0, True
    while len(found) < n and more:
        # As many archives as have been read so far, so the ids held here never outgrow the work done.
        batch = [r.archive_id for r in files.offset(read).limit(max(read, 1)).collect()]
        read, more = read + len(batch), bool(batch)
        chosen = (lines.filter(F.col("archive_id").isin(batch)) if more
                  else lines.join(archive_files.select("archive_id"), "archive_id", "left_anti"))
        values = (last_tag_values(chosen, tag).filter(F.col("value").isNotNull())
                  .join(archive_files.select("archive_id", "path"), "archive_id", "left"))
        found += [r.value for r in values.orderBy(*_archive_order(), "first_line_no").limit(n - len(found)).collect()]
    return lines.sparkSession.createDataFrame(list(enumerate(found, start=1)), "position INT, value STRING")


def mean_tag(lines: DataFrame, tag: str = "WhiteElo", invalid_as_zero: bool = False) -> DataFrame:
    """Mean of a numeric tag.

    By default, per game the last value that parses, games without one skipped. With
    ``invalid_as_zero`` every tag line of that name counts, unparseable ones as 0, as a
    shell pipeline summing the column would.
    """
    tags = header_tags(lines, names=[tag])
    parsed = T.parse_int("value")
    if invalid_as_zero:
        vals = tags.select(F.coalesce(parsed, F.lit(0)).alias("v"))
    else:
        vals = (tags.groupBy(*GAME_KEY)
                .agg(F.max_by(parsed, F.when(parsed.isNotNull(), F.col("line_no"))).alias("v"))
                .filter(F.col("v").isNotNull()))
    return vals.agg(F.avg(F.col("v").cast("double")).alias("mean"),
                    F.count("v").alias("values"))


def reconcile_counts(games: DataFrame) -> DataFrame:
    """Why raw game records are not analysed: the first rule each one fails."""
    status = (F.when(F.col("white_elo").isNull(), F.lit("bad_white_rating"))
              .when(F.col("result").isNull(), F.lit("missing_result"))
              .when(~chess.is_finished("result"), F.lit("unfinished"))
              .otherwise(F.lit("analysed")))
    return games.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("games"))
