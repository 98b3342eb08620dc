"""From archive lines to game records.

A game record starts at each cleaned line beginning ``[Event `` and runs, in ``line_no``
order within its archive, up to the next such line or the end of the file. Its header is
the lines before its first blank line; the movetext is the non-blank lines after it.

Assigning lines to games is a running "latest Event line so far" scan per archive. One
archive may hold a large share of all lines, so the scan is never a single window over an
archive. Lines are cut into fixed ranges of ``line_no`` (buckets). A per-bucket summary
(partially aggregated before its shuffle, one row per bucket) carries the latest Event and
blank line of all earlier buckets of the archive, and a window inside each bucket, bounded
by the bucket width, finishes the scan. Games that straddle buckets or input splits come
out whole and once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.functions import text as T
from rookery.operators.scan import DEFAULT_BUCKET_BITS, running_count, running_latest

BUCKET_BITS = DEFAULT_BUCKET_BITS

GAME_KEY = ["archive_id", "first_line_no"]

# Tags read into the typed games table, and the column each becomes.
GAME_TAGS = (
    ("Event", "event"),
    ("Site", "site"),
    ("White", "white"),
    ("Black", "black"),
    ("Result", "result"),
    ("UTCDate", "utc_date"),
    ("UTCTime", "utc_time"),
    ("ECO", "eco"),
    ("Opening", "opening"),
    ("TimeControl", "time_control"),
    ("Termination", "termination"),
)
# Rating tags: a repeated tag keeps its last value that parses.
RATING_TAGS = (("WhiteElo", "white_elo"), ("BlackElo", "black_elo"))

ARCHIVE_GAMES_COLUMNS = [
    "archive_id", "first_line_no", "event", "site", "white", "black", "result", "utc_date",
    "utc_time", "white_elo", "black_elo", "eco", "opening", "time_control", "termination",
]
ENRICHED_COLUMNS = [
    "archive_id", "first_line_no", "site", "white_elo", "black_elo", "result", "time_control",
    "opening", "elo_bracket", "base_seconds", "time_category", "white_win", "black_win", "draw",
]


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """``(archive_id, line_no, raw)`` to ``(archive_id, line_no, text)``: decoded with U+FFFD
    for invalid bytes, byte-order mark, CR and surrounding white space removed."""
    return lines.select("archive_id", "line_no", T.clean(T.line_text("raw")).alias("text"))


def assign_games(lines: DataFrame, movetext: bool = True, names=None, keep_raw: bool = False,
                 bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Raw lines to cleaned lines tagged with their game.

    Returns ``archive_id, line_no, text, first_line_no, in_header`` (and ``raw`` with
    ``keep_raw``): ``first_line_no`` is the game's Event line and ``in_header`` marks lines
    before the game's first blank line. With ``movetext=False`` only tag-looking and blank
    lines are kept (only tags named in ``names``, when given), chosen from the start of the
    raw line before the shuffle. Lines before an archive's first Event line belong to no
    game and are left out.
    """
    keep = None
    if not movetext:
        tag = T.raw_is_tag("raw") if names is None else T.raw_has_tag("raw", names)
        keep = tag | T.raw_is_event("raw") | T.raw_is_blank("raw")
    payload = [T.clean(T.line_text("raw")).alias("text")] + ([F.col("raw")] if keep_raw else [])
    markers = {"_ev": T.is_event_line("text"), "_bl": T.is_blank("text")}
    scanned = running_latest(lines.select("archive_id", "line_no", "raw"), markers, keep,
                             payload, bucket_bits)
    extra = ["raw"] if keep_raw else []
    return (scanned.filter(F.col("_ev").isNotNull())
            .select("archive_id", "line_no", "text", *extra,
                    F.col("_ev").alias("first_line_no"),
                    F.coalesce(F.col("_bl") < F.col("_ev"), F.lit(True)).alias("in_header")))


def header_tags(lines: DataFrame, names=None, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Tag lines of every game: ``archive_id, first_line_no, line_no, name, value``.

    Only tag-looking and blank lines enter the shuffle (only tags in ``names`` when given;
    the Event line of every game always); movetext, the bulk of the bytes, is dropped at
    the scan.
    """
    tagged = assign_games(lines, movetext=False, names=names, bucket_bits=bucket_bits)
    out = tagged.filter(F.col("in_header") & T.is_tag_line("text"))
    if names is not None:
        out = out.filter(T.tag_name("text").isin(*names))
    return (out
            .select("archive_id", "first_line_no", "line_no",
                    T.tag_name("text").alias("name"), T.tag_value("text").alias("value")))


def game_tags_long(lines: DataFrame) -> DataFrame:
    """Every tag line of every game with its 1-based position among the game's tag lines."""
    tags = header_tags(lines)
    pos = Window.partitionBy(*GAME_KEY).orderBy("line_no")
    return tags.select(*GAME_KEY, F.row_number().over(pos).alias("tag_pos"), "name", "value")


def _last_value(name: str) -> Column:
    return F.max_by(F.col("value"), F.when(F.col("name") == name, F.col("line_no")))


def _last_rating(name: str) -> Column:
    parsed = T.parse_int("value")
    return F.max_by(parsed, F.when((F.col("name") == name) & parsed.isNotNull(),
                                   F.col("line_no")))


def games_from_tags(tags: DataFrame, extra_tags: tuple[tuple[str, str], ...] = (),
                    only=None) -> DataFrame:
    """One typed row per game from its tag lines; absent tags give NULL.

    ``only`` limits the output to the game key and the named columns.
    """
    wanted = lambda col: only is None or col in only
    aggs = [_last_value(tag).alias(col) for tag, col in GAME_TAGS + tuple(extra_tags) if wanted(col)]
    aggs += [_last_rating(tag).alias(col) for tag, col in RATING_TAGS if wanted(col)]
    games = tags.groupBy(*GAME_KEY).agg(*aggs)
    cols = [c for c in ARCHIVE_GAMES_COLUMNS + [col for _, col in extra_tags]
            if c in GAME_KEY or wanted(c)]
    return games.select(*cols)


def parse_games(lines: DataFrame, extra_tags: tuple[tuple[str, str], ...] = (),
                only=None) -> DataFrame:
    """The typed games table: one row per game record, repeats included.

    ``extra_tags`` adds more ``(tag, column)`` pairs read with the same last-value rule.
    ``only`` names the columns wanted; only those tags' lines (and the Event and blank lines
    that mark boundaries) are shuffled, as a report reading four tags needs no others.
    """
    pairs = GAME_TAGS + RATING_TAGS + tuple(extra_tags)
    names = [t for t, c in pairs if only is None or c in only]
    return games_from_tags(header_tags(lines, names=names), extra_tags, only)


# Game columns the enrichment itself reads.
ENRICH_INPUTS = ("white_elo", "result", "time_control")


def enrich(games: DataFrame) -> DataFrame:
    """Analysable games (parsed White rating, finished result) with bracket, base time,
    time category and outcome flags. Black's rating plays no part in the filter."""
    base = chess.base_seconds("time_control")
    return (games
            .filter(F.col("white_elo").isNotNull() & chess.is_finished("result"))
            .withColumn("elo_bracket", chess.rating_bracket("white_elo"))
            .withColumn("base_seconds", base)
            .withColumn("time_category", chess.time_category("base_seconds"))
            .withColumn("white_win", chess.outcome_flag("result", chess.WHITE_WIN))
            .withColumn("black_win", chess.outcome_flag("result", chess.BLACK_WIN))
            .withColumn("draw", chess.outcome_flag("result", chess.DRAW)))


def enriched_columns(enriched: DataFrame) -> DataFrame:
    return enriched.select(*ENRICHED_COLUMNS)


def assemble_games(lines: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Whole game records: ``archive_id, first_line_no, last_line_no, header, movetext``.

    header joins the cleaned header lines with newlines; movetext joins the non-blank lines
    after the first blank line with single spaces (NULL when there are none).
    """
    tagged = assign_games(lines, bucket_bits=bucket_bits)
    header_part = F.when(F.col("in_header"), F.struct("line_no", "text"))
    move_part = F.when(~F.col("in_header") & (F.col("text") != ""), F.struct("line_no", "text"))
    games = tagged.groupBy(*GAME_KEY).agg(
        F.max("line_no").alias("last_line_no"),
        F.array_sort(F.collect_list(header_part)).alias("_h"),
        F.array_sort(F.collect_list(move_part)).alias("_m"))
    return games.select(
        *GAME_KEY, "last_line_no",
        F.array_join(F.transform("_h", lambda x: x["text"]), "\n").alias("header"),
        F.when(F.size("_m") > 0,
               F.array_join(F.transform("_m", lambda x: x["text"]), " ")).alias("movetext"))


def parse_games_with_movetext(lines: DataFrame,
                              extra_tags: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Typed games plus ``movetext`` and ``invalid_bytes`` in a single scan and shuffle.

    ``movetext`` is as in :func:`assemble_games`; ``invalid_bytes`` is true when any line of
    the game is not valid UTF-8.
    """
    tagged = assign_games(lines, keep_raw=True)
    is_tag = F.col("in_header") & T.is_tag_line("text")
    rows = tagged.select(
        *GAME_KEY, "line_no",
        F.when(is_tag, T.tag_name("text")).alias("name"),
        F.when(is_tag, T.tag_value("text")).alias("value"),
        F.when(~F.col("in_header") & (F.col("text") != ""),
               F.struct("line_no", "text")).alias("_move"),
        (~F.is_valid_utf8(T.raw_string("raw"))).alias("_bad"))
    aggs = [_last_value(tag).alias(col) for tag, col in GAME_TAGS + tuple(extra_tags)]
    aggs += [_last_rating(tag).alias(col) for tag, col in RATING_TAGS]
    games = rows.groupBy(*GAME_KEY).agg(
        *aggs, F.array_sort(F.collect_list("_move")).alias("_m"),
        F.max(F.col("_bad").cast("int")).alias("_bad"))
    movetext = F.when(F.size("_m") > 0, F.array_join(F.transform("_m", lambda x: x["text"]), " "))
    return games.select(*ARCHIVE_GAMES_COLUMNS, *[c for _, c in extra_tags],
                        movetext.alias("movetext"), (F.col("_bad") == 1).alias("invalid_bytes"))


def clean_movetext(movetext) -> Column:
    """Plain move list: brace comments and `N...` continuation markers removed, white space
    collapsed and trimmed; the result token stays."""
    m = F.col(movetext) if isinstance(movetext, str) else movetext
    no_comments = F.regexp_replace(m, r"\{[^}]*\}", " ")
    no_markers = F.regexp_replace(no_comments, r"(?<![^\s])[0-9]+\.\.\.(?![^\s])", " ")
    collapsed = F.regexp_replace(no_markers, r"\s+", " ")
    return F.trim(collapsed, F.lit(" "))


def split_archives(lines: DataFrame, games_per_file: int = 1000) -> DataFrame:
    """Add ``file_no`` to ``lines``: files 1, 2, 3 and so on of ``games_per_file`` whole games each.

    Lines before an archive's first game belong to its first file.
    """
    counted = running_count(lines, T.raw_is_event("raw"), "_games")
    file_no = F.greatest(F.ceil(F.col("_games") / games_per_file), F.lit(1)).cast("int")
    return counted.withColumn("file_no", file_no).drop("_games")
