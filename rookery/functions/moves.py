"""Movetext as a list of half-moves, each with the clock and engine evaluation noted after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.chess import RESULT_TOKENS, _col
from rookery.functions.text import WHITESPACE

COMMENT = r"\{[^}]*(?:\}|$)"
_RESULT = "|".join(token.replace("*", r"\*") for token in RESULT_TOKENS)
#: A result, with or without a move number in front, or a move number; both only at the start of a token.
_NO_MOVE = rf"(?<!\S)(?:[0-9]+\.+)?(?:{_RESULT})(?!\S)|(?<!\S)[0-9]+\.+"
_MOVE_AND_COMMENTS = rf"[^\s{{]+(?:\s*{COMMENT})*"


def half_moves(movetext: Column | str) -> Column:
    """``array<struct<move, clock_seconds, eval>>`` of a movetext, in playing order (NULL text: empty).

    A comment runs from ``{`` to the next ``}``. All comments up to the next half-move belong to the one before; of several
    readable clocks or evaluations the last counts. Mate scores such as ``#3`` are no evaluation.
    """
    apart = F.regexp_replace(F.coalesce(_col(movetext), F.lit("")), COMMENT, " $0 ")
    # Comments match first and are put back; what matches outside them is left out.
    moves_only = F.regexp_replace(apart, f"({COMMENT})|{_NO_MOVE}", "$1")
    moves_only = F.regexp_replace(moves_only, rf"^(?:\s*{COMMENT})+", "")  # notes before the first half-move
    found = F.regexp_extract_all(moves_only, F.lit(_MOVE_AND_COMMENTS), F.lit(0))

    def read(part: Column) -> Column:
        """Patterns start with ``^``, or they would be tried again from every character of a note that lacks a value."""
        return F.struct(F.rtrim(F.substring_index(part, " ", 1), F.lit(WHITESPACE)).alias("move"),
                        F.regexp_extract(part, r"(?s)^.*\[%clk ([0-9]+:[0-9]{2}:[0-9]{2})\]", 1).alias("clock"),
                        F.regexp_extract(part, r"(?s)^.*\[%eval ([+-]?[0-9]+(?:\.[0-9]+)?)\]", 1).alias("value"))

    def described(half_move: Column) -> Column:
        clock, value = half_move["clock"], half_move["value"]
        hours, minutes, seconds = (text.try_cast("int") for text in (
            F.substring_index(clock, ":", 1), F.substring(clock, -5, 2), F.substring(clock, -2, 2)))
        total = (hours.cast("long") * 3600 + minutes * 60 + seconds).try_cast("int")
        # A failed conversion costs far more than a good one, so an absent value is never converted.
        return F.struct(half_move["move"].alias("move"), F.when(clock != "", total).alias("clock_seconds"),
                        F.when(value != "", value.try_cast("double")).alias("eval"))

    return F.transform(F.transform(found, read), described)


def bare_half_moves(movetext: Column | str) -> Column:
    """``array<struct<move>>``: the :func:`half_moves` without what is noted after them, for a fraction of the time."""
    text = F.regexp_replace(F.coalesce(_col(movetext), F.lit("")), COMMENT, " ")
    found = F.regexp_extract_all(F.regexp_replace(text, _NO_MOVE, ""), F.lit(r"\S+"), F.lit(0))
    return F.transform(found, lambda move: F.struct(move.alias("move")))


def with_half_moves(games: DataFrame, notes: bool = True) -> DataFrame:
    """Add ``moves``, the :func:`half_moves` of each game's ``movetext``, or without ``notes`` the :func:`bare_half_moves`.

    Spark copies a plain column's expression to every place that uses it, even into steps that run once per half-move. The
    result of ``explode`` is never copied, so each movetext is read once.
    """
    read = half_moves if notes else bare_half_moves
    return games.select("*", F.explode(F.array(read("movetext"))).alias("moves"))


def plain_move(move: Column) -> Column:
    """A move without the ``!`` and ``?`` that comment on it."""
    return F.rtrim(move, F.lit("!?"))
