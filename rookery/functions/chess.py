"""Chess-specific derived columns: brackets, time categories, outcomes and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.functions.text import parse_int

# Result tag values of a finished game.
WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
FINISHED_RESULTS = (WHITE_WIN, BLACK_WIN, DRAW)
# Tokens that may end a movetext, the unfinished marker included.
RESULT_TOKENS = (WHITE_WIN, BLACK_WIN, DRAW, "*")

# Upper bounds (exclusive, seconds of base time) of the time categories, in order;
# anything from the last bound up is Classical, and a missing base time is Unknown.
TIME_CATEGORY_BOUNDS = (("Bullet", 180), ("Blitz", 600), ("Rapid", 1800))
CLASSICAL = "Classical"
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finished(result: Column | str) -> Column:
    return F.coalesce(_col(result).isin(*FINISHED_RESULTS), F.lit(False))


def rating_bracket(elo: Column | str, width: int = 100) -> Column:
    """Rating truncated toward zero to a multiple of ``width`` (799 gives 700)."""
    e = _col(elo)
    return ((e.cast("long") - (e.cast("long") % width))).cast("int")


def base_seconds(time_control: Column | str) -> Column:
    """Base time of a `base+increment` control; NULL without `+` or with a malformed base."""
    tc = _col(time_control)
    return F.when(tc.contains("+"), parse_int(F.substring_index(tc, "+", 1)))


def time_category(base: Column | str) -> Column:
    b = _col(base)
    expr = F.when(b.isNull(), F.lit(UNKNOWN))
    for label, bound in TIME_CATEGORY_BOUNDS:
        expr = expr.when(b < bound, F.lit(label))
    return expr.otherwise(F.lit(CLASSICAL))


def outcome_flag(result: Column | str, value: str) -> Column:
    return F.when(_col(result) == value, F.lit(1)).otherwise(F.lit(0))


def white_score(result: Column | str) -> Column:
    """White's points in a finished game: 1, 0.5 or 0 (NULL for other results)."""
    r = _col(result)
    return (F.when(r == WHITE_WIN, F.lit(1.0)).when(r == DRAW, F.lit(0.5))
            .when(r == BLACK_WIN, F.lit(0.0)))


def pct(part: Column | str, total: Column | str) -> Column:
    """Percentage as a double, (part / total) * 100 rounded half up to two places."""
    return F.round((_col(part).cast("double") / _col(total).cast("double")) * 100.0, 2)


def expected_score(own: Column | str, other: Column | str) -> Column:
    """Logistic rating formula: 1 / (1 + 10^((other - own) / 400))."""
    return 1.0 / (1.0 + F.pow(F.lit(10.0), (_col(other) - _col(own)) / 400.0))
