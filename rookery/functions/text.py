"""Line decoding, cleaning and PGN tag extraction as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A PGN tag line: `[Name "Value"]`. A game starts at a cleaned line with this prefix.
EVENT_PREFIX = "[Event "
BOM = "\ufeff"

# White space removed around lines and values (ASCII: space, tab, LF, VT, FF, CR). A
# byte-order mark is removed too, at the start of a line only.
WHITESPACE = " \t\n\x0b\x0c\r"
_LEAD = r"^[\s\x{FEFF}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text, every invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


# A character of several bytes in valid UTF-8, each byte written as one Latin-1 character.
_LONG_CHARACTER = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
                   r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
                   r"|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def with_invalid_bytes_as(raw: Column | str, replacement: str) -> Column:
    """Bytes to text, with ``replacement`` for every single byte that is not part of a valid UTF-8 sequence.

    Each byte becomes a character of its own, so that a pattern can cut the line into runs of ASCII, valid
    characters and single invalid bytes.
    """
    parts = F.regexp_extract_all(F.decode(_col(raw), "ISO-8859-1"), F.lit(rf"[\x00-\x7F]+|{_LONG_CHARACTER}|[\x80-\xFF]"), F.lit(0))
    invalid = lambda part: (F.length(part) == 1) & (part >= "\x80")
    stand_in = replacement.encode().decode("latin-1")
    return F.encode(F.array_join(F.transform(parts, lambda part: F.when(invalid(part), stand_in).otherwise(part)), ""),
                    "ISO-8859-1").cast("string")


def strip_trailing_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    c = _col(text)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_text(raw: Column | str) -> Column:
    """A line as text: decoded with replacement and one trailing CR removed."""
    return strip_trailing_cr(decode_utf8(raw))


def clean(text: Column | str) -> Column:
    """Remove leading byte-order marks and surrounding white space (tabs and CR included).

    Trims touch only the ends of the line, so long movetext lines cost nothing extra.
    """
    return F.rtrim(F.ltrim(_col(text), F.lit(WHITESPACE + BOM)), F.lit(WHITESPACE))


def raw_string(raw: Column | str) -> Column:
    """Bytes viewed as text without repair; enough for tests anchored at the line start."""
    return _col(raw).cast("string")


def raw_is_event(raw: Column | str) -> Column:
    """Same as ``is_event_line(clean(line_text(raw)))``, decided from the line start only."""
    return raw_string(raw).rlike(_LEAD + r"\[Event ")


def raw_is_blank(raw: Column | str) -> Column:
    """Same as ``is_blank(clean(line_text(raw)))``, decided from the line start only."""
    return raw_string(raw).rlike(_LEAD + "$")


def raw_is_tag(raw: Column | str) -> Column:
    """Same as ``is_tag_line(clean(line_text(raw)))``, decided from the line start only."""
    return raw_string(raw).rlike(_LEAD + r"\[")


def is_blank(cleaned: Column | str) -> Column:
    return _col(cleaned) == F.lit("")


def is_event_line(cleaned: Column | str) -> Column:
    return _col(cleaned).startswith(EVENT_PREFIX)


def is_tag_line(cleaned: Column | str) -> Column:
    return _col(cleaned).startswith("[")


def raw_has_tag(raw: Column | str, names) -> Column:
    """True when the cleaned line is a tag line whose name is one of ``names``; decided from
    the start of the raw line (name followed by a space, or ending the line)."""
    import re
    alt = "|".join(re.escape(n) for n in names)
    return raw_string(raw).rlike(_LEAD + r"\[(?:" + alt + r")(?: |\s*$)")


def tag_name(cleaned: Column | str) -> Column:
    """Text after `[` up to the first space (the rest of the line when there is none)."""
    return F.regexp_extract(_col(cleaned), r"^\[([^ ]*)", 1)


def tag_value(cleaned: Column | str) -> Column:
    """Text between the first and the last double quote of the line, not unescaped.

    NULL when the line holds fewer than two quotes.
    """
    c = _col(cleaned)
    return F.when(c.rlike(r'(?s)".*"'), F.regexp_extract(c, r'(?s)^[^"]*"(.*)"', 1))


def parse_int(value: Column | str) -> Column:
    """An optional sign and decimal digits, surrounding white space allowed, fitting a 32-bit
    int; anything else (`?`, empty, `1500.0`, overflow) gives NULL."""
    v = F.trim(_col(value), F.lit(WHITESPACE))
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))


def all_digits(value: Column | str) -> Column:
    """True when the text is made only of the digits 0-9 (at least one)."""
    return F.coalesce(_col(value).rlike(r"^[0-9]+$"), F.lit(False))
