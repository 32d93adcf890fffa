"""String expressions for review comments and model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment is usable when its length after trimming outer spaces exceeds this.
USABLE_MIN_EXCLUSIVE = 20
# Usable comments shorter than this once all outer white space is stripped get
# the neutral default instead of a score.
SHORT_TEXT_LIMIT = 20

# White space of every kind: ASCII controls tab..carriage return, the separators
# U+001C..U+001F, space, next line, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# First JSON object with no braces inside it.
FLAT_JSON_OBJECT = r"\{[^{}]*\}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(text: Column | str) -> Column:
    """Code points after removing outer U+0020 spaces only; tabs and line breaks stay."""
    return F.length(F.trim(_col(text)))


def is_usable(text: Column | str, min_exclusive: int = USABLE_MIN_EXCLUSIVE) -> Column:
    """Not null and longer than ``min_exclusive`` after trimming spaces. Never null."""
    return F.coalesce(trimmed_length(text) > F.lit(min_exclusive), F.lit(False))


def strip_white_space(text: Column | str) -> Column:
    """Remove outer white space of every kind."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(text), f"^{ws}+|{ws}+$", "")


def stripped_length(text: Column | str) -> Column:
    """Characters left after removing outer white space of every kind."""
    return F.length(strip_white_space(text))


def is_short(text: Column | str, limit: int = SHORT_TEXT_LIMIT) -> Column:
    """Null, empty or under ``limit`` characters once all outer white space is gone."""
    return F.coalesce(stripped_length(text) < F.lit(limit), F.lit(True))


def build_prompt(text: Column | str, head: str, tail: str, max_chars: int = 500) -> Column:
    """``head`` + the first ``max_chars`` characters of the text as stored + ``tail``."""
    return F.concat(F.lit(head), F.substring(_col(text), 1, max_chars), F.lit(tail))


def first_flat_json_object(reply: Column | str) -> Column:
    """The first ``{...}`` holding no other brace, else the whole reply."""
    r = _col(reply)
    return F.coalesce(F.regexp_substr(r, F.lit(FLAT_JSON_OBJECT)), r)
