"""Native text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space and tab to carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def once(*columns: Column) -> Column:
    """Generator that yields the given columns, evaluated once per row.

    A filter on its output stays above it, so that costly expressions are not
    copied into the filter as they would be from a plain projection.
    """
    return F.inline(F.array(F.struct(*columns)))
