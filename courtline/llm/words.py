"""Word splitting shared by the text operators, as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A token is a run of anything but ASCII white space.
BETWEEN_TOKENS = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def runs(text: Column, between: str) -> Column:
    """The non-empty parts of ``text`` between matches of ``between``; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(text, between), ""), F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` in order."""
    return runs(lower_ascii(text), BETWEEN_WORDS)


def tokens(text: Column) -> Column:
    """White-space separated tokens of ``text`` in order."""
    return runs(text, BETWEEN_TOKENS)
