"""Cleaning, trimming and tokenization of free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters, matching ``str.isspace``.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Cleaning removes URLs and all characters except ASCII letters, digits, spaces and .,!?
_LINK = rf"http[^{_SPACE}]+"
_ALLOWED_CHARS = string.ascii_letters + string.digits + " .,!?"

# A run of non-whitespace characters, excluding leading and trailing punctuation.
_TOKEN = rf"[^{_SPACE}\p{{Punct}}](?:[^{_SPACE}]*[^{_SPACE}\p{{Punct}}])?"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Remove URLs and special characters, then trim. Null becomes an empty string.

    Removed characters aren't replaced, so "don't" becomes "dont" and hyphenated words are joined.
    """
    without_links = F.regexp_replace(F.coalesce(text, F.lit("")), _LINK, "")
    # Java's regex engine matches runs of allowed characters several times faster than it finds disallowed ones.
    return F.trim(
        F.regexp_replace(
            without_links, f"([{_ALLOWED_CHARS}]*+)[^{_ALLOWED_CHARS}]*+", "$1"
        )
    )


def keywords(text: Column, min_length: int = 3) -> Column:
    """Extract lowercased runs of at least ``min_length`` ASCII letters, in order of appearance."""
    non_null_text = F.coalesce(text, F.lit(""))
    return F.regexp_extract_all(
        F.lower(non_null_text), F.lit(f"[a-z]{{{min_length},}}"), 0
    )


def lower_case(text: Column) -> Column:
    """Lowercase each character independently, matching Arrow. ``lower`` is context-sensitive for two letters."""
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def tokens(text: Column) -> Column:
    """Tokenize text for scoring: split on whitespace and strip leading and trailing punctuation."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def words_and_emoticons(text: Column) -> Column:
    """Tokenize like :func:`tokens`, but keep punctuation if stripping it leaves fewer than three characters."""
    # At least three non-whitespace characters, of which the first and last are not punctuation.
    word_pattern = rf"[^{_SPACE}\p{{Punct}}][^{_SPACE}]+[^{_SPACE}\p{{Punct}}]"
    token_pattern = (
        rf"\G[{_SPACE}]*+(?:\p{{Punct}}*+({word_pattern})\p{{Punct}}*+|([^{_SPACE}]*+))"
    )
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), token_pattern, "$1$2 ")
    return F.array_remove(F.split(normalized, " "), "")


def shorten(text: Column, length: int = 80) -> Column:
    """Truncate text to ``length`` code points for display."""
    return F.substring(text, 1, length)


def or_unknown(name: Column) -> Column:
    """Replace a null name with ``unknown``. Empty strings are unchanged."""
    return F.coalesce(name, F.lit("unknown"))
