"""Splitting text into words, in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, numbers and underscores, joined by single apostrophes or full stops. The quantifiers are
# possessive so that a token of any length is matched without recursion.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"


def tokens(text: Column | str) -> Column:
    """The lower-case words of a text, in order; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def plain_text(text: Column | str) -> Column:
    """A text without its case, spacing and punctuation: its tokens joined by single spaces."""
    return F.array_join(tokens(text), " ")
