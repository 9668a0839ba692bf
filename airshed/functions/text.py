"""Unicode-aware trimming, case normalization and matching."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

# The characters with the Unicode White_Space property. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Strip and lowercase text so that manually entered names compare equal."""
    return lower(strip(text))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return strip(or_empty(text)) == ""


def default_if_blank(text: Column, fallback: Column) -> Column:
    """Return the text unchanged, or the fallback if the text is blank."""
    return when(is_blank(text), fallback).otherwise(text)


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
