"""Text cleaning and tokenization shared by staging, search matching and topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace: the Unicode separator categories (Z) and
# the control characters U+0009 to U+000D, U+001C to U+001F and U+0085.
WHITESPACE_CLASS = r"\p{Z}\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0085}"
# Everything that is not a Unicode letter, number, underscore or whitespace.
NON_WORD = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS + "]"
# One run of whitespace, the token separator.
SPACES = "[" + WHITESPACE_CLASS + "]+"
# Outer whitespace, for stripping.
OUTER_SPACES = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lowercase, then delete every character that is not a letter, number, underscore or
    whitespace.  No trimming or space collapsing; accents and Arabic stay.  In this order
    cleaning twice changes nothing: lowercasing some letters adds a mark to delete."""
    return F.regexp_replace(F.lower(_col(c)), NON_WORD, "")


def tokenize(c: Column | str, null_as_empty: bool = True) -> Column:
    """Lowercase, delete punctuation, split on whitespace runs, drop empty strings.

    No stop words or stemming: an apostrophe is deleted, so ``L'agence`` gives
    ``lagence``.  NULL gives an empty array unless ``null_as_empty`` is false."""
    text = _col(c)
    if null_as_empty:
        text = F.coalesce(text, F.lit(""))
    stripped = F.regexp_replace(F.lower(text), NON_WORD, "")
    return F.array_remove(F.split(stripped, SPACES), "")


def coerce_text(c: Column | str) -> Column:
    """NULL becomes '', the value is cast to text and outer whitespace is stripped.

    Spark's ``trim`` only removes spaces, so tabs, newlines and Unicode spaces are
    stripped with a pattern."""
    return F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), OUTER_SPACES, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL and for text made only of whitespace."""
    return coerce_text(c) == ""
