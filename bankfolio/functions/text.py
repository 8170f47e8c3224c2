"""String comparison and normalisation."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exists,
    greatest,
    length,
    levenshtein,
    lit,
    nullif,
    sha2,
    trim,
    unhex,
    upper,
)


def equals_ignore_case(text: Column, value: str) -> Column:
    """Check whether `text` equals `value`, ignoring case; false for null.

    Unlike `lower`, the Unicode-aware regex also matches U+0130 and U+0131 to i, and U+017F to s.
    """
    return coalesce(text.rlike(rf"(?iu)\A{re.escape(value)}\z"), lit(False))


def any_equals_ignore_case(texts: Column, value: str) -> Column:
    """Check whether any array element equals `value`, ignoring case; false for a null array."""
    return coalesce(
        exists(texts, lambda text: equals_ignore_case(text, value)), lit(False)
    )


def folded(text: Column) -> Column:
    """Trim and uppercase text to normalise names and places for comparison."""
    return upper(trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def digest(text: Column) -> Column:
    """Return a binary SHA-256 hash, used in place of long strings in shuffles and stored state."""
    return unhex(sha2(text, 256))


def similarity(left: Column, right: Column) -> Column:
    """Return the normalised Levenshtein similarity: 1 - edit distance / longer string's length."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
