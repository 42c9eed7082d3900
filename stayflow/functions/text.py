"""Locale-independent text functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    trim,
)


def unicode_lower(text: Column | str) -> Column:
    """Lowercase text using the UNICODE collation, since plain ``lower`` depends on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def terms(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of letters, preserving order and duplicates."""
    return regexp_extract_all(unicode_lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a name or id for comparison."""
    return unicode_lower(trim(text))
