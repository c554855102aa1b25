"""Text normalization for fuzzy matching of names and titles. Scoring always uses exact matches."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Trim a channel name and lowercase its ASCII letters."""
    return ascii_lower(trim(name))


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title, keeping only ASCII letters and digits."""
    return ascii_lower(regexp_replace(title, "[^A-Za-z0-9]", ""))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words, in any Unicode script."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
