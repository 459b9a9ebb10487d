"""String functions for keys, codes and labels. "Space" always means U+0020; other whitespace is significant."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    rtrim,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "n/a"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def normalize_key(text: Column | str) -> Column:
    """Uppercase and right-trim text, as the source systems ignore case and trailing spaces in comparisons."""
    return upper(rtrim(text))


def normalize_code(text: Column | str) -> Column:
    """Normalize like `normalize_key`, but also trim leading spaces."""
    return upper(trim(text))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def normalize_join_key(text: Column | str) -> Column:
    """Normalize a join key. Blank keys become null so they never match."""
    return upper(null_if_empty(rtrim(text)))


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(text) for pair in labels.items() for text in pair)), code
    )


def decode(
    code: Column | str, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, returning `default` for null and unmapped codes."""
    return coalesce(_lookup_label(normalize_code(code), labels), lit(default))


def standardize(
    text: Column, labels: Mapping[str, str], blank_label: str = UNKNOWN
) -> Column:
    """Map known codes to labels and null or '' to `blank_label`. Other values pass through unchanged."""
    return coalesce(
        _lookup_label(upper(text), {**labels, "": blank_label}), text, lit(blank_label)
    )


def clean_text(text: Column | str) -> Column:
    """Remove line breaks, replace non-breaking spaces with regular spaces, and trim."""
    return trim(translate(text, f"{NO_BREAK_SPACE}\r\n", " "))


def remove_chars(text: Column | str, chars: str) -> Column:
    return translate(text, chars, "")


def extract_key_prefix(key: Column | str, length: int) -> Column:
    """Return the first `length` characters of a composite key, replacing hyphens with underscores."""
    return translate(substring(key, 1, length), "-", "_")


def extract_key_suffix(key: Column | str, start: int) -> Column:
    """Return the substring from 1-based position `start`, capped at the length of the right-trimmed key."""
    return substring(key, start, F.length(rtrim(key)))


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove one leading `prefix`, ignoring case."""
    has_prefix = upper(substring(key, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, extract_key_suffix(key, len(prefix) + 1)).otherwise(key)


def is_padded(text: Column, trailing: bool = False) -> Column:
    """Check for leading spaces. Trailing spaces do not affect comparisons, so they count only if `trailing` is set."""
    return trim(text) != (text if trailing else rtrim(text))
