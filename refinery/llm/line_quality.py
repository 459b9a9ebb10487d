"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Implemented as a projection of built-in functions, with no explode, shuffle or Python UDF.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from refinery.llm.batches import sanitize_text, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 3

# Terminal punctuation, followed by any closing quotes or brackets.
SENTENCE_END_PATTERN = r"""(?:[.!?…।؟]["'”’»)\]]*(?=\s|\z)|[。！？][”」』）]*)"""
# Separators used in menus, breadcrumbs and table rows.
SEPARATOR_PATTERN = r"[|•·›→]|\s[>»/]\s"

# Navigation labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "continue reading",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "©",
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds and blocklists for removing lines and rejecting documents.

    A line of at most `short_line_words` words must end in terminal punctuation and contain no boilerplate phrase.
    Longer lines are treated as paragraphs and only need to contain terminal punctuation. `max_mark_share` limits the
    fraction of a line's characters that are ASCII punctuation, after an allowance of `free_marks`. A line with two
    or more separators is navigation if it has at least one per `words_per_separator` words. `max_lost_share` is
    measured in characters of non-blank lines.
    """

    short_line_words: int = 25
    max_mark_share: float = 0.15
    free_marks: int = 4
    words_per_separator: int = 5
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def line_rejection_reason(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the first rule a line fails (`navigation`, `boilerplate` or `punctuation`), or null if it passes."""
    is_short = ~line.rlike(rf"\A\s*+(?:\S++\s++){{{rules.short_line_words}}}\S")
    n_separators = regexp_count(line, lit(SEPARATOR_PATTERN))
    is_menu = (n_separators >= 2) & (
        n_separators * rules.words_per_separator
        >= regexp_count(line, lit(WORD_PATTERN))
    )
    is_nav_label = line.rlike(
        rf"(?iu)\A\W*+{_build_alternation_regex(rules.navigation_lines)}\W*\z"
    )
    has_boilerplate = line.rlike(
        f"(?iu){_build_alternation_regex(rules.boilerplate_phrases)}"
    )
    is_sentence = when(is_short, line.rlike(rf"{SENTENCE_END_PATTERN}\s*\z")).otherwise(
        line.rlike(SENTENCE_END_PATTERN)
    )
    n_punctuation = regexp_count(line, lit(r"\p{Punct}"))
    return (
        when(is_menu | is_nav_label, "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(
            ~is_sentence
            | (n_punctuation > rules.free_marks + rules.max_mark_share * length(line)),
            "punctuation",
        )
    )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and filter result to each row.

    n_words, word_chars  number of words (split on ASCII whitespace) and their total length in code points
    n_symbols            characters in `SYMBOLS`
    n_dup_lines          non-blank lines that duplicate an earlier line
    n_repeat_words       words covered by a repeated trigram, including its first occurrence
    base_failed          fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated trigrams
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines   distinct lines rejected by each rule
    clean_text           the lines that passed, in order, with duplicate and blank lines removed
    lost_share           fraction of the text removed by cleaning
    kept                 not `base_failed`, and `lost_share` is at most `max_lost_share`

    Null, empty or blank text gets 0 for every metric and an empty `clean_text`, and is not kept. Runtime is
    O(n log n) in the text length. A metric equal to its threshold passes. Duplicate rows get identical results.
    Existing output columns are overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """
    text = sanitize_text(text_col)
    temp_cols = [
        unique_column_name(docs, base_name)
        for base_name in ("words", "lines", "windows", "judged", "prose")
    ]
    words, lines, ngrams, classified_lines, valid_lines = map(col, temp_cols)
    temp_exprs = [
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _sorted_windows(words),
        transform(
            array_distinct(lines),
            lambda line: struct(
                line.alias("line"), line_rejection_reason(line, rules).alias("fault")
            ),
        ),
        F.filter(classified_lines, lambda entry: entry["fault"].isNull())["line"],
    ]
    for name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(name, expr)

    def count_rejected_lines(rule: str) -> Column:
        return size(F.filter(classified_lines["fault"], lambda reason: reason == rule))

    counts = {
        "n_words": size(words),
        "word_chars": length(text) - _count_chars(text, ASCII_WHITESPACE),
        "n_symbols": _count_chars(text, SYMBOLS),
        "n_dup_lines": size(lines) - size(classified_lines),
        "n_repeat_words": _count_words_in_repeats(ngrams),
        **{
            f"n_{rule}_lines": count_rejected_lines(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
    }
    retained_share = try_divide(
        length(concat_ws("", valid_lines)), length(concat_ws("", lines))
    )
    metrics = {name: count.cast("long") for name, count in counts.items()}
    metrics |= {
        "clean_text": concat_ws("\n", valid_lines),
        "lost_share": coalesce(1 - retained_share, lit(0.0)),
    }

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        docs.withColumns(metrics)
        .drop(*temp_cols)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_chars(text: Column, characters: str) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]"))


def _sorted_windows(words: Column) -> Column:
    """Return all n-grams of `WINDOW_WORDS` words with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    columns = [
        F.slice(words, offset + 1, count).alias(f"word{offset}")
        for offset in range(WINDOW_WORDS)
    ]
    positions = F.slice(sequence(lit(0), count), 1, count).alias("position")
    return sort_array(arrays_zip(*columns, positions))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def matches_at(ngram: Column, index: Column) -> Column:
        is_match = lit(True)
        for offset in range(WINDOW_WORDS):
            is_match &= ngram[f"word{offset}"] == get(ngrams, index)[f"word{offset}"]
        return is_match

    starts = F.filter(
        ngrams,
        lambda ngram, index: matches_at(ngram, index - 1)
        | matches_at(ngram, index + 1),
    )["position"]
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1)))
    )
    return size(array_distinct(covered_positions))
