"""Tokenization, keyword matching and hashtag normalization for posts."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# On the JVM this character class is ASCII only: letters, digits and the underscore.
WORD_PATTERN = r"\w+"


def extract_words(text: Column | str = "text") -> Column:
    """Tokenize text into lowercase words, keeping order and duplicates. Null yields an empty array.

    Apostrophes, hyphens, ``#``, emoji and accented letters all act as delimiters.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def is_word(term: Column | str) -> Column:
    """Check whether ``term`` is a token that :func:`extract_words` can produce."""
    return F.regexp_like(term, F.lit(r"\A[a-z0-9_]+\z"))


def has_any_word(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether any lowercased keyword is a token of ``text``, per :func:`extract_words`."""
    lowered = {keyword.lower() for keyword in keywords}
    valid_keywords = sorted(
        word for word in lowered if re.fullmatch(WORD_PATTERN, word, re.ASCII)
    )
    if not valid_keywords:
        return F.lit(False)
    pattern = rf"(?<!\w)(?:{'|'.join(valid_keywords)})"
    if len(valid_keywords) == 1:
        # Match the literal first to avoid evaluating the lookbehind at every position.
        pattern = rf"{valid_keywords[0]}(?<!\w{valid_keywords[0]})"
    has_match = F.lower(text).rlike(rf"{pattern}(?!\w)")
    return F.coalesce(has_match, F.lit(False))


def normalize_hashtags(hashtags: Column | str = "hashtags") -> Column:
    """Lowercase and deduplicate a post's hashtags, dropping null and empty ones."""
    lowered = F.transform(F.coalesce(hashtags, empty_string_array()), F.lower)
    return F.array_distinct(F.filter(lowered, lambda tag: tag != ""))


def distinct_strings(strings: Column | str) -> Column:
    """Drop nulls and duplicates from an array, preserving order. A null array becomes empty."""
    return F.array_distinct(F.array_compact(F.coalesce(strings, empty_string_array())))


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")
