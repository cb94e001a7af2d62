"""Stateless filters on posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import has_any_word

# Keywords the feed job tracks by default.
DEFAULT_KEYWORDS = ("merica", "america", "obama", "texas")


def is_tracked(keywords: Sequence[str]) -> Column:
    """Check ``text`` for any keyword (whole word, case-insensitive). True if none are given."""
    return has_any_word("text", keywords) if keywords else F.lit(True)


def filter_by_keywords(
    posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Keep the posts that mention one of ``keywords``."""
    return posts.filter(is_tracked(keywords))


def originals(posts: DataFrame) -> DataFrame:
    """Drop retweets."""
    return posts.filter(~F.col("retweet"))


def filter_known_locations(posts: DataFrame) -> DataFrame:
    """Keep the posts whose country, state and city are all known."""
    return posts.filter("country_code != '' AND state_code != '' AND city != ''")
