"""Emotion metrics. Sentiment sums word scores; passion sums their absolute values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MOODS = ("negative", "neutral", "positive")
TOTAL_COLUMNS = ("posts", "sentiment", "passion")


def mood(score: Column | str) -> Column:
    """Map the sign of ``score`` to one of :data:`MOODS`. A null score yields null."""
    return F.get(F.lit(list(MOODS)), F.signum(score).cast("int") + 1)


def totals() -> list[Column]:
    """Return aggregate expressions for the additive :data:`TOTAL_COLUMNS` of scored posts."""
    return [F.count("*").alias("posts"), *sum_columns("sentiment", "passion")]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_score(total_column: str) -> Column:
    """Return a total's mean per post, aliased as ``sentiment_score`` or ``passion_score``."""
    return (F.col(total_column) / F.col("posts")).alias(f"{total_column}_score")


def mean_scores() -> list[Column]:
    """Return the mean sentiment and mean passion per post."""
    return [mean_score("sentiment"), mean_score("passion")]
