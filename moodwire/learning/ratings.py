"""Scoring models trained on human ratings instead of a hand-curated lexicon.

Both models are tables of per-word weights, so they are saved, inspected and applied like any
lexicon. They are trained on the rows where both ``text`` and ``rating`` are non-null.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.emotion import MOODS
from moodwire.functions.text import extract_words
from moodwire.learning import ridge
from moodwire.learning.ridge import CONSTANT
from moodwire.operators.lookup import WordLookup
from moodwire.sources import editions

LOWEST_RATING, HIGHEST_RATING = -5, 5


def filter_valid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null text and rating."""
    return ratings_df.filter(F.col("text").isNotNull() & F.col("rating").isNotNull())


@dataclass(frozen=True)
class _WordWeights(ABC):
    """Base class for models stored as one row per ``word``, plus one for the intercept."""

    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(editions.current_version_path(spark, path)))

    def save(self, path: str) -> None:
        """Replace the model stored at ``path``."""
        editions.replace(self.weights.sparkSession, path, self.weights.write.parquet)

    @property
    def is_inline(self) -> bool:
        """Whether prediction is a plain projection that can run directly in a streaming query."""
        return self._lookup.is_inline

    @abstractmethod
    def _weight_columns(self) -> Sequence[str]:
        """Return the names of the weight columns."""

    def _with_sums(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add the array ``_sums``: per weight column, the intercept plus the terms' weights."""

        def sum_weights(column: str) -> Column:
            return F.aggregate("_weights", F.lit(0.0), lambda acc, x: acc + x[column])

        return (
            self._lookup.matches(df, F.array_prepend(terms, CONSTANT), "_weights")
            .withColumn("_sums", F.array(*map(sum_weights, self._weight_columns())))
            .drop("_weights")
        )

    @cached_property
    def _lookup(self) -> WordLookup:
        return WordLookup(self.weights.select("word", *self._weight_columns()))


class RatingModel(_WordWeights):
    """Predicts a rating as an intercept plus the ``weight`` of every word occurrence."""

    @classmethod
    def fit(
        cls, ratings_df: DataFrame, min_ratings: int = 5, penalty: float = 1.0
    ) -> Self:
        """Fit ridge regression weights for the words found in at least ``min_ratings`` rows."""
        examples = filter_valid_ratings(ratings_df).select(
            extract_words().alias("words"), "rating"
        )
        return cls(ridge.fit(examples, min_ratings, penalty))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. A model trained on no data predicts 0."""
        rating = _clamp_rating(F.col("_sums")[0])
        return (
            self._with_sums(df, extract_words())
            .withColumn("predicted_rating", rating)
            .drop("_sums")
        )

    def as_word_list(self) -> DataFrame:
        """Return each word with its weight as an integer ``score`` clamped to the rating scale."""
        score = _clamp_rating(F.round("weight")).cast("int")
        return self.weights.filter(F.col("word") != CONSTANT).select(
            "word", score.alias("score")
        )

    def _weight_columns(self) -> Sequence[str]:
        return ["weight"]


class MoodModel(_WordWeights):
    """Naive Bayes over a text's distinct words, with one column of log-probabilities per mood.

    Training is a single count aggregation, regardless of the number of ratings.
    """

    @classmethod
    def fit(
        cls, ratings_df: DataFrame, min_ratings: int = 2, smoothing: float = 3.0
    ) -> Self:
        """Fit the model on the words found in at least ``min_ratings`` rows.

        Every word gets ``smoothing`` pseudo-counts, split across the moods in proportion to class
        size, which limits the influence of rare words.
        """
        is_intercept = F.col("word") == CONSTANT
        terms = F.array_prepend(F.array_distinct(extract_words()), CONSTANT)
        counts_df = workspace.checkpoint(
            filter_valid_ratings(ratings_df)
            .select(
                emotion.mood("rating").alias("mood"), F.explode(terms).alias("word")
            )
            .groupBy("word")
            .agg(*(F.count_if(F.col("mood") == mood).alias(mood) for mood in MOODS))
            .filter(is_intercept | (sum(map(F.col, MOODS)) >= min_ratings))
        )
        occurrences = (
            counts_df.filter(~is_intercept).agg(*emotion.sum_columns(*MOODS)).first()
        )
        class_sizes = {mood: (occurrences[mood] or 0) + 1 for mood in MOODS}

        def log_probability(mood: str) -> Column:
            log_likelihood = F.log(
                F.col(mood) / class_sizes[mood] + smoothing / sum(class_sizes.values())
            )
            log_prior = F.coalesce(F.log(mood), F.lit(-math.inf))
            return F.when(is_intercept, log_prior).otherwise(log_likelihood).alias(mood)

        return cls(counts_df.select("word", *map(log_probability, MOODS)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_mood``. Ties and models trained on no data resolve to neutral."""
        moods = F.lit(list(self._weight_columns()))
        prediction = F.element_at(
            moods, F.array_position("_sums", F.array_max("_sums")).cast("int")
        )
        sums_df = self._with_sums(df, F.array_distinct(extract_words()))
        return sums_df.withColumn("predicted_mood", prediction).drop("_sums")

    def _weight_columns(self) -> Sequence[str]:
        return ["neutral", "negative", "positive"]


def _clamp_rating(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))
