"""Assess document quality using two fixed thresholds and boosted trees over text statistics."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import text_statistics, trees, workers
from moodwire.llm.text_statistics import COUNTS, FEATURES, MAX_TRAINING_ROWS
from moodwire.llm.texts import unique_column_name, sanitize_text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5

# The score is non-increasing (-1) or non-decreasing (1) in these features, regardless of labels.
MONOTONIC_CONSTRAINTS = {
    "symbol_share": -1,
    "digit_share": -1,
    "dup_line_share": -1,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "fresh_word_share": 1,
}


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    params: trees.BoostingParams = trees.BoostingParams(),
) -> trees.Forest:
    """Train boosted trees on the ``quality`` labels of up to ``max_rows`` sampled documents.

    If there are no usable labels, the model accepts every document.
    """
    if unknown_features := monotonic_constraints.keys() - FEATURES.keys():
        raise ValueError(f"There are no features named {sorted(unknown_features)}")
    directions = [monotonic_constraints.get(name, 0) for name in FEATURES]
    return trees.fit(
        *text_statistics.sample_training_data(docs, labels, max_rows),
        directions,
        params,
    )


def assess(
    docs: DataFrame,
    forest: trees.Forest,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the ``COUNTS``, ``tree_score``, ``base_failed`` and ``kept`` columns for each full text.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams. ``kept`` is true if it passes the
    base rules and scores at least ``min_score``.

    Null text is treated as empty, so it has zero counts and fails. All rows are preserved and
    evaluated independently, without a shuffle. Existing columns with the same name as an output
    column are replaced; all others are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = text_statistics.count(texts)
        scores = forest.probability(text_statistics.build_feature_matrix(counts))
        return pa.StructArray.from_arrays([*counts.values(), scores], field_names)

    field_names = [*COUNTS, "tree_score"]
    schema = ", ".join([*(f"{name} bigint" for name in COUNTS), "tree_score double"])
    temp_column = unique_column_name(docs, "_measured")
    results = {name: F.col(temp_column)[name] for name in field_names}
    num_words = results["n_words"]
    num_repeated = results["n_repeat_words"]
    results["base_failed"] = (num_words < min_words) | (
        100 * num_repeated > max_repeat_percent * num_words
    )
    results["kept"] = ~results["base_failed"] & (results["tree_score"] >= min_score)
    scored_docs = docs.withColumn(
        temp_column, workers.apply_arrow_udf(score_batch, sanitize_text(), schema)
    )
    return scored_docs.withColumns(results).drop(temp_column)
