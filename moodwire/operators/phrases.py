"""Scoring that also matches multi-word phrases and hyphenated lexicon entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import extract_words
from moodwire.operators.lookup import WordLookup


def score_with_phrases(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``sentiment``, ``passion`` and ``phrases``, the number of multi-word matches.

    Lexicon entries are tokenized the same way as post text. Matching is greedy from left to right:
    take the longest entry that starts at the current token, then resume after it.
    """
    tokenized_entries = entries.withColumn("parts", extract_words("word")).filter(
        F.size("parts") > 0
    )
    lengths_desc = F.sort_array(F.collect_set(F.size("parts")), asc=False)
    lengths_by_first_word = WordLookup(
        tokenized_entries.groupBy(F.col("parts")[0].alias("word")).agg(
            lengths_desc.alias("lengths")
        )
    )
    scores_by_phrase = WordLookup(
        tokenized_entries.groupBy(F.array_join("parts", " ").alias("word")).agg(
            F.max_by("score", "line_no").cast("bigint").alias("score")
        )
    )

    tokenized = posts.withColumn("_tokens", extract_words())
    spans = lengths_by_first_word.translate(
        tokenized, F.col("_tokens"), "_lengths", "lengths"
    )
    spans = spans.withColumn(
        "_spans",
        F.flatten(F.array_compact(F.transform("_lengths", _spans_starting_at))),
    )
    span_texts = F.transform("_spans", _span_text)
    scored = scores_by_phrase.translate(spans, span_texts, "_scores", "score")

    zero = F.lit(0).cast("bigint")
    candidates = F.arrays_zip("_spans", "_scores")
    totals = F.aggregate(
        candidates,
        _build_accumulator(F.lit(1), zero, zero, zero),
        _add_non_overlapping_match,
    )
    return scored.withColumn("_tally", totals).select(
        *posts.columns, "_tally.sentiment", "_tally.passion", "_tally.phrases"
    )


def _spans_starting_at(lengths: Column, index: Column) -> Column:
    start = (index + 1).alias("start")
    return F.transform(lengths, lambda length: F.struct(start, length.alias("length")))


def _span_text(span: Column) -> Column:
    """Return the span's tokens joined by spaces, or an empty string if it is out of bounds."""
    positions = F.sequence(span["start"], span["start"] + span["length"] - 1)
    span_tokens = F.transform(
        positions, lambda position: F.try_element_at("_tokens", position)
    )
    in_bounds = span["start"] + span["length"] - 1 <= F.size("_tokens")
    return F.when(in_bounds, F.array_join(span_tokens, " ")).otherwise("")


def _add_non_overlapping_match(tally: Column, candidate: Column) -> Column:
    span = candidate["_spans"]
    score = candidate["_scores"]
    updated = _build_accumulator(
        span["start"] + span["length"],
        tally["sentiment"] + score,
        tally["passion"] + F.abs(score),
        tally["phrases"] + (span["length"] > 1).cast("bigint"),
    )
    return F.when(
        score.isNotNull() & (span["start"] >= tally["next_free"]), updated
    ).otherwise(tally)


def _build_accumulator(
    next_position: Column, sentiment: Column, passion: Column, phrase_count: Column
) -> Column:
    return F.struct(
        next_position.alias("next_free"),
        sentiment.alias("sentiment"),
        passion.alias("passion"),
        phrase_count.alias("phrases"),
    )
