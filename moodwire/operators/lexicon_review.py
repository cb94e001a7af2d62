"""Evaluate a lexicon's usage, coverage and accuracy against real posts."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.text import is_word, extract_words
from moodwire.operators import ordering
from moodwire.operators.scoring import Scorer


def compute_entry_usage(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry with its word's occurrence and post counts, and its usage ``status``."""
    matched_words = F.filter("scored_words", lambda word: word["score"].isNotNull())[
        "word"
    ]
    # Each post's words are sorted, so only a word's first occurrence differs from its predecessor.
    is_first = ~F.col("word").eqNullSafe(F.get("listed", F.col("position") - 1))
    counts = (
        Scorer(entries)
        .word_by_word(posts)
        .select(F.sort_array(matched_words).alias("listed"))
        .select("listed", F.posexplode_outer("listed").alias("position", "word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"), F.count_if(is_first).alias("posts"))
    )
    last_lines = entries.groupBy("word").agg(F.max("line_no").alias("last_line_no"))
    status = (
        F.when(~is_word("word"), "unmatchable")
        .when(F.col("line_no") < F.col("last_line_no"), "overridden")
        .when(F.col("occurrences") == 0, "unused")
        .otherwise("used")
    )
    return (
        entries.join(last_lines.join(counts, "word", "left"), "word")
        .fillna({"occurrences": 0, "posts": 0})
        .select(
            "line_no", "word", "score", "occurrences", "posts", status.alias("status")
        )
    )


def compute_change_impact(
    posts: DataFrame, old_scorer: Scorer, new_scorer: Scorer
) -> DataFrame:
    """Count score changes and sign flips per state under a new lexicon, and compare state ranks."""
    tokenized = posts.select("state_code", extract_words().alias("words"))
    with_old_scores = old_scorer.per_post(tokenized, "words").withColumnRenamed(
        "sentiment", "old_sentiment"
    )
    old_sentiment = F.col("old_sentiment")
    new_sentiment = F.col("sentiment")
    states = (
        new_scorer.per_post(with_old_scores, "words")
        .groupBy("state_code")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(old_sentiment != new_sentiment).alias("changed"),
            F.count_if(F.signum(old_sentiment) * F.signum(new_sentiment) < 0).alias(
                "flipped"
            ),
            (F.sum(old_sentiment) / F.count("*")).alias("old_score"),
            (F.sum(new_sentiment) / F.count("*")).alias("new_score"),
        )
    )
    for score_column, rank_column in (
        ("old_score", "old_rank"),
        ("new_score", "new_rank"),
    ):
        states = ordering.add_row_numbers(
            states, [F.desc(score_column), "state_code"], rank_column
        )
        states = states.withColumn(rank_column, F.col(rank_column).cast("int"))
    return states


def frequent_unlisted_words(
    posts: DataFrame, scorer: Scorer, one_in_n: int = 1000
) -> DataFrame:
    """Find unlisted words that make up at least ``1 / one_in_n`` of a mood's unlisted occurrences.

    The counts are exact, and ``total`` is the mood's number of unlisted occurrences. A mergeable,
    bounded-size top-k sketch first finds all candidate heavy hitters, and only those are counted.
    """

    def add_score(acc: Column, word: Column) -> Column:
        return acc + F.coalesce(word["score"], F.lit(0))

    sentiment = F.aggregate("scored_words", F.lit(0).cast("bigint"), add_score)
    unlisted = (
        scorer.word_by_word(posts)
        .select(emotion.mood(sentiment).alias("mood"), "scored_words")
        .select("mood", F.inline_outer("scored_words"))
        .filter(F.col("word").isNotNull() & F.col("score").isNull())
    )
    # At this sketch size the error is under a third of the threshold, so every frequent word is
    # included in the top k.
    top_words = F.expr(
        f"approx_top_k(word, {2 * one_in_n}, {10 * one_in_n}).item"
    ).alias("leaders")
    summaries = unlisted.groupBy("mood").agg(top_words, F.count("*").alias("total"))
    candidates = summaries.select("mood", F.explode("leaders").alias("word"), "total")
    return (
        unlisted.join(F.broadcast(workspace.checkpoint(candidates)), ["mood", "word"])
        .groupBy("mood", "word")
        .agg(F.count("*").alias("occurrences"), F.max("total").alias("total"))
        .filter(F.col("occurrences") * one_in_n >= F.col("total"))
    )


def compute_confusion_matrix(rated: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the full confusion matrix of rated vs. scored mood, with shares per rated mood."""
    mood_columns = ["rated_mood", "scored_mood"]
    ratings = scorer.per_post(rated.dropna(subset=["text", "rating"])).select(
        emotion.mood("rating"), emotion.mood("sentiment"), F.lit(1)
    )
    empty_cells = [
        F.struct(*map(F.lit, (*pair, 0))) for pair in product(emotion.MOODS, repeat=2)
    ]
    all_cells = rated.sparkSession.range(1).select(F.inline(F.array(*empty_cells)))
    rated_mood_total = F.sum("ratings").over(Window.partitionBy("rated_mood"))
    return (
        ratings.union(all_cells)
        .toDF(*mood_columns, "ratings")
        .groupBy(*mood_columns)
        .agg(*emotion.sum_columns("ratings"))
        .withColumn("share", F.try_divide("ratings", rated_mood_total))
    )


def rating_sample(
    posts: DataFrame, scorer: Scorer, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample original posts for manual rating, stratified by state and mood.

    Posts are deduplicated by ID, keeping the earliest occurrence. Candidates are ordered by a
    seeded hash of their IDs, so the sample is uniform and independent of row order.
    """
    order_columns = ["batch_time", "text", "state_code"]
    eligible = posts.filter(F.col("text").isNotNull() & ~F.col("retweet"))
    deduplicated = ordering.first_per_key(
        eligible.select("id", *order_columns), ["id"], order_columns
    )
    candidates = workspace.materialize(
        scorer.per_post(deduplicated).select(
            "state_code", emotion.mood("sentiment").alias("mood"), "id", "text"
        )
    )
    stratum_keys = ["state_code", "mood"]
    sample_order = [F.xxhash64(F.lit(seed), "id"), "id"]
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        F.count("*").alias("candidates")
    )
    return (
        ordering.top_per_group(candidates, stratum_keys, sample_order, sample_size)
        .join(stratum_sizes, stratum_keys)
        .select(
            *stratum_keys, F.col("rank_no").alias("draw_no"), "id", "text", "candidates"
        )
    )
