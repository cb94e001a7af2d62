"""Unsupervised topic discovery in posts, without predefined keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.text import empty_string_array
from moodwire.learning import kmeans, word_vectors
from moodwire.operators import ordering
from moodwire.operators.lookup import WordLookup


def cluster_topic_words(posts: DataFrame, count: int = 12, seed: int = 0) -> DataFrame:
    """Cluster word vectors into topics: each ``word`` with ``topic_no``, ``strength``, ``weight``.

    The weight favours words that are both frequent and specific, so stop words don't affect topics.
    """
    informative_df = word_vectors.train_word_vectors(posts, seed=seed).filter(
        F.col("strength") > 0
    )
    points = informative_df.select(
        "word",
        "strength",
        F.col("vector").alias("point"),
        (F.col("posts") * F.col("strength") ** 2).alias("weight"),
    )
    clustered_df = kmeans.assign_clusters(points, count, seed).withColumnRenamed(
        "cluster_no", "topic_no"
    )
    return workspace.checkpoint(clustered_df.drop("point"))


def assign_topics(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``topic_no`` by weighted vote of each post's words; null if none is in the vocabulary."""
    votes = vocabulary.select(
        "word", "topic_no", (F.col("strength") ** 2).alias("vote")
    )
    matched_df = WordLookup(votes).matches(
        posts, word_vectors.extract_content_words(), "_votes"
    )
    zero_vote = F.struct(
        F.lit(0.0).alias("vote"), F.lit(None).cast("int").alias("topic_no")
    )
    initial_tally = F.struct(zero_vote.alias("current"), zero_vote.alias("best"))
    tally = F.aggregate(F.sort_array("_votes"), initial_tally, _accumulate_vote)
    return matched_df.withColumn("topic_no", tally["best"]["topic_no"]).drop("_votes")


def summarize_topic_emotion(
    scored_df: DataFrame, count: int = 12, words: int = 10, seed: int = 0
) -> DataFrame:
    """Return each topic's top words, post count and emotion metrics.

    Every post is counted once. Posts with no informative words form one row with a null topic.
    """
    vocabulary = cluster_topic_words(scored_df, count, seed)
    top_words_df = ordering.collect_top_n(
        vocabulary, "topic_no", [F.desc("weight"), "word"], "word", words
    )
    totals_df = (
        assign_topics(scored_df, vocabulary).groupBy("topic_no").agg(*emotion.totals())
    )
    return totals_df.join(top_words_df, "topic_no", "left").select(
        "topic_no",
        F.coalesce("word", empty_string_array()).alias("top_words"),
        *emotion.TOTAL_COLUMNS,
        *emotion.mean_scores(),
    )


def _accumulate_vote(tally: Column, word: Column) -> Column:
    """Update the running total and the best topic with one vote. Votes must be sorted by topic."""
    current = tally["current"]
    subtotal = F.when(
        current["topic_no"] == word["topic_no"], current["vote"]
    ).otherwise(0.0)
    updated = F.struct(
        (subtotal + word["vote"]).alias("vote"), word["topic_no"].alias("topic_no")
    )
    return F.struct(
        updated.alias("current"), F.greatest(updated, tally["best"]).alias("best")
    )
