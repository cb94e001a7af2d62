"""Suggest scores for out-of-lexicon words by label propagation over the word-post graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.learning import bags
from moodwire.operators.scoring import Scorer


def suggest_scores(
    posts: DataFrame, scorer: Scorer, iterations: int = 10, min_posts: int = 5
) -> DataFrame:
    """Return a ``suggested_score`` for each out-of-lexicon word in at least ``min_posts`` posts.

    Lexicon words keep their scores and unscored words start at 0. Each iteration sets every post to
    the mean of its distinct words, and then every unscored word to the mean of its posts.
    """
    # Lexicon scores are fixed, so each bag stores only their sum alongside the unscored words.
    bags_df = scorer.word_by_word(posts, repeats=False).selectExpr(
        "size(scored_words) AS word_count",
        "aggregate(scored_words, 0L, (sum, word) -> sum + nvl(word.score, 0)) AS listed",
        "filter(scored_words, word -> word.score IS NULL).word AS words",
    )
    post_score = (F.col("listed") + F.col("suggested_score")) / F.col("word_count")
    agg_exprs = [
        F.count("*").alias("posts"),
        F.avg(post_score).alias("suggested_score"),
    ]

    with bags.materialize_bags(bags_df) as unscored_df:
        initial_df = unscored_df.withColumn("suggested_score", F.lit(0.0))
        scores_df = workspace.checkpoint(bags.aggregate_by_word(initial_df, *agg_exprs))
        with bags.repeated_sums(unscored_df, scores_df) as sum_by_bag:
            for _ in range(iterations - 1):
                sums_df = sum_by_bag(scores_df.drop("posts"))
                scores_df = workspace.checkpoint(
                    bags.aggregate_by_word(sums_df, *agg_exprs)
                )
    return scores_df.filter(F.col("posts") >= min_posts)
