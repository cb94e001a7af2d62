"""Streaming jobs that score posts and append them to a table exactly once."""

from collections.abc import Callable
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.learning.ratings import RatingModel
from moodwire.operators import lexicon, scoring
from moodwire.operators.scoring import Scorer
from moodwire.streaming.runner import RUN_FOREVER, Schedule, StreamRunner


def score_per_post(
    posts: DataFrame, scorer: Scorer, folder: str, schedule: Schedule = RUN_FOREVER
) -> DataFrame:
    """Write per-post sentiment and passion, and return the output table when the run ends."""

    def score(df: DataFrame) -> DataFrame:
        return scorer.per_post(df).select("id", "batch_time", "sentiment", "passion")

    return _run_scoring_stream(posts, score, scorer.is_inline, folder, schedule)


def score_pooled(
    posts: DataFrame, scorer: Scorer, folder: str, schedule: Schedule = RUN_FOREVER
) -> DataFrame:
    """Assign each post the sentiment aggregated over all posts with the same id and batch time.

    The stream writes each post's contribution, so micro-batch boundaries do not affect the result.
    """
    pool_keys = ["id", "batch_time"]

    def score(df: DataFrame) -> DataFrame:
        return scorer.in_detail(df).select(*pool_keys, "pool_share")

    contributions = _run_scoring_stream(
        posts, score, scorer.is_inline, folder, schedule
    )
    totals = workspace.materialize(
        scoring.pool_totals(contributions, pool_keys).dropna(subset="sentiment")
    )
    return scoring.join_pool_totals(contributions, totals, pool_keys).select(
        *pool_keys, "sentiment"
    )


def score_across_swap(
    posts: DataFrame,
    current_scorer: Scorer,
    next_lexicon_lines: DataFrame,
    swap_at: datetime,
    folder: str,
    schedule: Schedule = RUN_FOREVER,
    on_invalid: Literal["fail", "skip"] = "fail",
) -> DataFrame:
    """Score posts, switching to the next lexicon at ``swap_at``; write the version as ``edition``.

    ``next_lexicon_lines`` is validated before the stream starts rather than at cutover. The version
    is selected by batch time, so a late post is still scored with the lexicon in effect at that time.
    """
    scorers = {
        "current": current_scorer,
        "next": Scorer(lexicon.parse_lines(next_lexicon_lines, on_invalid)),
    }
    lexicon_version = F.when(F.col("batch_time") < F.lit(swap_at), "current").otherwise(
        "next"
    )

    def score(df: DataFrame) -> DataFrame:
        versioned_df = df.withColumn("edition", lexicon_version)
        before_swap, after_swap = (
            scorer.per_post(versioned_df.filter(F.col("edition") == version))
            for version, scorer in scorers.items()
        )
        return before_swap.union(after_swap).select(
            "id", "batch_time", "edition", "sentiment", "passion"
        )

    is_inline = all(scorer.is_inline for scorer in scorers.values())
    return _run_scoring_stream(posts, score, is_inline, folder, schedule)


def score_with_model(
    posts: DataFrame,
    scorer: Scorer,
    model_path: str,
    folder: str,
    schedule: Schedule = RUN_FOREVER,
) -> DataFrame:
    """Write each post's sentiment along with the rating predicted by a saved model."""
    model = RatingModel.load(posts.sparkSession, model_path)

    def score(df: DataFrame) -> DataFrame:
        return model.predict(scorer.per_post(df)).select(
            "id", "sentiment", "predicted_rating"
        )

    return _run_scoring_stream(
        posts, score, scorer.is_inline and model.is_inline, folder, schedule
    )


def _run_scoring_stream(
    posts: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    is_inline: bool,
    folder: str,
    schedule: Schedule,
) -> DataFrame:
    runner = StreamRunner(f"{folder}/checkpoint")
    output_path = f"{folder}/scored"
    scored = runner.transform("score", posts, score_fn, is_inline)
    runner.append_to("record", scored, output_path).run(schedule)
    return posts.sparkSession.read.schema(scored.schema).parquet(output_path)
